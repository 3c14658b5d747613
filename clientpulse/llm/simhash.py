"""Near-duplicate documents by SimHash, with a self-join of the binary trie of all fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.arrow_text import bounded_slices
from clientpulse.llm.components import connected_components
from clientpulse.llm.tables import stored

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: a bit is 1 where it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_digest

    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, ones = b" ".join(words), np.zeros(BITS, np.int64)
    count = max(len(words) - shingle_words + 1, 1)
    for at in range(0, count, 1 << 16):
        a = starts[at : min(at + (1 << 16), count)].tolist()
        b = ends[min(at + shingle_words, len(words)) - 1 :][: len(a)].tolist()
        hashes = b"".join([xxh64_digest(joined[i:j], HASH_SEED) for i, j in zip(a, b)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` and `fingerprint` (64 bits as a long) of every whole text; 0 for null texts and texts without words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            found = pa.array([text_fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "fingerprint": found})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(compute, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the labelled sets of a[i] and b[i] have become one, for all i. A label is its set's smallest member."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def trie_links(values: np.ndarray, trie: np.ndarray, depth: int, budget: int, most_pairs: int = 1 << 18) -> np.ndarray:
    """For each value, the smallest index that it is connected to by steps of at most `budget` differing bits.

    `trie` and then `values` are in ascending order; the values of one trie share their first `depth` bits.
    Pairs of nodes go down together, from the pair of each root with itself: a pair of
    children on different sides costs one bit, and a pair goes no further when the budget is
    spent beyond zero, when its leaves are few enough to compare, or when all of them are
    connected already.
    """
    label = np.arange(len(values))
    first = np.flatnonzero(np.diff(trie, prepend=trie[:1] - 1))
    last = np.append(first[1:], len(values))
    stack = [(depth, first, last, first, last, np.full(len(first), budget, np.int8))]
    while stack:
        depth, *pairs = stack.pop()
        if len(pairs[0]) > most_pairs:
            half = len(pairs[0]) // 2
            stack += [(depth, *(x[half:] for x in pairs)), (depth, *(x[:half] for x in pairs))]
            continue
        changes = np.concatenate([[0], np.cumsum(np.diff(label) != 0)]) if len(label) else label
        a0, a1, b0, b1, left = pairs
        done = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (label[a0] == label[b0])
        a0, a1, b0, b1, left = (x[~done] for x in pairs)
        size = (a1 - a0) * (b1 - b0)
        small = (size <= 64) | (depth == BITS)
        for s0, s1, t0, t1, n in _runs(a0[small], a1[small], b0[small], b1[small], size[small], most_pairs):
            i = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat(t1 - t0, n)
            x, y = np.repeat(s0, n) + i // width, np.repeat(t0, n) + i % width
            near = (x < y) & (np.bitwise_count(values[x] ^ values[y]) <= budget)
            label = _merge(label, x[near], y[near])
        a0, a1, b0, b1, left = (x[~small] for x in (a0, a1, b0, b1, left))
        if len(a0):
            ones = np.concatenate([[0], np.cumsum(values >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)])
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            same, spend = a0 == b0, left > 0
            crossed = spend & ~same
            below = [
                np.concatenate(x)
                for x in zip(
                    (a0, am, b0, bm, left),
                    (am, a1, bm, b1, left),
                    [x[spend] for x in (a0, am, bm, b1, left - 1)],
                    [x[crossed] for x in (am, a1, b0, bm, left - 1)],
                )
            ]
            full = (below[0] < below[1]) & (below[2] < below[3])
            stack.append((depth + 1, *(x[full] for x in below)))
    return label


def _runs(a0, a1, b0, b1, size, most):
    """The node pairs in runs of about `most` pairs of leaves."""
    cuts = [*np.flatnonzero(np.diff(np.cumsum(size) // most, prepend=-1)), len(size)]
    for i, j in zip(cuts, cuts[1:]):
        yield a0[i:j], a1[i:j], b0[i:j], b1[i:j], size[i:j]


def near_fingerprints(distinct: DataFrame, max_distance: int, most_leaves: int = 1 << 15) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints within `max_distance` bits of each other (not one link for every pair).

    The bits are cut into one block more than may differ, so two near fingerprints agree on some
    block. For each block there is a trie per value of it, with the block's bits first; each
    trie is joined with itself in one task. A trie of more than `most_leaves` fingerprints is dealt
    out in slices, and each pair of slices is joined in a task of its own.
    """
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    value = F.col("fingerprint")
    rotated = F.array(*[
        F.struct(F.lit(i).alias("block"), _rotate(value, start).alias("value"), F.shiftrightunsigned(_rotate(value, start), BITS - end + start).alias("prefix"))
        for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ])
    leaves = distinct.select(F.explode(rotated).alias("leaf")).select("leaf.*")
    large = leaves.groupBy("block", "prefix").agg(F.count("*").alias("n")).where(F.col("n") > most_leaves)
    large = large.select("block", "prefix", F.ceil(F.col("n") / most_leaves).cast("int").alias("slices"))
    leaves = leaves.join(large, ["block", "prefix"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("value"), "slices").cast("int")
    leaves = leaves.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    leaves = leaves.select("block", "prefix", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    widths = np.diff(cuts)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [*batches]):
            return
        table = pa.Table.from_batches(batches)
        block = table["block"].to_numpy()
        for i in np.unique(block):
            part = table.filter(pa.array(block == i))
            keys = [part[c].to_numpy().astype(np.int64) for c in ("high", "low", "prefix")]
            values = part["value"].to_numpy().view(np.uint64)
            order = np.lexsort([values, *keys])
            values = values[order]
            new = np.any([np.diff(k[order], prepend=-1) != 0 for k in keys], axis=0)
            label = trie_links(values, np.cumsum(new), int(widths[i]), max_distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            turn = np.uint64(cuts[i])
            back = values >> turn | values << np.uint64(BITS - cuts[i]) if cuts[i] else values
            yield pa.RecordBatch.from_pydict({"a": back[linked].view(np.int64), "b": back[label[linked]].view(np.int64)})

    return leaves.repartition("block", "prefix", "low", "high").mapInArrow(join, "a long, b long")


def _rotate(value: Column, start: int) -> Column:
    """The 64 bits with bit `start`, counted from the top, first."""
    return F.shiftleft(value, start).bitwiseOR(F.shiftrightunsigned(value, BITS - start)) if start else value


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: `id`, `fingerprint` (a long) and `component_id`.

    Documents whose fingerprints differ in at most `max_distance` bits are linked; the component
    is the smallest id that can be reached over links. Documents without words have fingerprint
    zero and are linked like any other. Rows of equal id count as one document in the result's
    components; null ids name no component unless all of it lacks an id. No rows, no result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash")
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), max_distance))
    reached = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    reached = reached.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = reached.groupBy("root").agg(F.min("first").alias("component_id"))
    components = stored(reached.join(smallest, "root").select("fingerprint", "component_id"), "simhash")
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component_id")
