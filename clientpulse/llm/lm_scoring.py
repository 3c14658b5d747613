"""Log-probabilities of texts under a word bigram model with deleted interpolation.

Texts are held in blocks, each with its distinct words and word pairs as 64-bit keys. Only keys and
counts move: every block sends its keys to the tasks that count them over the whole
corpus, and gets the totals back. So no task holds the whole vocabulary, and a frequent word
costs one entry per block, not one per occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.arrow_text import bounded_slices
from clientpulse.llm.tables import stored

BLOCK_BYTES = 8_000_000
KEYS_PER_TASK = 2_000_000
_ONE = np.uint64(1)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of the same place side by side: most high bytes are zero."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return zstandard.compress(planes.tobytes())


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), kind)


def _whole(values: pa.Array) -> pa.Array:
    """A column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of whole texts: its documents, its distinct words, and the word at every place."""
    from xxhash import xxh64_intdigest

    for part in bounded_slices(batches, "text", BLOCK_BYTES):
        # Of bytes, lower() and split() know A-Z and ASCII white space only. The empty word is the end of a text.
        texts = [t.lower().split() + [b""] for t in part.column("text").cast(pa.binary()).to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int32, len(texts))
        number: dict[bytes, int] = defaultdict(count().__next__)
        word_at = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int32, int(sizes.sum()))
        words = np.array([xxh64_intdigest(w) for w in number], np.uint64)
        yield pa.RecordBatch.from_pydict({
            "block": part.column("row").slice(0, 1), "ids": _whole(part.column("id")), "training": _whole(part.column("training")),
            "sizes": _whole(pa.array(sizes)), "words": pa.array([_packed(words)]), "word_at": pa.array([_packed(word_at)]),
        })


class _Block:
    """The sorted keys of a block: even ones for words, odd ones for pairs of a word and the one before.

    Pairs keep 56 bits of their hash, which spares a byte of each in the shuffle. Among 10^12 distinct pairs, one
    in 70,000 then shares its key with another.
    """

    def __init__(self, table: pa.Table | pa.RecordBatch, i: int = 0):
        self.sizes = table.column("sizes")[i].values.to_numpy()
        self.training = np.repeat(table.column("training")[i].values.to_numpy(zero_copy_only=False), self.sizes)
        word = _unpacked(table.column("words")[i], np.uint64)[_unpacked(table.column("word_at")[i], np.int32)] & ~_ONE
        before = np.roll(word, 1)  # a text begins after the end of another, and every end is the same token
        pair = (before * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xD6E8FEB86659FD93)
        pair = (pair ^ pair >> np.uint64(32)) & ~np.uint64(0xFF) | _ONE
        self.keys, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        self.word, self.pair = at[: len(word)], at[len(word) :]

    def counts(self) -> np.ndarray:
        """How often each key occurs in training texts."""
        return np.bincount(np.concatenate([self.word[self.training], self.pair[self.training]]), minlength=len(self.keys))


def _corpus_totals(blocks: DataFrame) -> DataFrame:
    """For every block, its keys' counts over all training texts, by range of keys; with each range's tokens and distinct words."""
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    ranges = 2 * (blocks.select(F.sum(tokens)).first()[0] or 0) // KEYS_PER_TASK + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                block = _Block(batch, i)
                bounds, n = np.append(np.searchsorted(block.keys, edges), len(block.keys)), block.counts().astype(np.int32)
                filled = np.flatnonzero(np.diff(bounds))
                parts = [slice(bounds[r], bounds[r + 1]) for r in filled]
                steps = [_packed(np.diff(block.keys[part], prepend=np.uint64(0))) for part in parts]
                columns = [pa.array(filled), pa.array(np.repeat(batch.column("block")[i].as_py(), len(filled)))]
                columns += [pa.array(steps, pa.binary()), pa.array([_packed(n[part]) for part in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "block", "steps", "n"])

    def add_up(parts: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(steps, np.uint64), dtype=np.uint64) for steps in parts["steps"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate([_unpacked(n, np.int32) for n in parts["n"]]), len(distinct)).astype(np.int64)
        words = total[distinct & _ONE == 0]
        totals = [_packed(total[own]) for own in np.split(at, np.cumsum([len(k) for k in keys])[:-1])]
        of_range = [pa.array(np.repeat(x, len(parts))) for x in (words.sum(), np.count_nonzero(words))]
        return pa.Table.from_arrays(
            [parts["block"], parts["range"], pa.array(totals, pa.binary()), *of_range], names=["block", "range", "totals", "tokens", "distinct"]
        )

    parts = blocks.mapInArrow(split, "range long, block long, steps binary, n binary")
    counted = parts.groupBy("range").applyInArrow(add_up, "block long, range long, totals binary, tokens long, distinct long")
    return stored(counted, "lm-totals")


def _counted(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """The documents of each block, and how often the word and the pair at every place occur in all training texts."""

    def look_up(block: pa.Table, parts: pa.Table) -> pa.Table:
        keys, parts = _Block(block), parts.sort_by("range")["totals"]
        total = np.concatenate([_unpacked(part, np.int64) for part in parts])
        of_place = [pa.array([_packed(total[at])]) for at in (keys.word, keys.pair)]
        return pa.Table.from_arrays([*(block[c] for c in ("ids", "training", "sizes")), *of_place], names=["ids", "training", "sizes", "word_n", "pair_n"])

    kept = ", ".join(f"{c} {blocks.schema[c].dataType.simpleString()}" for c in ("ids", "training", "sizes"))
    counted = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return stored(counted.applyInArrow(look_up, f"{kept}, word_n binary, pair_n binary"), "lm-counts")


class _Places:
    """The documents of a block, and the counts of the context, word and pair at every place."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        self.ids, self.training, self.sizes = (batch.column(c)[i].values for c in ("ids", "training", "sizes"))
        self.word, self.pair = (_unpacked(batch.column(c)[i], np.int64) for c in ("word_n", "pair_n"))
        self.context = np.roll(self.word, 1)

    def per_document(self, values: np.ndarray) -> pa.Array:
        sizes = self.sizes.to_numpy()
        return pa.array(np.add.reduceat(values, np.cumsum(sizes) - sizes))


def _each_block(counted: DataFrame, work: Callable[[_Places], dict], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(work(_Places(batch, i)))

    return counted.mapInArrow(run, schema)


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency share their weights: one bucket for each power of two."""
    return np.log2(context + 1).astype(np.int64)


def learn_weights(cells: pd.DataFrame, distinct: int, rounds: int = 100) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each bucket of contexts, by expectation-maximisation.

    `cells`: `bucket`, `n` tokens, and the logarithms `log_pair` and `log_word` of their estimates.
    """
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy(np.float64)
    parts = np.stack([np.exp2(cells["log_pair"]), np.exp2(cells["log_word"]), np.full(len(cells), 1 / (distinct + 1))], axis=1)
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        share = parts * weights[bucket]
        share *= (n / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, s, 64) for s in share.T], axis=1)
        seen = total.sum(axis=1) > 0
        weights[seen] = total[seen] / total[seen].sum(axis=1, keepdims=True)
    # A weight of zero would make texts impossible that hold what the training texts lack.
    weights = np.maximum(weights, 1e-9)
    return weights / weights.sum(axis=1, keepdims=True)


def score_documents(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id`, `training`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`.

    Tokens are the words of the whole text, A-Z lower-cased, and an end. `score` is the log10
    probability under the mixture of pair, word and uniform estimates; `base_score` that of single words, with half
    a count added to each. `n_known` tokens occur in the training texts, which have
    `train_tokens` together. The weights are learned on the training tokens themselves, each
    held out in turn: its own occurrence is taken off all counts.

    A null or empty text is the end alone. Rows of equal or null id are scored one by one. Without
    any training text all estimates are uniform. No rows, no result.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(is_training, F.lit(False)).alias("training"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, training array<boolean>, sizes array<int>, words binary, word_at binary"
    blocks = stored(texts.mapInArrow(_blocks, schema), "lm-blocks")
    totals = _corpus_totals(blocks)
    corpus = totals.groupBy("range").agg(F.first("tokens").alias("tokens"), F.first("distinct").alias("distinct"))
    tokens, distinct = (x or 0 for x in corpus.agg(F.sum("tokens"), F.sum("distinct")).first())

    counted = _counted(blocks, totals)

    def held_out(places: _Places) -> dict:
        """Tokens by their context's bucket and their two estimates, in steps of a quarter of a bit."""
        own = np.repeat(places.training.to_numpy(zero_copy_only=False), places.sizes.to_numpy())
        context, word, pair = (n[own] - 1 for n in (places.context, places.word, places.pair))
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = [np.where(a > 0, np.log2(a / b), -1000.0) for a, b in ((pair, context), (word, tokens - 1))]
        cell = pd.DataFrame({"bucket": _bucket(context), "log_pair": np.round(logs[0] * 4) / 4, "log_word": np.round(logs[1] * 4) / 4})
        cell = cell.value_counts().rename("n").reset_index()
        return {name: pa.array(cell[name].to_numpy()) for name in ("bucket", "log_pair", "log_word", "n")}

    cells = _each_block(counted, held_out, "bucket long, log_pair double, log_word double, n long")
    # There are at most 64 buckets and a few hundred steps of each estimate, whatever the corpus.
    weights = learn_weights(cells.groupBy("bucket", "log_pair", "log_word").agg(F.sum("n").alias("n")).toPandas(), distinct)

    def score(places: _Places) -> dict:
        context, word, pair = places.context, places.word, places.pair
        mix = weights[_bucket(context)]
        seen = context > 0
        by_word = word / tokens if tokens else np.full(len(word), 1 / (distinct + 1))
        by_pair = np.where(seen, pair / np.maximum(context, 1), by_word)
        mixed = mix[:, 0] * by_pair + mix[:, 1] * by_word + mix[:, 2] / (distinct + 1)
        base = np.log10((word + 0.5) / (tokens + 0.5 * (distinct + 1)))
        return {
            "id": places.ids, "training": places.training, "n_tokens": places.sizes.cast(pa.int64()),
            "n_known": places.per_document((word > 0).astype(np.int64)), "train_tokens": pa.array(np.full(len(places.sizes), tokens)),
            "base_score": places.per_document(base), "score": places.per_document(np.log10(mixed)),
        }

    result = f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _each_block(counted, score, result)
