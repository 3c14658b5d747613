"""Token files: ids of whole texts in a canonical, length-limited Huffman code, in blocks that decode alone.

A folder of token files holds two Parquet tables. `code` has the code length of every token
that occurs; the codes follow from the lengths. `blocks` has runs of whole documents in
ascending order of their ids: `row` (place of the first document in that order), `ids` and
`n_tokens` of each document, `payload` (the code bits) and `checkpoints` (the bit at which
every 1024th token starts, so that decoding can begin there).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientpulse.llm.arrow_text import bounded_slices, file_encoder, list_array
from clientpulse.llm.tables import small_arrow_batches, stored

MAX_BITS = 20
CHECKPOINT_TOKENS = 1024
BLOCK_TOKENS = 65_536


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol for the shortest total, none over `max_bits` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols don't fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(max_bits):
        both = np.concatenate([leaves, packages])
        at = np.argsort(both, kind="stable")
        levels.append(at < n)
        both = both[at]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:take].sum())
        lengths[order[:taken]] += 1
        take = 2 * (take - taken)
    return lengths


class CanonicalCode:
    """Codes of the tokens, in order of length and then token; the first `max_bits` bits of a stream name its next token."""

    def __init__(self, tokens: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS):
        order = np.lexsort([tokens, bits])
        tokens, bits, self.max_bits = tokens[order], bits[order], max_bits
        span = np.int64(1) << (max_bits - bits)
        self.bits = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
        self.code = np.zeros(len(self.bits), np.uint64)
        self.bits[tokens], self.code[tokens] = bits, (np.cumsum(span) - span) >> (max_bits - bits)
        self._tokens, self._span = tokens, span

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code bits as big-endian 32-bit words, and the bit at which each token starts."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        shifted = self.code[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
        word = starts >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(ends[-1]) // 32 + 2 if len(ids) else 0, np.uint32)
        if len(ids):
            merged = np.bitwise_or.reduceat(shifted, first)
            out[word[first]] |= (merged >> np.uint64(32)).astype(np.uint32)
            out[word[first] + 1] |= merged.astype(np.uint32)
        return out.astype(">u4"), starts

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """`counts[i]` tokens from bit `starts[i]` of the bytes on, for all i, in order of i. All runs advance together."""
        table = np.zeros(1 << self.max_bits, np.int32)
        table[: int(self._span.sum())] = np.repeat(self._tokens, self._span)
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-counts, kind="stable")
        at, to = starts[order], (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(1, int(counts.max(initial=0)) + 1), side="right")
        out, rest = np.zeros(int(counts.sum()), np.int32), np.uint32(32 - self.max_bits)
        for step, n in enumerate(active):
            bit = at[:n]
            token = table[window[bit >> 3] << (bit & 7).astype(np.uint32) >> rest]
            out[to[:n] + step] = token
            at[:n] += self.bits[token]
        return out


def tokenised_in_order(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`row` (ascending with the document's id), `id` and `tokens` (little-endian numbers) with `end_id` last."""
    from tokenizers import Tokenizer

    width = "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = file_encoder(tokenizer_path)
        for part in bounded_slices(batches, "text"):
            ids, bounds = memo(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype(width)
            ends = ((bounds + np.arange(len(bounds))) * ids.itemsize).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), tokens], names=["row", "id", "tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.repartitionByRange("id").sortWithinPartitions("id").withColumn("row", F.monotonically_increasing_id())
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"row long, id {kind}, tokens binary").withColumn("width", F.lit(int(width[2])))


def _numbers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1])
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[start : start + int(sizes.sum())]
    return data.view(f"<u{width}").astype(np.int64), sizes.astype(np.int64) // width


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for part in bounded_slices(batches, "tokens"):
        found = np.bincount(_numbers(part.column("tokens"), part.column("width")[0].as_py())[0], minlength=len(total))
        found[: len(total)] += total
        total = found
    tokens = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"token": pa.array(tokens), "n": pa.array(total[tokens])})


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each with `end_id` last, as token files under `path`.

    A null or empty text is the end id alone. Documents of equal or null id are written like any
    other (null first). An empty table makes files without blocks.
    """
    tokens = stored(tokenised_in_order(docs, tokenizer_path, end_id, id_col, text_col), "token-ids")
    counts = tokens.select("tokens", "width").mapInArrow(_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("token").toPandas()  # a row for each entry of the vocabulary at most
    code = counts[["token"]].assign(bits=code_lengths(counts["n"].to_numpy(np.int64)))
    docs.sparkSession.createDataFrame(code, "token long, bits long").coalesce(1).write.parquet(f"{path}/code")
    token, bits = code["token"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonical = CanonicalCode(token, bits)
        for part in bounded_slices(batches, "tokens"):
            ids, sizes = _numbers(part.column("tokens"), part.column("width")[0].as_py())
            rows = part.column("row").to_numpy()
            # A block ends where it is full, and where a sorted partition ends.
            key = np.stack([rows >> 33, (np.cumsum(sizes) - sizes) // BLOCK_TOKENS])
            first = [*np.flatnonzero((np.diff(key, prepend=-1) != 0).any(axis=0)), len(rows)]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            blocks = {name: [] for name in ("row", "ids", "n_tokens", "payload", "checkpoints")}
            for a, b in zip(first, first[1:]):
                words, starts = canonical.encode(ids[ends[a] : ends[b]])
                blocks["row"].append(rows[a])
                blocks["ids"].append(part.column("id").slice(a, b - a).to_pylist())
                blocks["n_tokens"].append(sizes[a:b])
                blocks["payload"].append(words.tobytes())
                blocks["checkpoints"].append(starts[::CHECKPOINT_TOKENS])
            kind = pa.list_(part.schema.field("id").type)
            yield pa.RecordBatch.from_arrays([pa.array(v, kind) if k == "ids" else pa.array(v) for k, v in blocks.items()], names=[*blocks])

    kind = tokens.schema["id"].dataType.simpleString()
    schema = f"row long, ids array<{kind}>, n_tokens array<long>, payload binary, checkpoints array<long>"
    with small_arrow_batches(docs.sparkSession):
        tokens.mapInArrow(encode, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`id`, `start` (ids of all documents before it), `n_tokens` and `tokens` (little-endian unsigned 32-bit numbers)."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    token, bits = code["token"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonical = CanonicalCode(token, bits)
        for part in bounded_slices(batches, "payload"):
            data, sizes = _numbers(part.column("payload"), 1)
            runs = part.column("checkpoints")
            per_block = runs.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = runs.flatten().to_numpy() + np.repeat((np.cumsum(sizes) - sizes) * 8, per_block)
            n_tokens = part.column("n_tokens")
            docs = n_tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            each = n_tokens.flatten().to_numpy()
            total = np.add.reduceat(each, np.cumsum(docs) - docs)
            counts = np.full(len(starts), CHECKPOINT_TOKENS, np.int64)
            counts[np.cumsum(per_block) - 1] = total - (per_block - 1) * CHECKPOINT_TOKENS
            ids = canonical.decode(data.astype(np.uint8), starts, counts).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(each)])
            tokens = pa.Array.from_buffers(pa.binary(), len(each), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
            within = ends[:-1] - np.repeat(ends[np.cumsum(docs) - docs], docs)
            start = np.repeat(part.column("start").to_numpy(), docs) + within
            columns = [part.column("ids").flatten(), pa.array(start), n_tokens.flatten(), tokens]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "tokens"])

    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    blocks = blocks.withColumn("part", F.shiftright("row", 33)).withColumn("size", size)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each file of the writer
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", before.alias("before"))
    within = F.sum("size").over(Window.partitionBy("part").orderBy("row")) - F.col("size")
    placed = blocks.select("part", "row", within.alias("within"), "size").join(parts, "part")
    placed = placed.select("row", (F.col("before") + F.col("within")).alias("start"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.drop("part", "size").join(placed, "row").mapInArrow(decode, f"id {kind}, start long, n_tokens long, tokens binary")
