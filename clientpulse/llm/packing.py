"""Packing documents into token sequences: vector best-fit over tokens, documents and attention cost."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.llm.arrow_text import bounded_slices, file_encoder
from clientpulse.llm.tables import stored

#: Words that each worker remembers with their tokens. Little else is held here, and a forgotten word is encoded again.
WORDS_KNOWN = 500_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. The attention cost of a sequence is the sum of its pieces' squared lengths."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        # Without a limit of its own, a sequence full of tokens sets the limit: it never binds first.
        most = (self.tokens, self.documents or self.tokens, self.attention or self.tokens**2)
        return np.array(most, np.float64)


def document_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text with `end_id` after them, cut into pieces of at most `max_tokens`.

    Columns: `id`, `piece` (from 0), `start`, `length`, `ids` (little-endian unsigned 32-bit
    numbers). Only texts over `max_tokens` are cut; the first piece takes what is left over, so
    all others are full. A null or empty text is one piece with the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = file_encoder(tokenizer_path, most_words=WORDS_KNOWN)
        for part in bounded_slices(batches, "text"):
            ids, bounds = memo(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            count = -(-sizes // max_tokens)
            doc = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            first = (sizes - 1) % max_tokens + 1
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * max_tokens)
            length = np.where(piece == 0, first[doc], max_tokens)
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            columns = [part.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids binary")


def plan_best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: Capacity, choose: str = "dot") -> np.ndarray:
    """Where the pieces of each length go: rows (length, from_rank, sequence, offset).

    Pieces of one length are alike, so the plan places them in runs: piece number
    `from_rank + i` of a length goes to `sequence + i`. Longest first, each run goes to the open
    sequences that fit it best under every limit: `choose="dot"` takes the smallest dot-product of
    what is left and what is needed, each part weighted by how scarce it is over all pieces;
    `"norm"` takes the smallest weighted norm of what would be left. Only as many pieces as there
    are such sequences go there; the rest look again, and open new sequences at the end.
    """
    limits = capacity.limits()
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1) / limits
    if (needs > 1).any():
        raise ValueError("a piece is larger than a sequence may be")
    weight = counts @ needs / max(counts.sum(), 1)
    weight = weight / weight.sum() if len(lengths) else weight
    # Open sequences in runs that hold the same: what is left of each limit, first number, how many, tokens used.
    left, runs = np.zeros((64, 3)), np.zeros((64, 3), np.int64)
    used, sequences, plan = 0, 0, []
    for i in np.argsort(-lengths, kind="stable"):
        need, length, waiting, rank = needs[i], int(lengths[i]), int(counts[i]), 0
        while waiting:
            fits = np.flatnonzero((left[:used] >= need - 1e-12).all(axis=1) & (runs[:used, 1] > 0))
            if len(fits):
                rest = left[fits]
                score = rest @ (weight * need) if choose == "dot" else ((rest - need) ** 2) @ weight
                at = fits[np.argmin(score)]
                first, size, offset = runs[at]
            else:
                at, first, offset = None, sequences, 0
                each = int(1 / need.max() + 1e-9)  # a new sequence takes as many of this length as it can
                size = -(-waiting // each)
                sequences += size
            placed = min(waiting, size)
            plan.append((length, rank, first, offset))
            after = (left[at] if at is not None else np.ones(3)) - need
            if used + 2 > len(left):
                left, runs = np.concatenate([left, left * 0]), np.concatenate([runs, runs * 0])
            if at is None:
                at, used = used, used + 1
                left[at] = 1
            if placed < size:  # the other sequences of the run stay as they are
                left[used], runs[used] = left[at], (first + placed, size - placed, offset)
                used += 1
            left[at], runs[at] = after, (first, placed, offset + length)
            waiting, rank = waiting - placed, rank + placed
        if used > 4096:  # forget runs that no piece fits any more
            open_runs = left[:used, 0] >= 1 / limits[0] - 1e-12
            left, runs, used = left[:used][open_runs], runs[:used][open_runs], int(open_runs.sum())
            left, runs = np.concatenate([left, np.zeros((64, 3))]), np.concatenate([runs, np.zeros((64, 3), np.int64)])
    return np.array(plan, np.int64).reshape(-1, 4)


def pack_best_fit(pieces: DataFrame, capacity: Capacity = Capacity(), choose: str = "dot") -> DataFrame:
    """`pieces` (with `id`, `piece` and `length`) and where each goes: `sequence_id` and `offset`.

    How many pieces there are of each length, at most one count per possible length, is all the
    plan needs, so it is made once for the whole table and packs as tightly as one packer would.
    Pieces of a length are then numbered in groups by a hash of their id, however many there are.
    An empty table gives no rows. Equal rows are pieces of their own; null ids are packed too. All other columns stay as they
    are, except `sequence_id` and `offset`, which are replaced.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The caller's columns travel in one, so their names can't clash with those used here.
    given = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("given")
    group = F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).cast("int").alias("group")
    pieces = stored(pieces.select(given, "id", "piece", "length", group), "packing")
    sizes = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    totals = sizes.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # no more rows than capacity.tokens
    plan = plan_best_fit(totals["length"].to_numpy(np.int64), totals["n"].to_numpy(np.int64), capacity, choose)
    plan = plan[np.lexsort([plan[:, 1], plan[:, 0]])]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        # The last run of the length that starts at or before the piece's number.
        step = int(plan[:, 1].max()) + 1 + int(number.max()) if len(plan) else 1
        at = np.searchsorted(plan[:, 0] * step + plan[:, 1], length * step + number, side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + number - plan[at, 1], "offset": plan[at, 3]})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    sizes = sizes.select("length", "group", before.alias("before"))
    numbered = pieces.withColumn("number", F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "piece")) - 1)
    numbered = numbered.join(sizes, ["length", "group"]).withColumn("to", place("length", F.col("before") + F.col("number")))
    return numbered.select("given.*", "to.sequence_id", "to.offset")
