"""Documents of equal text, found by a 128-bit content hash and a comparison of the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.tables import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: `id`, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Documents belong together when their normalised texts are equal, byte for byte; the one
    with the `keep` ("smallest" or "largest") id stays. Texts are grouped by hash and text at
    once, so equal hashes of different texts make groups of their own, and each task
    sends one row for all its copies of a text.

    A null text counts as empty. Rows that share id and text are one document, kept or dropped
    together; rows without an id stay only where no copy has one. An empty table gives no rows.
    """
    first = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    groups = texts.groupBy("digest", "content").agg(first("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(
        groups.select("digest", "keep_id", "group_size", F.sha2("content", 256).alias("text_sha256")), "exact-dedup"
    )
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        members = texts.select("id", "digest").join(groups, "digest")
    else:  # different texts with one hash: tell them apart by a second, longer hash of the same bytes
        members = texts.select("id", "digest", F.sha2("content", 256).alias("text_sha256")).join(
            groups, ["digest", "text_sha256"]
        )
    return members.select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
