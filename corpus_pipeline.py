"""From raw documents to training sequences: language filter, exact and near dedup, packing.

Each stage takes (spark, docs, tables folder) and works on all that the stage before it kept.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.llm.exact_dedup import exact_duplicates
from clientpulse.llm.language_id import identify_language, language_dictionaries
from clientpulse.llm.packing import Capacity, document_pieces, pack_best_fit
from clientpulse.llm.queries import tokenizer_file
from clientpulse.llm.simhash import near_duplicates
from clientpulse.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is clear. Those without letters, or too close between two languages, go.

    Languages are learned from the labels in the table. Where it has none, no language is known or rejected, and all documents stay.
    """
    dictionaries = language_dictionaries(docs)
    if not dictionaries:
        return docs
    found = identify_language(F.col("text"), dictionaries)
    return docs.where(~found["rejected"])


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a stored number each, as ids can be missing or repeated, and the name of its column."""
    row = "row"
    while row in docs.columns:
        row += "_"
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The documents but for those whose number is in `dropped.id.row`."""
    return docs.join(dropped.select(F.col("id.row").alias(row)), row, "left_anti").drop(row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text stays, whatever the case of A-Z: the one of the largest id."""
    docs, row = _numbered(docs)
    keyed = docs.select("text", F.struct("doc_id", F.col(row).alias("row")).alias("key"))
    copies = exact_duplicates(keyed, keep="largest", id_col="key").where("id.row <> keep_id.row")
    return _without(docs, row, copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies stays: the one of the smallest id."""
    docs, row = _numbered(docs)
    keyed = docs.select("text", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col(row).alias("row")).alias("key"))
    copies = near_duplicates(keyed, shingle_words=4, max_distance=4, id_col="key").where("id.row <> component_id.row")
    return _without(docs, row, copies)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Which tokens of which document go where in the training sequences of 2048 tokens."""
    pieces = document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), max_tokens=2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(pieces, Capacity(tokens=2048)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over `documents`, each written before the next one reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
