"""Bring posts back from the quarantine of an ingest into all of its tables.

Some producers send the creation time as text. Such records are set aside when they arrive; here they are read again, added to
the archive and both count tables, and taken out of the quarantine. All of that becomes visible at once, with a new
version of the file lists, so a run that stops halfway has changed nothing and a second run finds nothing left to do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.operators.decode import posts_from_parsed
from clientpulse.sources.files import list_names, write_partitioned
from clientpulse.sources.versions import PARTS, TableVersions, Version
from clientpulse.streaming.ingest import STORED, IngestTables, final_folders, last_committed, parse_batch, table_rows

RECOVERED = "recovered"
RECOVERED_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, id BIGINT, created_ms BIGINT, text STRING, device STRING, lang STRING"


def add_part(spark: SparkSession, root: str, version: Version, table: str, rows: DataFrame, fmt: str = "parquet") -> None:
    """Write rows as a part of a table, and name it in a version that is not published yet."""
    part = f"{PARTS}/{table}/part={uuid.uuid4().hex}"
    write_partitioned(rows, f"{root}/{part}", fmt, mode="errorifexists")
    for day in list_names(spark, f"{root}/{part}"):
        version.add(table, f"{part}/{day}")


def replace_days(
    spark: SparkSession, root: str, version: Version, table: str, days: Iterable[str], folders: list[str], rows: DataFrame, fmt: str = "parquet"
) -> None:
    """Put rows in the place of what `folders` hold of some days of a table, in a version that is not published yet."""
    for day in days:
        version.tables[table][day] = [folder for folder in version.tables[table][day] if folder not in folders]
    add_part(spark, root, version, table, rows, fmt)


def recover_dated_posts(spark: SparkSession, tables: IngestTables) -> int:
    """Recover the quarantined records whose only fault is a creation time given as text; returns their number.

    They are also listed, with their offsets, in a table of their own (see `read_recovered`). Counts must be
    on creation time, as the quarantine does not keep the time of arrival.
    """
    if tables.time_basis != "event":
        raise ValueError("recovered posts can only be counted by creation time")
    versions = TableVersions(spark, tables.root)
    version = versions.newest()
    folders = final_folders(version.folders("rejects"), last_committed(spark, tables))
    rejected = versions.read(folders, STORED["rejects"]).withColumnsRenamed({"reason": "fault", "day": "of_day", "hour": "of_hour"})
    parsed = parse_batch(rejected, tables, date_texts=True).persist()
    try:
        posts = posts_from_parsed(parsed, keep=("kafka_partition", "kafka_offset", "of_day", *tables.post_columns))
        changed = {row["of_day"]: row["count"] for row in posts.groupBy("of_day").count().collect()}
        if not changed:
            return 0
        for table, (rows, fmt) in table_rows(posts, tables).items():
            add_part(spark, tables.root, version, table, rows, fmt)
        add_part(spark, tables.root, version, RECOVERED, posts.select("kafka_partition", "kafka_offset", "id", "created_ms", "text", "device", "lang", "day", "hour"))
        # The other records of these days move to a part without the recovered ones.
        left = parsed.where(F.col("reason").isNotNull() & F.col("of_day").isin(list(changed)))
        left = left.select("kafka_partition", "kafka_offset", "value", F.col("fault").alias("reason"), F.col("of_day").alias("day"), F.col("of_hour").alias("hour"))
        replace_days(spark, tables.root, version, "rejects", changed, folders, left)
        versions.publish(version)
        return sum(changed.values())
    finally:
        parsed.unpersist()


def read_recovered(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """All posts that were ever recovered, with the offsets of their records."""
    versions = TableVersions(spark, tables.root)
    return versions.read(versions.newest().folders(RECOVERED), RECOVERED_SCHEMA)
