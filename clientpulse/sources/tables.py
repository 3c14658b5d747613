"""The stored input tables, read by name from a data folder.

Each table is `<data_dir>/<name>.parquet` (a file or a folder of files). Reads declare
nothing beyond the name: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC = "post_messages"
ARCHIVE = "post_archive"
DEVICE_COUNTS = "device_counts"
DEVICE_LANG_COUNTS = "device_lang_counts"
LANG_NAMES = "lang_names"
BATCH_COUNTS = "batch_device_counts"
NATIONS = "nation"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def topic_records(spark: SparkSession, data_dir: str, spread: int | None = None) -> DataFrame:
    """Topic records: value, topic, kafka_partition, kafka_offset, kafka_ts.

    A small topic stored in one piece is read by one task; `spread` deals its records out to so many. Large ones need no such shuffle.
    """
    records = read_table(spark, data_dir, TOPIC)
    return records.repartition(spread) if spread else records


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def device_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEVICE_COUNTS)


def device_lang_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEVICE_LANG_COUNTS)


def lang_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANG_NAMES)
