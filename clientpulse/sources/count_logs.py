"""The 30-second count logs in their stored layout: headerless rows of key, value and
calculateTime under day=/hour= folders (CSV as the analysts read it, or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.functions.keys import lang_key, split_lang_key
from clientpulse.functions.times import format_stamp, parse_stamp
from clientpulse.sources.files import read_partitioned, write_partitioned

STORED_COUNT_SCHEMA = "key STRING, value BIGINT, calculateTime STRING, day STRING, hour STRING"
RAW_COUNT_SCHEMA = "key STRING, value STRING, calculateTime STRING, day STRING, hour STRING"


def stored_device_rows(counts: DataFrame) -> DataFrame:
    """(device, n, calc_time, day, hour) -> stored (key, value, calculateTime, day, hour)."""
    return counts.select(
        F.col("device").alias("key"), F.col("n").alias("value"),
        format_stamp("calc_time").alias("calculateTime"), "day", "hour",
    )


def stored_lang_rows(counts: DataFrame) -> DataFrame:
    """(device, lang, n, calc_time, day, hour) -> stored rows with the composite key."""
    return counts.select(
        lang_key("device", "lang").alias("key"), F.col("n").alias("value"),
        format_stamp("calc_time").alias("calculateTime"), "day", "hour",
    )


def write_count_log(stored: DataFrame, path: str, fmt: str = "csv", mode: str = "append") -> None:
    write_partitioned(stored, path, fmt, mode)


def read_device_log(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Stored device counts read back typed: device, n, calc_time, day, hour."""
    raw = read_partitioned(spark, path, STORED_COUNT_SCHEMA, fmt)
    return raw.select(
        F.col("key").alias("device"), F.col("value").alias("n"),
        parse_stamp("calculateTime").alias("calc_time"), "day", "hour",
    )


def read_lang_log(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Stored device-language counts read back and split at the last separator."""
    raw = read_partitioned(spark, path, STORED_COUNT_SCHEMA, fmt)
    device, lang = split_lang_key("key")
    return raw.select(
        device.alias("device"), lang.alias("lang"), F.col("value").alias("n"),
        parse_stamp("calculateTime").alias("calc_time"), "day", "hour",
    )


def read_raw_log(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A stored log with its count as text, as written by other producers."""
    return read_partitioned(spark, path, RAW_COUNT_SCHEMA, fmt).withColumnRenamed("calculateTime", "calculate_time")


def read_device_log_hour(spark: SparkSession, path: str, day: str, hour: str, fmt: str = "csv") -> DataFrame:
    """One day/hour folder of a stored device log, typed; only that folder is listed and read."""
    if len(day) != 8 or not day.isdigit() or len(hour) != 2 or not hour.isdigit():
        raise ValueError("day is yyyyMMdd and hour is HH with a leading zero")
    return read_device_log(spark, path, fmt).where((F.col("day") == F.lit(day)) & (F.col("hour") == F.lit(hour)))
