"""Shared defaults for the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.functions.keys import lang_suffix2
from clientpulse.functions.times import epoch_seconds
from clientpulse.operators.trailing import latest_stamp, stamp_bounds
from clientpulse.operators.typed import typed_device_counts, typed_device_lang_counts
from clientpulse.session import use_utc
from clientpulse.sources import tables
from clientpulse.sources.files import path_exists
from clientpulse.streaming.ingest import IngestTables, read_device_counts_table, read_device_lang_counts_table


def typed_device_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed device log: the counts the ingest wrote under `data_dir`, or else the stored text log there."""
    use_utc(spark)
    written = IngestTables(data_dir.rstrip("/"))
    if path_exists(spark, written.device_counts_path):
        return read_device_counts_table(spark, written).select("device", "n", "calc_time", "day", "hour")
    return typed_device_counts(tables.device_count_log(spark, data_dir))


def typed_lang_log(spark: SparkSession, data_dir: str, lang_mode: str = "whole") -> DataFrame:
    """The typed device-language log, from either place, keeping the raw `key` for substring matching."""
    use_utc(spark)
    written = IngestTables(data_dir.rstrip("/"))
    if path_exists(spark, written.device_lang_counts_path):
        counts = read_device_lang_counts_table(spark, written)
        lang = lang_suffix2("key") if lang_mode == "suffix2" else F.col("lang")
        return counts.select("device", lang.alias("lang"), "n", "calc_time", "day", "hour", "key")
    return typed_device_lang_counts(tables.device_lang_count_log(spark, data_dir), lang_mode, keep_key=True)


def chosen_stop(typed: DataFrame, stop=None) -> int:
    """`stop` (a time or its text), or else the newest readable stamp of the log, in epoch seconds."""
    if stop is not None:
        return epoch_seconds(stop)
    return latest_stamp(typed) or 0


def default_grid(typed: DataFrame) -> tuple[int, int]:
    """Frames over the whole log: from its oldest to its newest readable stamp."""
    lo, hi = stamp_bounds(typed)
    if hi is None:
        return 0, -1
    return lo, hi
