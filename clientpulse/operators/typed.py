"""Typed views of the text count logs (key, value, calculate_time, day, hour)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.functions.keys import lang_suffix2, split_lang_key
from clientpulse.functions.numbers import parse_count
from clientpulse.functions.times import parse_stamp

LANG_MODES = ("whole", "suffix2")


def typed_device_counts(log: DataFrame) -> DataFrame:
    """device, n (64-bit, null when unreadable), calc_time (null when unreadable), day, hour."""
    return log.select(
        F.col("key").alias("device"),
        parse_count("value").alias("n"),
        parse_stamp("calculate_time").alias("calc_time"),
        "day",
        "hour",
    )


def typed_device_lang_counts(log: DataFrame, lang_mode: str = "whole", keep_key: bool = False) -> DataFrame:
    """device, lang, n, calc_time, day, hour, with the key split at its last separator.

    `lang_mode="suffix2"` takes the key's last two characters as the language instead.
    `keep_key` also keeps the raw `key`, for matching clients by substring.
    """
    if lang_mode not in LANG_MODES:
        raise ValueError(f"lang_mode must be one of {LANG_MODES}")
    device, lang = split_lang_key("key")
    if lang_mode == "suffix2":
        lang = lang_suffix2("key")
    return log.select(
        device.alias("device"),
        lang.alias("lang"),
        parse_count("value").alias("n"),
        parse_stamp("calculate_time").alias("calc_time"),
        "day",
        "hour",
        *(["key"] if keep_key else []),
    )


def bad_count_rows(device_log: DataFrame, lang_log: DataFrame) -> DataFrame:
    """Raw rows of either log whose count does not read as a number, tagged with the log's name."""
    cols = ("key", "value", "calculate_time", "day", "hour")

    def bad(df: DataFrame, name: str) -> DataFrame:
        return df.where(parse_count("value").isNull()).select(F.lit(name).alias("table_name"), *cols)

    return bad(device_log, "device_counts").unionByName(bad(lang_log, "device_lang_counts"))
