"""30-second counts of posts per client, and per client and language.

Counts are keyed by the end of the tumbling creation-time bucket (`calc_time`); day and
hour come from `calc_time`. Counting is a hash aggregate with a map-side partial phase,
so a client holding a third of all posts costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.functions.keys import lang_key
from clientpulse.functions.times import bucket_end, day_of, hour_of

BUCKET_SECONDS = 30


def bucket_counts(
    posts: DataFrame,
    keys: tuple[str, ...] = ("device",),
    time_col: str = "created_at",
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """(calc_time, *keys, n, day, hour): posts per key in each `seconds` bucket of `time_col`."""
    counted = posts.groupBy(bucket_end(time_col, seconds).alias("calc_time"), *keys).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.select(
        "calc_time", *keys, "n", day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour")
    )


def device_counts_30s(posts: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Posts per (calc_time, device): calc_time, device, n, day, hour."""
    return bucket_counts(posts, ("device",), time_col)


def device_lang_counts_30s(posts: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Posts per (calc_time, device, lang) with the stored composite key."""
    c = bucket_counts(posts, ("device", "lang"), time_col)
    return c.select("calc_time", "device", "lang", lang_key("device", "lang").alias("key"), "n", "day", "hour")


def arrival_time_device_counts(posts_with_arrival: DataFrame) -> DataFrame:
    """Posts per (arrival bucket, device): a late post counts when it arrives (`kafka_ts`)."""
    return bucket_counts(posts_with_arrival, ("device",), "kafka_ts")


def summed_counts(counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Stored counts added up per (calc_time, *keys): several writers and late posts can give
    one key more than one stored row; readers always add them."""
    s = counts.groupBy("calc_time", *keys).agg(F.sum("n").alias("n"))
    return s.select("calc_time", *keys, "n", day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour"))
