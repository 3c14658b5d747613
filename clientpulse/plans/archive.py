"""Analyses and maintenance of the post archive (id, created_ms, text, source, lang, day, hour)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.functions.platforms import platform_of
from clientpulse.functions.times import stamp_from_millis

ARCHIVE_COLUMNS = ("id", "created_ms", "text", "source", "lang", "day", "hour")


def scan_archive_all(archive: DataFrame) -> DataFrame:
    """Every archived row with `created_at` added."""
    return archive.select("id", "created_ms", stamp_from_millis("created_ms").alias("created_at"),
                          "text", "source", "lang", "day", "hour")


def scan_archive_hour(archive: DataFrame, day: str, hour: str) -> DataFrame:
    """Rows of one creation day and hour; on a partitioned archive only that folder is read."""
    if len(hour) != 2 or not hour.isdigit() or len(day) != 8 or not day.isdigit():
        raise ValueError("day is yyyyMMdd and hour is HH with a leading zero")
    return archive.where((F.col("day") == F.lit(day)) & (F.col("hour") == F.lit(hour))).select(*ARCHIVE_COLUMNS)


def hourly_post_volume_from_archive(archive: DataFrame) -> DataFrame:
    """Per (day, hour, source): rows and distinct ids (exact; the distinct step shuffles on (key, id))."""
    return archive.groupBy("day", "hour", "source").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_posts")
    )


def new_devices_per_hour(archive: DataFrame) -> DataFrame:
    """Per (day, hour): how many sources have their earliest post in that hour.

    The archive is first reduced to one number per source and hour, so only few rows reach the aggregate of structs.
    """
    hours = archive.groupBy("source", "day", "hour").agg(F.min("created_ms").alias("created_ms"))
    first = hours.groupBy("source").agg(F.min(F.struct("created_ms", "day", "hour")).alias("f"))
    return first.groupBy(F.col("f.day").alias("day"), F.col("f.hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("new_devices")
    )


def language_share_by_platform(archive: DataFrame) -> DataFrame:
    """Per platform and language: archived posts and share of the platform's posts."""
    rows = archive.withColumn("platform", platform_of("source")).where(F.col("platform").isNotNull())
    per = rows.groupBy("platform", "lang").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("platform"))
    return per.select("platform", "lang", "posts", F.try_divide(F.col("posts"), total).alias("share"))


def dedupe_archive_by_id(archive: DataFrame) -> DataFrame:
    """One row per id: copies, whether all copies are equal, and the values of one copy.

    All copies are equal exactly when the smallest and the largest row (as structs) are
    equal, so the check needs no pass of its own.
    """
    row = F.struct(*ARCHIVE_COLUMNS)
    per = archive.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    return per.select(
        "id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("consistent"),
        *[F.col(f"lo.{c}").alias(c) for c in ARCHIVE_COLUMNS if c != "id"],
    )


def publish_posts_as_json(archive: DataFrame) -> DataFrame:
    """One JSON message per archived row (no key): id, value.

    Null text or lang is left out of the object, which readers treat as null.
    """
    message = F.struct(
        F.col("id").alias("id"), F.col("created_ms").alias("createdAt"), "text", "source", "lang"
    )
    return archive.select("id", F.to_json(message).alias("value"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCAN_ARCHIVE_ALL_SQL = """SELECT id, created_ms, make_timestamp(created_ms * 1000) AS created_at, text, source, lang, day, hour
FROM post_archive"""

HOURLY_POST_VOLUME_FROM_ARCHIVE_SQL = """SELECT day, hour, source, count(*) AS posts, count(DISTINCT id) AS distinct_posts
FROM post_archive GROUP BY day, hour, source"""

NEW_DEVICES_PER_HOUR_SQL = """WITH f AS (SELECT source, arg_min(day, (created_ms, day, hour)) AS day,
                  arg_min(hour, (created_ms, day, hour)) AS hour FROM post_archive GROUP BY source)
SELECT day, hour, count(*) AS new_devices FROM f GROUP BY day, hour"""

LANGUAGE_SHARE_BY_PLATFORM_SQL = """WITH p AS (
  SELECT CASE WHEN source IN ('Twitter for iPhone', 'Twitter for iPad') THEN 'iOS'
              WHEN source = 'Twitter for Android' THEN 'Android' END AS platform, lang FROM post_archive),
per AS (SELECT platform, lang, count(*) AS posts FROM p WHERE platform IS NOT NULL GROUP BY 1, 2)
SELECT platform, lang, posts, CAST(posts AS DOUBLE) / sum(posts) OVER (PARTITION BY platform) AS share FROM per"""

DEDUPE_ARCHIVE_BY_ID_COUNTS_SQL = """SELECT id, count(*) AS copies,
  count(DISTINCT (created_ms, text, source, lang, day, hour)) = 1 AS consistent
FROM post_archive GROUP BY id"""

SCAN_NEWEST_ARCHIVE_HOUR_SQL = """SELECT id, created_ms, text, source, lang, day, hour FROM post_archive
WHERE day || hour = (SELECT max(day || hour) FROM post_archive)"""

ARCHIVE_COUNTS_30S_SQL = """WITH c AS (
  SELECT make_timestamp((created_ms // 30000 + 1) * 30000000) AS calc_time, source AS device, count(*) AS n
  FROM post_archive GROUP BY 1, 2)
SELECT calc_time, device, n, strftime(calc_time, '%Y%m%d') AS day, strftime(calc_time, '%H') AS hour FROM c"""


def platform_share_by_hour(archive: DataFrame) -> DataFrame:
    """Per creation (day, hour): iOS and Android posts and the iOS share of the two.

    One hash aggregate with conditional counts; hours without iOS or Android posts are left out.
    """
    platform = platform_of("source")
    per = archive.groupBy("day", "hour").agg(
        F.count_if(platform == "iOS").alias("ios_posts"),
        F.count_if(platform == "Android").alias("android_posts"),
    )
    both = F.col("ios_posts") + F.col("android_posts")
    return per.where(both > 0).select(
        "day", "hour", "ios_posts", "android_posts", F.try_divide(F.col("ios_posts"), both).alias("ios_share")
    )


PLATFORM_SHARE_BY_HOUR_SQL = """WITH p AS (
  SELECT day, hour,
    count(*) FILTER (WHERE source IN ('Twitter for iPhone', 'Twitter for iPad')) AS ios_posts,
    count(*) FILTER (WHERE source = 'Twitter for Android') AS android_posts
  FROM post_archive GROUP BY day, hour)
SELECT day, hour, ios_posts, android_posts, CAST(ios_posts AS DOUBLE) / (ios_posts + android_posts) AS ios_share
FROM p WHERE ios_posts + android_posts > 0"""
