"""Entry points over the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.plans import archive as plans
from clientpulse.session import run_folder, use_utc
from clientpulse.sources import tables
from clientpulse.sources.topic import publish


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.archive(spark, data_dir)


def scan_archive_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole archive with created_at added."""
    return plans.scan_archive_all(_archive(spark, data_dir))


def hourly_post_volume_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour and client: archived rows and distinct ids."""
    return plans.hourly_post_volume_from_archive(_archive(spark, data_dir))


def new_devices_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour: how many clients post for the first time."""
    return plans.new_devices_per_hour(_archive(spark, data_dir))


def language_share_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of iOS and of Android archived posts."""
    return plans.language_share_by_platform(_archive(spark, data_dir))


def publish_posts_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts published as JSON messages (one text line each, no key), read back with their ids."""
    path = f"{run_folder(spark, 'publish_posts_as_json')}/topic"
    publish(plans.publish_posts_as_json(_archive(spark, data_dir)), path=path)
    back = spark.read.text(path)
    return back.select(F.from_json("value", "id BIGINT").getField("id").alias("id"), "value")


def platform_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour: iOS and Android archived posts and the iOS share."""
    return plans.platform_share_by_hour(_archive(spark, data_dir))
