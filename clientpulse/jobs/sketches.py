"""Entry points of the approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientpulse.jobs.common import typed_device_log
from clientpulse.plans import sketches
from clientpulse.session import use_utc
from clientpulse.sources import tables


def approx_distinct_posts_per_device(spark: SparkSession, data_dir: str, spread: int | None = None) -> DataFrame:
    """Per creation hour and client: posts and estimated distinct post ids (HLL)."""
    use_utc(spark)
    return sketches.approx_distinct_posts_per_device(tables.topic_records(spark, data_dir, spread))


def approx_distinct_posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive hour: rows and estimated distinct post ids (HLL)."""
    use_utc(spark)
    return sketches.approx_distinct_posts_per_hour(tables.archive(spark, data_dir))


def approx_stamp_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: stamps and approximate median and 95th percentile of posts per stamp."""
    return sketches.approx_stamp_count_quantiles(typed_device_log(spark, data_dir))


def sampled_device_share(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per client: posts, estimated total and share from a 1% Bernoulli sample of records."""
    use_utc(spark)
    # Sample the records as stored (before any reshuffle), so a seed picks the same records
    # whatever the number of cores.
    return sketches.sampled_device_share(tables.read_table(spark, data_dir, tables.TOPIC), fraction, seed)
