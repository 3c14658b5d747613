"""Approximate answers with bounded memory per group: distinct ids, quantiles, samples.

Every sketch here is mergeable, so it is built by a hash aggregate with a map-side
partial phase: a hot group (one client with a third of all posts) costs one small
sketch per task, never a task that holds all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.operators.decode import parse_records, posts_from_parsed

# HLL sketch size (log2 of buckets). At 15 a sketch is exact-by-list up to a few thousand
# ids and has about 0.6% relative error beyond, within the 5% the reports promise; it
# holds at most 32 KiB per group.
HLL_LG_K = 15

# percentile_approx accuracy: rank error at most m / 10000 for m values, exact for small m.
QUANTILE_ACCURACY = 10000


def approx_distinct_posts_per_device(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per creation (day, hour, device): valid records, and estimated distinct post ids."""
    posts = posts_from_parsed(parse_records(records))
    return posts.groupBy("day", "hour", "device").agg(
        F.count(F.lit(1)).alias("posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("est_distinct"),
    )


def approx_distinct_posts_per_hour(archive: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per stored (day, hour) of the archive: rows, and estimated distinct post ids."""
    return archive.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("est_distinct"),
    )


def approx_stamp_count_quantiles(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per device: stamps, and nearest-rank p50 and p95 of its posts per stamp."""
    ok = typed.where(F.col("n").isNotNull() & F.col("calc_time").isNotNull())
    per_stamp = ok.groupBy("device", "calc_time").agg(F.sum("n").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.95], accuracy)
    per_device = per_stamp.groupBy("device").agg(F.count(F.lit(1)).alias("stamps"), q.alias("q"))
    return per_device.select(
        "device", "stamps", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


def sampled_device_share(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per device, from a Bernoulli sample of topic records: sampled posts, the estimated
    total (sample / fraction) and the share of sampled posts.

    A record is kept by a hash of its place in the topic, so a seed names the same records however the
    input is split, and only the kept fraction is parsed. The number
    of kept valid records is counted first (one number back to the driver) and divides
    each device's count, so no step gathers the per-device rows in one task.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    place = F.xxhash64(F.lit(seed), "kafka_partition", "kafka_offset")
    sample = records.where(F.pmod(place, F.lit(1 << 53)) < F.lit(fraction * (1 << 53)))
    posts = posts_from_parsed(parse_records(sample))
    kept = posts.count()
    per = posts.groupBy("device").agg(F.count(F.lit(1)).alias("sample_posts"))
    return per.select(
        "device", "sample_posts", (F.col("sample_posts") / F.lit(fraction)).alias("est_posts"),
        F.try_divide(F.col("sample_posts"), F.lit(kept)).cast("double").alias("share"),
    )
