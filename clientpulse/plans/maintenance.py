"""Table maintenance: typed conversion, compaction, backfills and merges.

Backfills and merges rewrite only the day/hour partitions that they change; compaction
rewrites the table. All are safe to run again: a rerun leaves the same table.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.functions.times import day_of, epoch_seconds, hour_of, seconds_literal, utc_datetime
from clientpulse.operators.counting import BUCKET_SECONDS, device_counts_30s
from clientpulse.plans.reference_sql import PARSED_TOPIC_CTE, POSTS_CTE, TYPED_DEVICE_COUNTS_CTE
from clientpulse.sources.files import (
    path_exists,
    read_partitioned,
    rename_path,
    write_partitioned,
)

TYPED_COUNTS_SCHEMA = "calc_time TIMESTAMP, device STRING, n BIGINT, day STRING, hour STRING"
TYPED_TABLE_SCHEMA = (
    "table_name STRING, device STRING, lang STRING, n BIGINT, calc_time TIMESTAMP, day STRING, hour STRING"
)


def typed_count_table(typed_devices: DataFrame, typed_langs: DataFrame) -> DataFrame:
    """Both count logs as one typed table (table_name `device` or `device_lang`)."""
    d = typed_devices.select(F.lit("device").alias("table_name"), "device", F.lit(None).cast("string").alias("lang"),
                             "n", "calc_time", "day", "hour")
    lg = typed_langs.select(F.lit("device_lang").alias("table_name"), "device", "lang", "n", "calc_time", "day", "hour")
    return d.unionByName(lg)


# --- compaction ----------------------------------------------------------------------------


def compact_partitions(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> str:
    """Rewrite a day/hour partitioned table so each partition has few, well-sized files.

    Rows are rebalanced by their partition values: adaptive execution gives each small
    partition one writer (one file) and splits a large one into files of the advisory
    size, so a hot hour never lands in a single task. The new copy is written beside
    the table and checked (same row count) before the folders are swapped by two renames;
    for the moment between them there is no table. Files that writers added after the
    copy began are appended to the new table. The old files are kept in the returned
    folder; removing them is left to the caller.
    """
    in_table = lambda file: "/".join(file.split("/")[-3:])  # day=.../hour=.../name
    table = read_partitioned(spark, path, schema, fmt)
    staging = f"{path.rstrip('/')}.compacting-{uuid.uuid4().hex}"
    write_partitioned(table, staging, fmt, mode="errorifexists", rebalance=True)
    if read_partitioned(spark, staging, schema, fmt).count() != table.count():
        raise RuntimeError(f"compacted copy of {path} does not hold the same rows; table left unchanged")
    replaced = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}"
    rename_path(spark, path, replaced)
    rename_path(spark, staging, path)
    copied = set(map(in_table, table.inputFiles()))
    late = [f for f in read_partitioned(spark, replaced, schema, fmt).inputFiles() if in_table(f) not in copied]
    if late:
        write_partitioned(read_partitioned(spark, late, schema, fmt, base_path=replaced), path, fmt)
    return replaced


# --- backfill ------------------------------------------------------------------------------


def rebuild_counts_from_archive(archive: DataFrame, from_ts, to_ts) -> DataFrame:
    """30 s device counts stamped in [from_ts, to_ts), from the archived posts of these buckets."""
    # A bucket is stamped with its end, so its posts were created up to 30 s earlier.
    lo, hi = epoch_seconds(from_ts) - BUCKET_SECONDS, epoch_seconds(to_ts) - BUCKET_SECONDS
    lo_day, hi_day = utc_datetime(lo).strftime("%Y%m%d"), utc_datetime(hi).strftime("%Y%m%d")
    rows = archive.where(F.col("day").between(lo_day, hi_day)).where(
        (F.col("created_ms") >= F.lit(lo * 1000)) & (F.col("created_ms") < F.lit(hi * 1000))
    )
    posts = rows.select(F.timestamp_millis("created_ms").alias("created_at"), F.col("source").alias("device"))
    return device_counts_30s(posts)


def _hours(lo_s: int, hi_s: int) -> list[tuple[str, str]]:
    out, t = [], utc_datetime(lo_s).replace(minute=0, second=0)
    while t < utc_datetime(hi_s):
        out.append((t.strftime("%Y%m%d"), t.strftime("%H")))
        t += timedelta(hours=1)
    return out


def _replace_partitions(spark: SparkSession, staged: str, table_path: str) -> None:
    """Put the staged day/hour partitions in the place of the table's; doing it again changes nothing."""
    rows = read_partitioned(spark, staged, TYPED_COUNTS_SCHEMA).hint("rebalance", "day", "hour")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour").parquet(table_path)


def backfill_counts(spark: SparkSession, archive: DataFrame, table_path: str, from_ts, to_ts, work_dir: str) -> DataFrame:
    """Replace the counts stamped in [from_ts, to_ts) (multiples of 30 s) in a typed count table.

    Only the partitions of these hours are touched; in them, rows stamped outside the range are kept. The new partition
    contents are staged first, so the overwrite never reads what it replaces. A touched
    hour that has no rows any more becomes an empty partition.
    Returns the rebuilt rows read back from the table.
    """
    lo, hi = epoch_seconds(from_ts), epoch_seconds(to_ts)
    rebuilt = rebuild_counts_from_archive(archive, lo, hi).select("calc_time", "device", "n", "day", "hour")
    in_range = (F.col("calc_time") >= seconds_literal(lo)) & (F.col("calc_time") < seconds_literal(hi))
    touched = F.struct("day", "hour").isin([F.struct(F.lit(d), F.lit(h)) for d, h in _hours(lo, hi)])
    content, before = rebuilt, None
    if path_exists(spark, table_path):
        before = read_partitioned(spark, table_path, TYPED_COUNTS_SCHEMA).where(touched)
        content = content.unionByName(before.where(~in_range))
    staged = f"{work_dir}/backfill-{uuid.uuid4().hex}"
    write_partitioned(content, staged, mode="errorifexists")
    hours = read_partitioned(spark, staged, TYPED_COUNTS_SCHEMA).select("day", "hour")
    emptied = before.select("day", "hour").subtract(hours).collect() if before is not None else []
    _replace_partitions(spark, staged, table_path)
    for day, hour in emptied:
        no_rows = spark.createDataFrame([], "calc_time TIMESTAMP, device STRING, n BIGINT")
        no_rows.write.mode("overwrite").parquet(f"{table_path}/day={day}/hour={hour}")
    return read_partitioned(spark, table_path, TYPED_COUNTS_SCHEMA).where(touched & in_range)


# --- merges --------------------------------------------------------------------------------


def merge_device_counts(spark: SparkSession, table_path: str, new_counts: DataFrame, batch_id: str, work_dir: str) -> bool:
    """Add new 30 s counts into a typed count table, keyed by (calc_time, device).

    Only the day/hour partitions that receive new counts are rewritten. Their new content
    is staged under `work_dir`, which must outlast a crash, and noted in
    `<table>_planned_merges`; the batch id is recorded in `<table>_merged_batches` once the
    content is in place. A merge that stopped in between is finished before anything else,
    so each batch counts once. Returns whether the batch was merged now.
    """
    plans, done = (f"{table_path.rstrip('/')}_{log}" for log in ("planned_merges", "merged_batches"))

    def finish(batch: str, staged: str) -> None:
        _replace_partitions(spark, staged, table_path)
        spark.createDataFrame([(batch,)], "batch_id STRING").write.mode("append").parquet(done)

    merged = spark.read.parquet(done) if path_exists(spark, done) else spark.createDataFrame([], "batch_id STRING")
    if path_exists(spark, plans):
        stopped = spark.read.parquet(plans).join(merged, "batch_id", "left_anti").select("batch_id", "staged").collect()
        for batch, staged in stopped:
            finish(batch, staged)
        if batch_id in [batch for batch, _ in stopped]:
            return True
    if not merged.where(F.col("batch_id") == F.lit(batch_id)).isEmpty():
        return False
    new = new_counts.groupBy("calc_time", "device").agg(F.sum("n").alias("n"))
    new = new.select("calc_time", "device", "n", day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour"))
    if path_exists(spark, table_path):
        old = read_partitioned(spark, table_path, TYPED_COUNTS_SCHEMA)
        # Literal hours, of which a batch has few, let the scan skip all other partitions.
        hours = [F.struct(F.lit(day), F.lit(hour)) for day, hour in new.select("day", "hour").distinct().collect()]
        both = old.where(F.struct("day", "hour").isin(hours)).unionByName(new).groupBy("calc_time", "device", "day", "hour").agg(F.sum("n").alias("n"))
    else:
        both = new
    staged = f"{work_dir}/merge-{uuid.uuid4().hex}"
    write_partitioned(both.select("calc_time", "device", "n", "day", "hour"), staged, mode="errorifexists")
    spark.createDataFrame([(batch_id, staged)], "batch_id STRING, staged STRING").write.mode("append").parquet(plans)
    finish(batch_id, staged)
    return True


def insert_new_posts(spark: SparkSession, table_path: str, posts: DataFrame) -> int:
    """Insert posts whose id is not yet in a by-id archive table; existing ids are left alone.

    New posts are reduced to one row per id, anti-joined with the table's ids (a shuffle
    join on id, which is evenly spread), checkpointed, and appended to their creation
    day/hour partitions. Rerunning finds every id present and adds nothing.
    Returns the number of rows inserted.
    """
    one_per_id = posts.groupBy("id").agg(F.min(F.struct("created_ms", "text", "source", "lang", "day", "hour")).alias("r"))
    new = one_per_id.select("id", F.lit("topic").alias("origin"), "r.*")
    if path_exists(spark, table_path):
        ids = spark.read.parquet(table_path).select("id")
        new = new.join(ids, "id", "left_anti")
    new = new.checkpoint()
    n = new.count()
    if n:
        write_partitioned(new, table_path, mode="append")
    return n


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the device log summed per stamp and client, plus the topic's counts.

UPSERT_DEVICE_COUNTS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {PARSED_TOPIC_CTE}, {POSTS_CTE},
base AS (SELECT calc_time, device, coalesce(sum(n), 0) AS n FROM typed_dc WHERE calc_time IS NOT NULL GROUP BY 1, 2),
new AS (SELECT make_timestamp((created_ms // 30000 + 1) * 30000000) AS calc_time, device, count(*) AS n FROM posts GROUP BY 1, 2),
m AS (SELECT calc_time, device, CAST(sum(n) AS BIGINT) AS n FROM (SELECT * FROM base UNION ALL SELECT * FROM new) GROUP BY 1, 2)
SELECT calc_time, device, n, strftime(calc_time, '%Y%m%d') AS day, strftime(calc_time, '%H') AS hour FROM m"""
