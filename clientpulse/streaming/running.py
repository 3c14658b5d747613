"""Never-expiring running totals kept by Structured Streaming state.

A streaming aggregate in `update` mode emits, per micro-batch, the keys whose totals
changed. Each batch's updates are appended to a changelog table (partitioned by batch,
rewritten as a whole on replay). Every SNAPSHOT_EVERY batches all totals are written to a snapshot, so
the current totals are the newest version of each key in the last snapshot and the few batches after it. State holds one row per key (client, or client and language, or hour and client),
so it grows with distinct keys, never with posts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientpulse.operators.decode import parse_records, posts_from_parsed
from clientpulse.sources.files import list_names, rename_path

BATCH_COLUMN = "batch"
SNAPSHOT_EVERY = 100


def streaming_posts(records: DataFrame) -> DataFrame:
    """Valid posts of a streaming DataFrame of topic records."""
    return posts_from_parsed(parse_records(records), keep=("kafka_ts",))


def append_updates(df: DataFrame, batch_id: int, path: str, current: Callable[[], DataFrame]) -> None:
    """Add what a batch changed to the changelog at `path`. `current` reads the newest state from it, for snapshots."""
    df.withColumn(BATCH_COLUMN, F.lit(int(batch_id))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH_COLUMN).parquet(path)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        take_snapshot(df.sparkSession, path, current, batch_id)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def take_snapshot(spark: SparkSession, path: str, current: Callable[[], DataFrame], batch_id: int) -> None:
    """Write the newest state up to a batch. The snapshot appears by one rename, so one that was cut off is not seen, and a
    replayed batch leaves an earlier snapshot of it as it is."""
    if str(batch_id) in list_names(spark, _snapshots(path)):
        return
    unfinished = f"{_snapshots(path)}/_{uuid.uuid4().hex}"
    current().write.parquet(unfinished)
    rename_path(spark, unfinished, f"{_snapshots(path)}/{batch_id}")


def files_to_read(spark: SparkSession, path: str) -> tuple[int | None, list[str]]:
    """The last batch in a snapshot, and the folders of the batches after it."""
    last = max(map(int, list_names(spark, _snapshots(path))), default=None)
    batches = [name for name in list_names(spark, path) if name.startswith(f"{BATCH_COLUMN}=")]
    return last, [f"{path}/{name}" for name in batches if last is None or int(name.rpartition("=")[2]) > last]


def read_changelog(spark: SparkSession, path: str) -> DataFrame | None:
    """The last snapshot and all that changed after it, with the `batch` of each row; None before the first batch."""
    last, batches = files_to_read(spark, path)
    parts = [spark.read.option("basePath", path).parquet(*batches)] if batches else []
    if last is not None:
        parts.append(spark.read.parquet(f"{_snapshots(path)}/{last}").withColumn(BATCH_COLUMN, F.lit(last)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def start_running_totals(
    records: DataFrame, keys: tuple[str, ...], path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start a running count of valid posts per `keys`, writing updates under `path`."""
    totals = streaming_posts(records).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    w = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: append_updates(df, bid, path, lambda: current_totals(df.sparkSession, path, keys)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    return w.start()


def current_totals(spark: SparkSession, path: str, keys: tuple[str, ...]) -> DataFrame:
    """The newest total of every key in a changelog written by `start_running_totals`."""
    log = read_changelog(spark, path)
    latest = (spark.read.parquet(path) if log is None else log).groupBy(*keys).agg(F.max_by("n", BATCH_COLUMN).alias("n"))
    return latest.select(*keys, "n")


def start_hourly_counts(
    records: DataFrame, path: str, checkpoint: str, watermark: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Running posts per creation (day, hour, device).

    Without `watermark` nothing is ever dropped and state keeps one row per hour and client.
    With a watermark (say "6 hours"), counts are grouped by an event-time hour window, so
    Spark evicts the state of hours older than the watermark; posts arriving later than that
    are then left out. Updates are written as in `start_running_totals`.
    """
    if watermark is None:
        return start_running_totals(records, ("day", "hour", "device"), path, checkpoint, trigger)
    hourly = streaming_posts(records).withWatermark("created_at", watermark).groupBy(
        F.window("created_at", "1 hour").alias("w"), "device"
    ).agg(F.count(F.lit(1)).alias("n"))
    out = hourly.select(
        F.date_format("w.start", "yyyyMMdd").alias("day"), F.date_format("w.start", "HH").alias("hour"), "device", "n"
    )
    w = (
        out.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: append_updates(df, bid, path, lambda: current_totals(df.sparkSession, path, ("day", "hour", "device"))))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    return w.start()
