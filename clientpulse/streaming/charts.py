"""The data behind the charts, kept current while posts arrive.

After each batch of the ingest, the stops whose trailing interval holds one of its posts are worked out anew from the stored counts, so a
late post corrects all stops it belongs to. They are added to a changelog under the batch's number: a batch that is replayed after a
restart replaces what it wrote, and a reader takes each stop from the newest batch that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientpulse.functions.platforms import TRACKED_DEVICES
from clientpulse.functions.times import day_of, hour_of
from clientpulse.operators.counting import BUCKET_SECONDS
from clientpulse.operators.ranking import top_k_per_group
from clientpulse.operators.trailing import DEFAULT_INTERVAL
from clientpulse.sources.versions import TableVersions
from clientpulse.streaming.ingest import IngestTables, start_ingest, stored_schema, typed_counts
from clientpulse.streaming.running import BATCH_COLUMN, append_updates, read_changelog

COUNTS = "device_lang_counts"
DEVICES_CHART = "devices"
CHART_SCHEMA = "stop_time TIMESTAMP, chart STRING, name STRING, rank INT, n BIGINT"


def _seconds(n: int):
    return F.make_dt_interval(secs=F.lit(n))


def _stops(calc_time: str, interval: int):
    """All stops whose trailing interval holds a stamp."""
    return F.explode(F.sequence(F.col(calc_time), F.col(calc_time) + _seconds(interval), _seconds(BUCKET_SECONDS))).alias("stop_time")


def chart_rows(counts: DataFrame, stops: DataFrame, interval: int = DEFAULT_INTERVAL, k: int = 10, devices=TRACKED_DEVICES) -> DataFrame:
    """The charts at some stops: stop_time, chart, name, rank, n.

    Chart `devices` has the tracked clients. One more chart for each of them, called after it, has the `k` leading
    languages of the counts whose key contains its name.
    """
    bar = lambda chart, name: F.struct(F.lit(chart).alias("chart"), F.col(name).alias("name"))
    bars = [F.when(F.col("device").isin(*devices), bar(DEVICES_CHART, "device")), *(F.when(F.col("key").contains(d), bar(d, "lang")) for d in devices)]
    shown = counts.select("calc_time", F.inline(F.array_compact(F.array(*bars))), "n").groupBy("calc_time", "chart", "name").agg(F.sum("n").alias("n"))
    at_stops = shown.select(_stops("calc_time", interval), "chart", "name", "n").join(stops, "stop_time", "left_semi")
    totals = at_stops.groupBy("stop_time", "chart", "name").agg(F.sum("n").alias("n"))
    most = F.when(F.col("chart") == DEVICES_CHART, len(devices)).otherwise(k)
    return top_k_per_group(totals, ["stop_time", "chart"], "name", max(k, len(devices))).where(F.col("rank") <= most).select("stop_time", "chart", "name", "rank", "n")


def _read_counts(spark: SparkSession, tables: IngestTables, folders: list[str]) -> DataFrame:
    return typed_counts(TableVersions(spark, tables.root).read(folders, *stored_schema(tables, COUNTS)), tables, COUNTS)


def update_charts(spark: SparkSession, tables: IngestTables, batch_id: int, interval: int = DEFAULT_INTERVAL) -> None:
    """Work out anew all stops that a written batch changed. Only the hours around its posts are read."""
    held = TableVersions(spark, tables.root).newest().tables.get(COUNTS, {})
    written = [f for folders in held.values() for f in folders if f.endswith(f"/{BATCH_COLUMN}={batch_id}")]
    if not written:
        return
    stamps = _read_counts(spark, tables, written).select("calc_time").distinct()
    around = F.sequence(F.date_trunc("hour", F.col("calc_time") - _seconds(interval)), F.col("calc_time") + _seconds(interval), _seconds(3600))
    hours = stamps.select(F.explode(around).alias("hour")).distinct().select(day_of("hour").alias("day"), hour_of("hour").alias("hour")).collect()
    counts = _read_counts(spark, tables, [f for day in {h["day"] for h in hours} for f in held.get(day, [])])
    counts = counts.where(F.concat("day", "hour").isin([h["day"] + h["hour"] for h in hours]))
    changed = chart_rows(counts, stamps.select(_stops("calc_time", interval)).distinct(), interval)
    append_updates(changed, batch_id, _path(tables), lambda: newest_stops(spark, tables))


def _path(tables: IngestTables) -> str:
    return f"{tables.root}/charts"


def newest_stops(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Every stop as the newest batch that changed it left it, those after the newest count included."""
    log = read_changelog(spark, _path(tables))
    if log is None:
        return spark.createDataFrame([], CHART_SCHEMA)
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy("stop_time"))
    return log.withColumn("newest", newest).where(F.col(BATCH_COLUMN) == F.col("newest")).drop(BATCH_COLUMN, "newest")


def read_charts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The chart table: one row per stop, chart and name, at stops up to the newest count."""
    held = TableVersions(spark, tables.root).newest().tables.get(COUNTS, {})
    counts = _read_counts(spark, tables, held[max(held)] if held else [])
    return newest_stops(spark, tables).join(F.broadcast(counts.agg(F.max("calc_time").alias("last"))), F.col("stop_time") <= F.col("last")).drop("last")


def start_charts(records: DataFrame, tables: IngestTables, *, trigger: dict | None = None, after_write=None) -> StreamingQuery:
    """Start the ingest with charts that follow each of its batches. `after_write` is called once both are written."""
    if not tables.device_lang_counts or tables.time_basis == "batch":
        raise ValueError("charts need device-language counts in buckets of 30 seconds")

    def follow(batch_id: int) -> None:
        update_charts(records.sparkSession, tables, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return start_ingest(records, tables, trigger=trigger, after_write=follow)
