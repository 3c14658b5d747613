"""Entry points of the streaming jobs, run to completion over the stored topic.

The stored `post_messages` table is read as a file topic (the same columns a Kafka source
gives); each job writes its tables under a new folder of the shared checkpoint folder,
runs with an available-now trigger, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.functions.times import day_of, hour_of
from clientpulse.operators.counting import device_counts_30s, device_lang_counts_30s, summed_counts
from clientpulse.operators.decode import decode_messages
from clientpulse.operators.trailing import DEFAULT_INTERVAL
from clientpulse.plans.trailing import usage_report
from clientpulse.session import run_folder, use_utc
from clientpulse.sources import tables
from clientpulse.sources.topic import read_topic_stream, spool_topic
from clientpulse.streaming import charts, deletions, heavy_hitters, recovery, running
from clientpulse.streaming.drill import run_with_interruptions
from clientpulse.streaming.ingest import (
    IngestTables,
    read_archive_table,
    read_device_counts_table,
    read_device_lang_counts_table,
    read_rejects_table,
    run_available_now,
)

# Records per 30 s trigger when the producer pauses 10 ms per message (its deployed
# setting); a 1000 ms pause gives 30 and a 500 ms pause 60.
DEFAULT_MAX_RECORDS = 3000


def max_records_for_pause(pause_ms: int, trigger_ms: int = 30_000) -> int:
    """Records per trigger equivalent to a producer that sleeps `pause_ms` per message."""
    return max(1, trigger_ms // max(1, pause_ms))


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic_stream(spark, tables.table_path(data_dir, tables.TOPIC))


def _ingest(spark: SparkSession, data_dir: str, job: str, **flags) -> IngestTables:
    t = IngestTables(run_folder(spark, job), **flags)
    run_available_now(_topic_stream(spark, data_dir), t)
    return t


def _device_counts(spark: SparkSession, t: IngestTables) -> DataFrame:
    return summed_counts(read_device_counts_table(spark, t), ("device",))


def stream_ingest_posts(spark: SparkSession, data_dir: str, spread: int | None = None) -> DataFrame:
    """The ingest over the whole topic; returns the device-count table summed per key."""
    return _device_counts(spark, _ingest(spark, data_dir, "stream_ingest_posts", spread=spread))


def ingest_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the ingest once over everything on the topic, then once more with the same
    checkpoint (which finds nothing new and writes nothing)."""
    t = IngestTables(run_folder(spark, "ingest_available_now"))
    run_available_now(_topic_stream(spark, data_dir), t)
    run_available_now(_topic_stream(spark, data_dir), t)
    return _device_counts(spark, t)


def switchable_sinks(spark: SparkSession, data_dir: str, archive: bool = True, device_counts: bool = True,
                     device_lang_counts: bool = True) -> DataFrame:
    """One decoded stream feeding the tables switched on; reports what each table holds."""
    t = _ingest(spark, data_dir, "switchable_sinks", archive=archive, device_counts=device_counts,
                device_lang_counts=device_lang_counts)
    parts = []
    if device_counts:
        parts.append(read_device_counts_table(spark, t).agg(F.sum("n").alias("posts")).withColumn("table_name", F.lit("device_counts")))
    if device_lang_counts:
        parts.append(read_device_lang_counts_table(spark, t).agg(F.sum("n").alias("posts")).withColumn("table_name", F.lit("device_lang_counts")))
    if archive:
        parts.append(read_archive_table(spark, t).agg(F.count(F.lit(1)).alias("posts")).withColumn("table_name", F.lit("archive")))
    flags = spark.createDataFrame(
        [("device_counts", device_counts), ("device_lang_counts", device_lang_counts), ("archive", archive)],
        "table_name STRING, written BOOLEAN",
    )
    if not parts:
        return flags.withColumn("posts", F.lit(None).cast("bigint"))
    written = parts[0]
    for p in parts[1:]:
        written = written.unionByName(p)
    return flags.join(written, "table_name", "left").select(
        "table_name", "written", F.when(F.col("written"), F.coalesce("posts", F.lit(0))).cast("bigint").alias("posts")
    )


def usage_report_from_ingest(spark: SparkSession, data_dir: str, stop="2024-03-10 00:00:00", interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """The ingest over the whole topic, then clients, platforms and their languages in an interval, from the count tables it wrote."""
    t = _ingest(spark, data_dir, "usage_report_from_ingest")
    return usage_report(read_device_counts_table(spark, t), read_device_lang_counts_table(spark, t), stop, interval)


def recover_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest over the whole topic, then its quarantine gone through for posts whose creation time came as text.

    The second time there is nothing left to recover. Returns the recovered posts.
    """
    t = _ingest(spark, data_dir, "recover_rejected_posts")
    recovery.recover_dated_posts(spark, t)
    recovery.recover_dated_posts(spark, t)
    found = recovery.read_recovered(spark, t)
    return found.select("kafka_partition", "kafka_offset", "id", "created_ms", "text", "device", "lang", "day", "hour")


def apply_deletion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest over the whole topic, then deleted posts and those of closed accounts taken out of its tables.

    The second time there is nothing left to take out. Returns the device-language counts that are left.
    """
    t = _ingest(spark, data_dir, "apply_deletion_notices", notices=True)
    deletions.apply_deletions(spark, t)
    deletions.apply_deletions(spark, t)
    return summed_counts(read_device_lang_counts_table(spark, t), ("device", "lang"))


def live_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest over the whole topic with charts that follow it; returns the chart table."""
    t = IngestTables(run_folder(spark, "live_chart_tables"), archive=False, device_counts=False)
    charts.start_charts(_topic_stream(spark, data_dir), t, trigger={"availableNow": True}).awaitTermination()
    return charts.read_charts(spark, t)


def rate_limited_intake(spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """The ingest taking at most `max_records` topic records per micro-batch."""
    use_utc(spark)
    folder = run_folder(spark, "rate_limited_intake")
    spool_topic(tables.topic_records(spark, data_dir), f"{folder}/topic", max_records)
    t = IngestTables(f"{folder}/tables")
    run_available_now(read_topic_stream(spark, f"{folder}/topic", max_files_per_trigger=1), t)
    return _device_counts(spark, t)


def resume_ingest_after_stop(spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """The ingest cut off three times (after a batch's write, before its commit) and each time
    restarted from its checkpoint; the last run drains the topic.

    Sessions that are cut off take at most `max_records` records per micro-batch. The last one takes what has piled up at
    once, so the number of batches does not grow with the topic.
    """
    use_utc(spark)
    folder = run_folder(spark, "resume_ingest_after_stop")
    spool_topic(tables.topic_records(spark, data_dir), f"{folder}/topic", max_records)
    t = IngestTables(f"{folder}/tables")
    topic = f"{folder}/topic"
    run_with_interruptions(
        lambda: read_topic_stream(spark, topic, max_files_per_trigger=1), t, make_backlog=lambda: read_topic_stream(spark, topic)
    )
    return _device_counts(spark, t)


def stream_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive written continuously by the ingest, read back."""
    t = _ingest(spark, data_dir, "stream_archive_posts", device_counts=False, device_lang_counts=False)
    return read_archive_table(spark, t).select(
        "id", "created_ms", "text", F.col("source").alias("device"), "lang", "day", "hour"
    )


def stream_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of undecodable records written by the ingest."""
    t = _ingest(spark, data_dir, "stream_reject_quarantine")
    return read_rejects_table(spark, t).select("kafka_partition", "kafka_offset", "value", "reason")


def stream_device_lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 s device-language counts written by the ingest, summed per key."""
    t = _ingest(spark, data_dir, "stream_device_lang_counts", archive=False, device_counts=False)
    stored = read_device_lang_counts_table(spark, t)
    s = stored.groupBy("calc_time", "device", "lang", "key").agg(F.sum("n").alias("n"))
    return s.select("calc_time", "device", "lang", "key", "n", day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour"))


def _running(spark: SparkSession, data_dir: str, job: str, keys: tuple[str, ...]) -> DataFrame:
    folder = run_folder(spark, job)
    q = running.start_running_totals(
        _topic_stream(spark, data_dir), keys, f"{folder}/totals", f"{folder}/_checkpoint", {"availableNow": True}
    )
    q.awaitTermination()
    return running.current_totals(spark, f"{folder}/totals", keys)


def running_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-expiring running totals per client over the stream."""
    return _running(spark, data_dir, "running_device_totals", ("device",))


def running_device_lang_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-expiring running totals per client and language over the stream."""
    return _running(spark, data_dir, "running_device_lang_totals", ("device", "lang"))


def stream_hourly_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running posts per creation hour and client, late posts included."""
    return _running(spark, data_dir, "stream_hourly_device_counts", ("day", "hour", "device"))


def approx_top_languages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent languages over the whole stream, from a bounded summary."""
    folder = run_folder(spark, "approx_top_languages")
    q = heavy_hitters.start_frequent_languages(
        _topic_stream(spark, data_dir), f"{folder}/summary", f"{folder}/_checkpoint", trigger={"availableNow": True}
    )
    q.awaitTermination()
    return heavy_hitters.top_frequent(spark, f"{folder}/summary", k)


def preview_count_stream(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Prints the first rows of both count streams to the console, and returns the first
    rows of the device and device-language counts of the topic as one preview table."""
    stream = running.streaming_posts(_topic_stream(spark, data_dir))
    folder = run_folder(spark, "preview_count_stream")
    for name, counts in (("device_counts", device_counts_30s(stream)), ("device_lang_counts", device_lang_counts_30s(stream))):
        q = (counts.writeStream.format("console").option("numRows", rows).option("truncate", "false")
             .outputMode("update").option("checkpointLocation", f"{folder}/{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    posts = decode_messages(tables.topic_records(spark, data_dir))
    dev = device_counts_30s(posts).select(F.lit("device_counts").alias("table_name"), "calc_time",
                                          F.col("device").alias("key"), "n")
    lang = device_lang_counts_30s(posts).select(F.lit("device_lang_counts").alias("table_name"), "calc_time", "key", "n")
    return dev.orderBy("calc_time", "key").limit(rows).unionByName(lang.orderBy("calc_time", "key").limit(rows))
