"""Entry points that write tables (archive, count logs, typed and maintained tables) under
a new folder of the shared checkpoint folder, and return them read back."""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.jobs.common import typed_device_log
from clientpulse.operators import decode
from clientpulse.operators.counting import BUCKET_SECONDS, device_counts_30s
from clientpulse.operators.typed import typed_device_lang_counts
from clientpulse.plans import archive as archive_plans
from clientpulse.plans import batch_log, maintenance
from clientpulse.plans import logs as log_plans
from clientpulse.session import run_folder, use_utc
from clientpulse.sources import tables
from clientpulse.sources.archive import read_archive, write_archive
from clientpulse.sources.count_logs import (
    read_device_log,
    read_lang_log,
    stored_device_rows,
    stored_lang_rows,
    write_count_log,
)
from clientpulse.sources.files import read_partitioned, write_partitioned


def archive_posts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid post written to a Parquet archive under its creation day and hour."""
    use_utc(spark)
    path = f"{run_folder(spark, 'archive_posts_by_hour')}/archive"
    write_archive(decode.decode_messages(tables.topic_records(spark, data_dir)), path)
    back = read_archive(spark, path)
    return back.select("id", "created_ms", "text", F.col("source").alias("device"), "lang", "day", "hour")


def scan_archive_hour(spark: SparkSession, data_dir: str, day: str | None = None, hour: str | None = None) -> DataFrame:
    """One creation hour of the archive (default: its newest hour)."""
    use_utc(spark)
    archive = tables.archive(spark, data_dir)
    if day is None or hour is None:
        newest = archive.agg(F.max(F.concat("day", "hour")).alias("dh")).first()["dh"] or "0000000000"
        day, hour = newest[:8], newest[8:]
    return archive_plans.scan_archive_hour(archive, day, hour)


def write_device_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed device log appended as headerless CSV under day=/hour= folders, read back."""
    path = f"{run_folder(spark, 'write_device_counts_csv')}/device_counts"
    write_count_log(stored_device_rows(typed_device_log(spark, data_dir)), path, "csv")
    return read_device_log(spark, path, "csv")


def write_lang_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed device-language log appended as headerless CSV with the composite key, read back."""
    use_utc(spark)
    path = f"{run_folder(spark, 'write_lang_counts_csv')}/device_lang_counts"
    typed = typed_device_lang_counts(tables.device_lang_count_log(spark, data_dir))
    write_count_log(stored_lang_rows(typed), path, "csv")
    return read_lang_log(spark, path, "csv")


def convert_counts_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both text logs migrated into one typed Parquet table partitioned by day and hour."""
    use_utc(spark)
    path = f"{run_folder(spark, 'convert_counts_to_typed_table')}/typed_counts"
    typed_langs = typed_device_lang_counts(tables.device_lang_count_log(spark, data_dir))
    write_partitioned(maintenance.typed_count_table(typed_device_log(spark, data_dir), typed_langs), path)
    return read_partitioned(spark, path, maintenance.TYPED_TABLE_SCHEMA)


def hourly_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per client written as a table partitioned by day, read back."""
    path = f"{run_folder(spark, 'hourly_rollup_counts')}/hourly"
    rollup = log_plans.hourly_rollup_counts(typed_device_log(spark, data_dir))
    write_partitioned(rollup, path, partition_by=("day",))
    back = read_partitioned(
        spark, path, "hour STRING, device STRING, n BIGINT, rows BIGINT, stamps BIGINT, day STRING"
    )
    return back.select("day", "hour", "device", "n", "rows", "stamps")


def dedupe_archive_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id written as a day/hour partitioned table, read back."""
    use_utc(spark)
    path = f"{run_folder(spark, 'dedupe_archive_by_id')}/archive_by_id"
    write_partitioned(archive_plans.dedupe_archive_by_id(tables.archive(spark, data_dir)), path)
    return read_partitioned(
        spark, path,
        "id BIGINT, copies BIGINT, consistent BOOLEAN, created_ms BIGINT, text STRING, source STRING, lang STRING, "
        "day STRING, hour STRING",
    )


def _archive_hour_span(archive: DataFrame) -> tuple[int, int]:
    row = archive.agg(F.min("created_ms").alias("lo"), F.max("created_ms").alias("hi")).first()
    # Counts are stamped with the end of their bucket, which can lie in the next hour.
    lo_s, hi_s = ((ms or 0) // 1000 // BUCKET_SECONDS * BUCKET_SECONDS + BUCKET_SECONDS for ms in (row["lo"], row["hi"]))
    return lo_s - lo_s % 3600, hi_s - hi_s % 3600 + 3600


def backfill_counts_from_archive(spark: SparkSession, data_dir: str, from_ts=None, to_ts=None) -> DataFrame:
    """30 s device counts stamped in the whole hours [from_ts, to_ts), rebuilt from the archive
    (default: the hours of all its posts), replacing only those partitions."""
    use_utc(spark)
    archive = tables.archive(spark, data_dir)
    if from_ts is None or to_ts is None:
        from_ts, to_ts = _archive_hour_span(archive)
    folder = run_folder(spark, "backfill_counts_from_archive")
    return maintenance.backfill_counts(spark, archive, f"{folder}/device_counts", from_ts, to_ts, folder)


def upsert_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device log (typed, summed per stamp and client) merged with counts of the topic.

    The merge runs twice with the same batch id; the second run changes nothing.
    """
    folder = run_folder(spark, "upsert_device_counts")
    table = f"{folder}/device_counts"
    typed = typed_device_log(spark, data_dir).where(F.col("calc_time").isNotNull())
    base = typed.groupBy("calc_time", "device").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    maintenance.merge_device_counts(spark, table, base, "base", folder)
    records = tables.topic_records(spark, data_dir)
    new = device_counts_30s(decode.decode_messages(records))
    batch_id = _topic_batch_id(records)
    maintenance.merge_device_counts(spark, table, new, batch_id, folder)
    maintenance.merge_device_counts(spark, table, new, batch_id, folder)
    return read_partitioned(spark, table, maintenance.TYPED_COUNTS_SCHEMA)


def _topic_batch_id(records: DataFrame) -> str:
    """Identity of a batch of topic records: its offset range per partition."""
    parts = records.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
    ranges = parts.orderBy("kafka_partition").collect()
    return ";".join(f"{r['kafka_partition']}:{r['lo']}-{r['hi']}" for r in ranges)


def upsert_posts_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """A by-id archive built from the stored archive, then topic posts inserted twice
    (the second insert adds nothing)."""
    use_utc(spark)
    folder = run_folder(spark, "upsert_posts_into_archive")
    table = f"{folder}/archive_by_id"
    archive = tables.archive(spark, data_dir)
    by_id = archive.groupBy("id").agg(F.min(F.struct("created_ms", "text", "source", "lang", "day", "hour")).alias("r"))
    write_partitioned(by_id.select("id", F.lit("archive").alias("origin"), "r.*"), table, mode="errorifexists")
    posts = decode.decode_messages(tables.topic_records(spark, data_dir)).withColumnRenamed("device", "source")
    maintenance.insert_new_posts(spark, table, posts)
    maintenance.insert_new_posts(spark, table, posts)
    return read_partitioned(
        spark, table,
        "id BIGINT, origin STRING, created_ms BIGINT, text STRING, source STRING, lang STRING, day STRING, hour STRING",
    )




def device_counts_without_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 s device counts of a log with batches written more than once, each batch counted once; written by day and hour, read back."""
    use_utc(spark)
    path = f"{run_folder(spark, 'device_counts_without_rewrites')}/device_counts"
    typed = batch_log.typed_batch_counts(tables.read_table(spark, data_dir, tables.BATCH_COUNTS))
    write_partitioned(batch_log.counts_without_rewrites(typed), path)
    return read_partitioned(spark, path, maintenance.TYPED_COUNTS_SCHEMA)
