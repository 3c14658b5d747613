"""The ingest job: topic stream -> decoded posts -> archive, 30 s counts and quarantine.

The stream is decoded once (one JSON parse), and each persisted micro-batch feeds every enabled
table. Writes are repeatable: each table is partitioned by day, hour and `batch`, and a
batch replaces exactly its own partitions (dynamic partition overwrite). If the job dies
after writing a batch but before Spark commits it, the restarted query replays that
batch from the checkpointed offsets and rewrites the same partitions, so no post is lost
or counted twice.

Counts are on creation time (the end of the 30 s bucket the post was created in), with
no watermark: a late post adds a row to its creation bucket in a later batch, and readers
add stored rows up per key. `time_basis="arrival"` buckets by arrival time instead, so a
late post counts when it arrives; both are taken from the records. `time_basis="batch"`
stamps all counts of a micro-batch with the batch's processing time; that time is fixed
in the query's offset log, so a replayed batch gets the same stamp.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientpulse.functions.keys import lang_key, split_lang_key
from clientpulse.functions.times import bucket_end, day_of, hour_of, parse_stamp
from clientpulse.operators.counting import device_counts_30s, device_lang_counts_30s
from clientpulse.operators.decode import parse_records, post_fields, rejects_from_parsed
from clientpulse.sources.archive import archive_rows
from clientpulse.sources.count_logs import stored_device_rows, stored_lang_rows
from clientpulse.sources.files import CSV_OPTIONS, CSV_READ_OPTIONS, list_names
from clientpulse.sources.versions import TableVersions

#: What each count table counts by, beside the time.
COUNT_KEYS = {"device_counts": ("device",), "device_lang_counts": ("device", "lang")}
BATCH_COLUMN = "batch"
BATCH_TIME = "_batch_time"
#: Offsets of one topic partition that are looked at together when runs of them are found.
BLOCK_OFFSETS = 10_000


def _counts(posts: DataFrame, keys: tuple[str, ...], bucket_time: str | None) -> DataFrame:
    """30 s bucket counts, or per-batch counts stamped with the batch time when `bucket_time` is None."""
    if bucket_time is not None:
        return device_counts_30s(posts, bucket_time) if keys == ("device",) else device_lang_counts_30s(posts, bucket_time)
    c = posts.groupBy(F.col(BATCH_TIME).alias("calc_time"), *keys).agg(F.count(F.lit(1)).alias("n"))
    out = c.select("calc_time", *keys, "n", day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour"))
    if keys == ("device", "lang"):
        out = out.select("calc_time", "device", "lang", lang_key("device", "lang").alias("key"), "n", "day", "hour")
    return out


@dataclass(frozen=True)
class IngestTables:
    """Where the ingest writes, and which tables are switched on."""

    root: str
    archive: bool = True
    device_counts: bool = True
    device_lang_counts: bool = True
    rejects: bool = True
    offsets: bool = False  # note which offsets were read, so that gaps can be found and repaired
    notices: bool = False  # keep deletion notices, and the author of each archived post, so that notices can be honoured
    counts_format: str = "parquet"  # or "csv": the stored key/value/calculateTime layout
    # "event": 30 s creation-time buckets; "arrival": 30 s arrival-time (kafka_ts) buckets;
    # "batch": one stamp per micro-batch, the batch's processing time in whole seconds.
    time_basis: str = "event"
    # Deal each batch out to so many tasks before decoding; for topics with fewer partitions than cores.
    spread: int | None = None

    @property
    def bucket_time(self) -> str | None:
        """The column whose 30 s buckets are counted, or None for one stamp per batch."""
        return {"event": "created_at", "arrival": "kafka_ts"}.get(self.time_basis)

    @property
    def post_columns(self) -> tuple[str, ...]:
        """Columns of decoded posts that the tables need beside the usual ones."""
        return ("user_id",) if self.notices else ()

    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    @property
    def device_counts_path(self) -> str:
        return f"{self.root}/device_counts"

    @property
    def device_lang_counts_path(self) -> str:
        return f"{self.root}/device_lang_counts"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/_checkpoint"


def table_rows(posts: DataFrame, tables: IngestTables) -> dict[str, tuple[DataFrame, str]]:
    """What decoded posts add to each enabled table, in its stored layout, and the table's file format."""
    found = {}
    if tables.archive:
        found["archive"] = archive_rows(posts, *tables.post_columns), "parquet"
    for table, keys in COUNT_KEYS.items():
        if getattr(tables, table):
            found[table] = stored_counts(_counts(posts, keys, tables.bucket_time), tables, table), tables.counts_format
    return found


def stored_counts(counts: DataFrame, tables: IngestTables, table: str) -> DataFrame:
    """Typed counts in the layout that a count table is stored in."""
    if tables.counts_format != "csv":
        return counts
    return stored_device_rows(counts) if table == "device_counts" else stored_lang_rows(counts)


def typed_counts(stored: DataFrame, tables: IngestTables, table: str) -> DataFrame:
    """Rows of a count table with typed columns: calc_time, device, lang and key (in `device_lang_counts`), n, day, hour."""
    if tables.counts_format != "csv":
        return stored
    device, lang = (F.col("key"), None) if table == "device_counts" else split_lang_key("key")
    of_lang = [] if lang is None else [lang.alias("lang"), "key"]
    return stored.select(parse_stamp("calculateTime").alias("calc_time"), device.alias("device"), *of_lang, F.col("value").alias("n"), "day", "hour")


def parse_batch(records: DataFrame, tables: IngestTables, **options) -> DataFrame:
    """Topic records parsed for all that the tables keep of them."""
    return parse_records(records, users=tables.notices, notices=tables.notices, **options)


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Parsed records that are no posts, in the layout of the quarantine, by day and hour of arrival."""
    rejects = rejects_from_parsed(parsed, keep=("kafka_partition", "kafka_offset", "kafka_ts"))
    return rejects.select("kafka_partition", "kafka_offset", "value", "reason", day_of("kafka_ts").alias("day"), hour_of("kafka_ts").alias("hour"))


def notice_rows(parsed: DataFrame) -> DataFrame:
    """The deletion notices among parsed records, by day and hour of arrival."""
    found = parsed.where(F.col("deleted_id").isNotNull())
    return found.select("deleted_id", "deleted_user", day_of("kafka_ts").alias("day"), hour_of("kafka_ts").alias("hour"))


def offset_runs(records: DataFrame) -> DataFrame:
    """Runs of consecutive offsets among some records, each within one block of offsets, by day and hour of arrival."""
    block = F.floor(F.col("kafka_offset") / BLOCK_OFFSETS).alias("block")
    times = [day_of("kafka_ts").alias("day"), hour_of("kafka_ts").alias("hour")]
    in_order = Window.partitionBy("kafka_partition", "block", "day", "hour").orderBy("kafka_offset")
    # Consecutive offsets are all as far from their rank.
    numbered = records.select("kafka_partition", "kafka_offset", block, *times).withColumn("run", F.col("kafka_offset") - F.dense_rank().over(in_order))
    runs = numbered.groupBy("kafka_partition", "block", "day", "hour", "run")
    runs = runs.agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
    return runs.select("kafka_partition", "first_offset", "last_offset", "day", "hour")


def _write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    # Rebalancing gives small batches one file per folder, and splits a hot hour over several writers.
    # As text, the number is no part of the compiled code, so that of one batch serves all.
    out = df.withColumn(BATCH_COLUMN, F.lit(str(batch_id))).hint("rebalance", "day", "hour")
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour", BATCH_COLUMN)
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    else:
        w.parquet(path)


def _folders(day: Column, hour: Column) -> Column:
    """All `day=.../hour=...` folders of a table's rows, as Spark names them."""
    part = lambda value: F.coalesce(value, F.lit("__HIVE_DEFAULT_PARTITION__"))
    return F.collect_set(F.concat(F.lit("day="), part(day), F.lit("/hour="), part(hour)))


def _batch_folders(parsed: DataFrame, posts: DataFrame, tables: IngestTables) -> dict[str, list[str]]:
    """The folders that a batch has rows for, of each enabled table."""
    stamp = bucket_end(tables.bucket_time) if tables.bucket_time else F.col(BATCH_TIME)
    found = posts.agg(_folders(F.col("day"), F.col("hour")).alias("archive"), _folders(day_of(stamp), hour_of(stamp)).alias("counts")).first()
    arrival = (day_of("kafka_ts"), hour_of("kafka_ts"))
    noticed = F.col("deleted_id").isNotNull() if tables.notices else F.lit(False)
    kinds = parsed.groupBy(F.col("reason").isNotNull().alias("rejected"), noticed.alias("noticed"))
    arrived = kinds.agg(_folders(*arrival).alias("folders")).collect()
    folders = {"archive": found["archive"], "device_counts": found["counts"], "device_lang_counts": found["counts"],
               "rejects": {f for row in arrived if row["rejected"] for f in row["folders"]},
               "notices": {f for row in arrived if row["noticed"] for f in row["folders"]}, "offsets": {f for row in arrived for f in row["folders"]}}
    return {table: sorted(names) for table, names in folders.items() if getattr(tables, table)}


def _at_once(spark: SparkSession, jobs: list[Callable[[], object]]) -> list:
    """Run Spark jobs side by side, as part of the query that called; return their results once all have ended."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in started]


def decoded_records(records: DataFrame, tables: IngestTables) -> DataFrame:
    """Topic records with all that the tables keep of them: the fields of posts, and the value and reason of rejected records."""
    if tables.spread:
        records = records.repartition(tables.spread)
    # The raw JSON is most of a record's bytes, so it stays with rejected records only.
    return parse_batch(records, tables).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "reason", *post_fields(),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *(["user_id", "deleted_id", "deleted_user"] if tables.notices else []),
        *([BATCH_TIME] if BATCH_TIME in records.columns else []),
    )


def write_ingest_batch(
    batch: DataFrame,
    batch_id: int,
    tables: IngestTables,
    after_write: Callable[[int], None] | None = None,
) -> None:
    """Write what one micro-batch of `decoded_records` adds to every enabled table."""
    batch.persist()
    try:
        posts = batch.where("reason is null")
        rows = table_rows(posts, tables)
        for table, rows_of in (("rejects", reject_rows), ("offsets", offset_runs), ("notices", notice_rows)):
            if getattr(tables, table):
                rows[table] = rows_of(batch), "parquet"
        # This pass decodes the records and keeps them. Jobs that begin together would each decode them anew, on executors of their own.
        folders = _batch_folders(batch, posts, tables)
        # A small batch keeps few cores busy, so its tables are written side by side.
        _at_once(batch.sparkSession, [partial(_write_batch, df, f"{tables.root}/{table}", batch_id, fmt) for table, (df, fmt) in rows.items()])
        versions = TableVersions(batch.sparkSession, tables.root)
        # An ingest that began before versions were kept goes on without them.
        if batch_id == 0 or versions.exist():
            versions.note_batch(batch_id, folders)
    finally:
        batch.unpersist()
    if after_write is not None:
        after_write(batch_id)


def start_ingest(
    records: DataFrame,
    tables: IngestTables,
    *,
    trigger: dict | None = None,
    after_write: Callable[[int], None] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest on a streaming DataFrame of topic records.

    `trigger` is passed to `DataStreamWriter.trigger` (default: every 30 seconds).
    `after_write(batch_id)` runs after a batch's tables are written and before Spark
    commits the batch (a hook for metrics or recovery drills).
    """
    if tables.time_basis == "batch":
        # Evaluated once per micro-batch and recorded with its offsets, so a replay keeps it.
        records = records.withColumn(BATCH_TIME, F.date_trunc("second", F.current_timestamp()))
    # Decoding is planned once here, not again in every batch.
    w = decoded_records(records, tables).writeStream.foreachBatch(
        lambda df, bid: write_ingest_batch(df, bid, tables, after_write)
    ).option("checkpointLocation", tables.checkpoint_path)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return w.start()


def run_available_now(records: DataFrame, tables: IngestTables,
                      after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Process every record available at start, then stop (backfills and scheduled runs)."""
    q = start_ingest(records, tables, trigger={"availableNow": True}, after_write=after_write)
    q.awaitTermination()
    return q


def last_committed(spark: SparkSession, tables: IngestTables) -> int:
    """The newest batch that Spark will not replay any more."""
    return max((int(name) for name in list_names(spark, f"{tables.checkpoint_path}/commits") if name.isdigit()), default=-1)


def final_folders(folders: list[str], committed: int) -> list[str]:
    """Those folders of a table that no replayed batch can write again."""
    batch = lambda folder: folder.rpartition("/batch=")[2]
    return [folder for folder in folders if "/batch=" not in folder or int(batch(folder)) <= committed]


# --- reading the written tables ------------------------------------------------------------


def _read(spark: SparkSession, tables: IngestTables, table: str, schema: str, fmt: str = "parquet") -> DataFrame:
    versions, path = TableVersions(spark, tables.root), f"{tables.root}/{table}"
    if versions.exist():
        return versions.read(versions.newest().folders(table), schema, fmt)
    r = spark.read.schema(f"{schema}, day STRING, hour STRING, {BATCH_COLUMN} BIGINT")
    df = r.options(**CSV_READ_OPTIONS).csv(path) if fmt == "csv" else r.parquet(path)
    return df.drop(BATCH_COLUMN)


#: Stored columns of each table, apart from `day` and `hour`.
STORED = {
    "archive": "id BIGINT, created_ms BIGINT, text STRING, source STRING, lang STRING",
    "device_counts": "calc_time TIMESTAMP, device STRING, n BIGINT",
    "device_lang_counts": "calc_time TIMESTAMP, device STRING, lang STRING, key STRING, n BIGINT",
    "rejects": "kafka_partition INT, kafka_offset BIGINT, value STRING, reason STRING",
    "offsets": "kafka_partition INT, first_offset BIGINT, last_offset BIGINT",
    "notices": "deleted_id BIGINT, deleted_user BIGINT",
}
STORED_CSV = "key STRING, value BIGINT, calculateTime STRING"


def stored_schema(tables: IngestTables, table: str) -> tuple[str, str]:
    """Columns and file format of a table. Archived posts have no author where notices are not kept."""
    as_csv = tables.counts_format == "csv" and table in ("device_counts", "device_lang_counts")
    authors = ", user_id BIGINT" if table == "archive" else ""
    return (STORED_CSV, "csv") if as_csv else (STORED[table] + authors, "parquet")


def read_archive_table(spark: SparkSession, tables: IngestTables) -> DataFrame:
    return _read(spark, tables, "archive", STORED["archive"])


def read_device_counts_table(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Stored device counts: calc_time, device, n, day, hour (one row per stored row)."""
    return typed_counts(_read(spark, tables, "device_counts", *stored_schema(tables, "device_counts")), tables, "device_counts")


def read_device_lang_counts_table(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Stored device-language counts: calc_time, device, lang, key, n, day, hour (one row per stored row)."""
    return typed_counts(_read(spark, tables, "device_lang_counts", *stored_schema(tables, "device_lang_counts")), tables, "device_lang_counts")


def read_rejects_table(spark: SparkSession, tables: IngestTables) -> DataFrame:
    return _read(spark, tables, "rejects", STORED["rejects"])


def table_contents(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Posts per table, day, hour, client and language, as the three tables hold them: to compare one ingest with another."""
    parts = [
        ("archive", read_archive_table(spark, tables).withColumnRenamed("source", "device"), F.count(F.lit(1))),
        ("device_counts", read_device_counts_table(spark, tables).withColumn("lang", F.lit(None).cast("string")), F.sum("n")),
        ("device_lang_counts", read_device_lang_counts_table(spark, tables), F.sum("n")),
    ]
    keys = ("day", "hour", "device", "lang")
    summed = [rows.groupBy(*keys).agg(posts.alias("posts")).select(F.lit(name).alias("table_name"), *keys, "posts") for name, rows, posts in parts]
    return summed[0].unionAll(summed[1]).unionAll(summed[2])
