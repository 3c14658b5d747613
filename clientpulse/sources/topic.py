"""The post topic as a stream or a table of records.

A topic record has `value` (the JSON text), `topic`, `kafka_partition`, `kafka_offset`
and `kafka_ts` (arrival time). Records come either from Kafka or from a folder of files
holding such records (a topic dump); both give the same columns, so everything
downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "value STRING, topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP"
DEFAULT_TOPIC = "social_posts"


def kafka_options(bootstrap_servers: str, topic: str, max_records_per_trigger: int | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of the Kafka source: one topic, no auto-commit (offsets live in the checkpoint)."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_records_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_records_per_trigger))
    return opts


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to topic-record columns."""
    return df.select(
        F.col("value").cast("string").alias("value"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_records_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame, from Kafka or from a folder of record files.

    With files, the rate cap is per file (`max_files_per_trigger`); `spool_topic` writes
    files of at most a given number of records so the cap holds in records too. `max_bytes_per_trigger`
    bounds the files of a batch by their size; only a single file that is larger passes it.
    """
    if bootstrap_servers:
        raw = spark.readStream.format("kafka").options(
            **kafka_options(bootstrap_servers, topic, max_records_per_trigger)
        ).load()
        return from_kafka_columns(raw)
    if path is None:
        raise ValueError("give a topic folder or Kafka bootstrap servers")
    r = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    folder, name = _stream_folder(spark, path, fmt)
    if name is not None:
        r = r.option("pathGlobFilter", name)
    return r.load(folder)


def _stream_folder(spark: SparkSession, path: str, fmt: str) -> tuple[str, str | None]:
    """A file stream reads folders; a table stored as one file is streamed from its folder
    with a filter on its name."""
    base = path.rstrip("/")
    name = base.rsplit("/", 1)[-1]
    files = spark.read.format(fmt).load(base).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return base.rsplit("/", 1)[0] or "/", name
    return base, None


def spool_topic(records: DataFrame, path: str, records_per_file: int) -> None:
    """Write topic records as files of at most `records_per_file` records, each file
    holding consecutive offsets of one partition, so a stream that takes one file per
    trigger takes at most that many records per micro-batch.

    Records are range-partitioned on (partition, offset), so a large topic partition is
    split over several writers instead of landing in one task.
    """
    ordered = records.repartitionByRange("kafka_partition", "kafka_offset").sortWithinPartitions(
        "kafka_partition", "kafka_offset"
    )
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", int(records_per_file)).parquet(path)


def messages_to_records(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """JSON messages (a `value` column) as topic records with no key, for a file topic or Kafka."""
    return messages.select(F.col("value").cast("string").alias("value"), F.lit(topic).alias("topic"))


def publish(messages: DataFrame, *, path: str | None = None, bootstrap_servers: str | None = None,
            topic: str = DEFAULT_TOPIC) -> None:
    """Send JSON messages (column `value`) to Kafka with no key, or append them to a folder
    of text files, one message per line."""
    if bootstrap_servers:
        messages.select(F.col("value").cast("string")).write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).option("topic", topic).save()
        return
    if path is None:
        raise ValueError("give a folder or Kafka bootstrap servers")
    messages.select("value").write.mode("append").text(path)
