"""Frequent languages over a whole stream with bounded memory (Misra-Gries summary).

The summary keeps at most `counters` (language, count) pairs. Each micro-batch is
counted exactly by a distributed aggregate, merged with the previous summary, and, when
more than `counters` keys remain, every count is lowered by the (counters+1)-th largest
count and non-positive ones are dropped. Merged summaries keep the classic guarantee:
each kept count undercounts by at most N / (counters + 1), where N is the number of
posts seen, and any key with more than that many posts is kept. With 1000 counters the
error is below 0.1% of N.

The summary is a small table written once per micro-batch (partitioned by batch), so a
replayed batch rewrites its own summary and state never grows beyond `counters` rows.
Readers use the newest batch only; older batch folders (at most `counters` rows each) are
a history that can be expired like any log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from clientpulse.streaming.running import streaming_posts

BATCH_COLUMN = "batch"
DEFAULT_COUNTERS = 1000


def merge_summaries(summary: DataFrame, counts: DataFrame, key: str, counters: int) -> DataFrame:
    """Misra-Gries merge of (key, c) summaries, pruned to at most `counters` keys.

    The cut is the (counters+1)-th largest merged count, found with a bounded top-k and
    returned to the driver as one number.
    """
    merged = summary.unionByName(counts).groupBy(key).agg(F.sum("c").alias("c"))
    row = merged.orderBy(F.col("c").desc()).offset(counters).limit(1).first()
    cut = int(row["c"]) if row is not None else 0
    return merged.select(key, (F.col("c") - F.lit(cut)).alias("c")).where(F.col("c") > 0)


def _previous(spark: SparkSession, path: str, batch_id: int, key: str) -> DataFrame:
    empty = spark.createDataFrame([], f"{key} STRING, c BIGINT")
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return empty
    row = log.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max(BATCH_COLUMN).alias("b")).first()
    if row is None or row["b"] is None:
        return empty
    return log.where(F.col(BATCH_COLUMN) == row["b"]).select(key, "c")


def update_summary(batch: DataFrame, batch_id: int, path: str, key: str, counters: int) -> None:
    spark = batch.sparkSession
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    summary = merge_summaries(_previous(spark, path, batch_id, key), counts, key, counters)
    summary.withColumn(BATCH_COLUMN, F.lit(int(batch_id))).coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH_COLUMN).parquet(path)


def start_frequent_languages(
    records: DataFrame, path: str, checkpoint: str, counters: int = DEFAULT_COUNTERS, trigger: dict | None = None
) -> StreamingQuery:
    posts = streaming_posts(records).select("lang")
    w = (
        posts.writeStream.foreachBatch(lambda df, bid: update_summary(df, bid, path, "lang", counters))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    return w.start()


def top_frequent(spark: SparkSession, path: str, k: int = 10, key: str = "lang") -> DataFrame:
    """The k largest counts of the newest summary: key, est_n."""
    log = spark.read.parquet(path)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    summary = log.where(F.col(BATCH_COLUMN) == last)
    top = summary.orderBy(F.col("c").desc(), F.col(key).asc_nulls_last()).limit(k)
    return top.select(key, F.col("c").cast("double").alias("est_n"))
