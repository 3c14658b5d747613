"""Archive jobs whose choice of row is open: checked by their laws and by exact parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientpulse.jobs import archive, storage
from clientpulse.operators.decode import decode_messages
from clientpulse.plans import archive as archive_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def test_published_messages_decode_back(spark):
    for name in ("sf0.01", "odd"):
        d = data_dir(name)
        msgs = archive.publish_posts_as_json(spark, d)
        records = msgs.select("value", F.lit("social_posts").alias("topic"), F.lit(0).alias("kafka_partition"),
                              F.monotonically_increasing_id().alias("kafka_offset"),
                              F.current_timestamp().alias("kafka_ts"))
        back = decode_messages(records).select("id", "created_ms", "text", "lang", "device")
        src = spark.read.parquet(f"{d}/post_archive.parquet").select(
            "id", "created_ms", "text", "lang", F.col("source").alias("device"))
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_dedupe_archive_by_id(spark):
    for name in ("sf0.01", "odd"):
        d = data_dir(name)
        got = storage.dedupe_archive_by_id(spark, d).cache()
        assert_same_rows(got.select("id", "copies", "consistent"), d, archive_sql.DEDUPE_ARCHIVE_BY_ID_COUNTS_SQL)
        a = spark.read.parquet(f"{d}/post_archive.parquet")
        cols = ["id", "created_ms", "text", "source", "lang", "day", "hour"]
        # every output row is one of the id's archive rows
        assert got.select(*cols).exceptAll(a.select(*cols).distinct()).count() == 0
        got.unpersist()


def test_upsert_posts_into_archive(spark):
    d = data_dir("sf0.01")
    got = storage.upsert_posts_into_archive(spark, d).cache()
    a = spark.read.parquet(f"{d}/post_archive.parquet")
    posts = decode_messages(spark.read.parquet(f"{d}/post_messages.parquet"))
    all_ids = a.select("id").union(posts.select("id")).distinct()
    assert got.count() == all_ids.count() == got.select("id").distinct().count()
    origin = {r.origin: r["count"] for r in got.groupBy("origin").count().collect()}
    assert origin["archive"] == a.select("id").distinct().count()
    cols = ["id", "created_ms", "text", "source", "lang", "day", "hour"]
    from_archive = got.where("origin = 'archive'").select(*cols)
    assert from_archive.exceptAll(a.select(*cols).distinct()).count() == 0
    from_topic = got.where("origin = 'topic'").select(*cols)
    topic_rows = posts.select("id", "created_ms", "text", F.col("device").alias("source"), "lang", "day", "hour")
    assert from_topic.exceptAll(topic_rows.distinct()).count() == 0
    got.unpersist()
