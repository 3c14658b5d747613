"""Source options and the console preview."""

from __future__ import annotations

from datetime import datetime

from clientpulse.jobs import streaming
from clientpulse.sources.topic import from_kafka_columns, kafka_options
from tests.conftest import data_dir


def test_kafka_options_cap_and_subscribe():
    o = kafka_options("b1:9092,b2:9092", "social_posts", max_records_per_trigger=30)
    assert o["subscribe"] == "social_posts"
    assert o["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert o["maxOffsetsPerTrigger"] == "30"
    assert o["startingOffsets"] == "earliest"
    assert "maxOffsetsPerTrigger" not in kafka_options("b:1", "t")


def test_pause_to_records_per_trigger():
    assert streaming.max_records_for_pause(1000) == 30
    assert streaming.max_records_for_pause(500) == 60
    assert streaming.max_records_for_pause(10) == 3000


def test_preview_returns_first_rows(spark):
    # The console sink prints from the JVM; here only the returned preview is checked.
    df = streaming.preview_count_stream(spark, data_dir("sf0.001"), rows=5)
    rows = df.collect()
    assert len(rows) == 10
    assert {r.table_name for r in rows} == {"device_counts", "device_lang_counts"}


def test_cli_lists_every_query():
    from clientpulse.__main__ import available

    names = available()
    for expected in ("device_totals", "stream_ingest_posts", "upsert_device_counts", "approx_top_languages"):
        assert expected in names


def test_kafka_columns_become_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    at = datetime(2024, 3, 10, 8, 0, 30)
    rows = [(None, '{"text": "é"}'.encode(), "posts", 2, 7, at, 0), (b"k", None, "posts", 0, 8, at, 0)]
    records = from_kafka_columns(spark.createDataFrame(rows, schema))
    assert records.columns == ["value", "topic", "kafka_partition", "kafka_offset", "kafka_ts"]
    assert [tuple(r) for r in records.collect()] == [('{"text": "é"}', "posts", 2, 7, at), (None, "posts", 0, 8, at)]
