"""Posts brought back from the quarantine. The messages are made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from clientpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream
from clientpulse.streaming import recovery
from clientpulse.streaming.compaction import compact_closed_days
from clientpulse.streaming.ingest import IngestTables, read_archive_table, read_rejects_table, run_available_now, table_contents
from clientpulse.streaming.recovery import read_recovered, recover_dated_posts

MESSAGES = [
    '{"id": 1, "createdAt": 1710018300000, "source": "web", "text": "t", "lang": "en"}',
    '{"id": 2, "createdAt": "Sat Mar 09 21:05:10 +0000 2024", "source": "web", "text": "t", "lang": "en"}',
    '{"id": 3, "createdAt": "Sat Mar 09 21:05:10 +0000 2024", "source": null}',
    '{"id": 4, "createdAt": "yesterday", "source": "web"}',
    "{",
]


@pytest.fixture()
def ingested(spark, scratch_dir):
    topic, t = os.path.join(scratch_dir, "topic"), IngestTables(os.path.join(scratch_dir, "out"))
    for day in (10, 11):
        rows = [(m, "t", day, i, datetime(2024, 3, day)) for i, m in enumerate(MESSAGES)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        run_available_now(read_topic_stream(spark, topic), t)
    return t


def contents(spark, t) -> tuple:
    posts = {(r["table_name"], r["hour"], r["device"]): r["posts"] for r in table_contents(spark, t).collect()}
    return posts, sorted((r["kafka_partition"], r["kafka_offset"], r["reason"][:9]) for r in read_rejects_table(spark, t).collect())


LEFT = [(day, offset, reason) for day in (10, 11) for offset, reason in ((2, "createdAt"), (3, "createdAt"), (4, "malformed"))]


def test_recovered_posts_are_in_all_tables_once(spark, ingested):
    assert recover_dated_posts(spark, ingested) == 2
    after = contents(spark, ingested)
    assert after == ({(table, "21", "web"): 4 for table in ("archive", "device_counts", "device_lang_counts")}, LEFT)
    assert recover_dated_posts(spark, ingested) == 0 and contents(spark, ingested) == after
    compact_closed_days(spark, ingested)
    assert contents(spark, ingested) == after
    assert sorted(r["id"] for r in read_archive_table(spark, ingested).collect()) == [1, 1, 2, 2]
    assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in read_recovered(spark, ingested).collect()) == [(10, 1), (11, 1)]


def test_a_run_cut_off_changes_nothing(spark, ingested, monkeypatch):
    before, add = contents(spark, ingested), recovery.add_part

    def cut_off(spark, root, version, table, *args):
        if table == "rejects":
            raise RuntimeError("cut off")
        add(spark, root, version, table, *args)

    monkeypatch.setattr(recovery, "add_part", cut_off)
    with pytest.raises(RuntimeError, match="cut off"):
        recover_dated_posts(spark, ingested)
    assert contents(spark, ingested) == before
    monkeypatch.undo()
    assert recover_dated_posts(spark, ingested) == 2 and contents(spark, ingested)[1] == LEFT
