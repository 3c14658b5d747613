"""Deletion notices applied to the tables of an ingest. The messages are made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from clientpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream
from clientpulse.streaming import recovery
from clientpulse.streaming.compaction import compact_closed_days
from clientpulse.streaming.deletions import apply_deletions, withdrawn_posts
from clientpulse.streaming.ingest import IngestTables, read_archive_table, run_available_now, table_contents


def post(i: int, user: str = "null", ms: int = 1710018300000, more: str = "") -> str:
    return f'{{"id": {i}, "createdAt": {ms}, "source": "web", "lang": "en", "user": {{"id": {user}}}{more}}}'


def notice(i: object, user: object) -> str:
    return f'{{"delete": {{"status": {{"id": {i}, "userId": {user}}}}}}}'


NOON = 1710072000000  # its bucket starts at noon of the next day
FIRST = [
    post(1), post(2, "20"), post(3, "30"), post(4, "30", NOON), post(5, "50"), post(5, "50"), notice(5, 99), notice(999, 30), notice('"1"', 20),
    notice(1, 2.5), '{"delete": {"status": 2}}', '{"delete": null}',
]
# A post withdrawn before comes again, a new one of a closed account comes, and a valid post that is a notice as well.
SECOND = [post(5, "50"), post(6, "30"), post(7), post(8, more=', "delete": {"status": {"id": 7, "userId": 70}}')]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_withdrawn_posts_leave_all_tables(spark, scratch_dir, monkeypatch, fmt):
    topic, t = os.path.join(scratch_dir, "topic"), IngestTables(os.path.join(scratch_dir, "out"), notices=True, counts_format=fmt)

    def ingest(messages, partition):
        rows = [(m, "t", partition, i, datetime(2024, 3, 10)) for i, m in enumerate(messages)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        run_available_now(read_topic_stream(spark, topic), t)

    def contents():
        found = {(r["table_name"], r["day"], r["hour"]): r["posts"] for r in table_contents(spark, t).collect()}
        return sorted(r["id"] for r in read_archive_table(spark, t).collect()), found

    held = lambda n: {(table, "20240309", "21"): n for table in ("archive", "device_counts", "device_lang_counts")}
    ingest(FIRST, 0)
    assert "archive" in compact_closed_days(spark, IngestTables(t.root, counts_format=fmt))
    before, add = contents(), recovery.add_part

    def cut_off(spark, root, version, table, *args):
        if table == "device_lang_counts":
            raise RuntimeError("cut off")
        add(spark, root, version, table, *args)

    monkeypatch.setattr(recovery, "add_part", cut_off)
    with pytest.raises(RuntimeError, match="cut off"):
        apply_deletions(spark, t)
    assert contents() == before
    monkeypatch.undo()
    assert apply_deletions(spark, t) == 4 and contents() == ([1, 2], held(2))
    assert apply_deletions(spark, t) == 0 and contents() == ([1, 2], held(2))
    ingest(SECOND, 1)
    compact_closed_days(spark, t)
    assert apply_deletions(spark, t) == 3 and contents() == ([1, 2, 8], held(3))


def test_tables_without_notices(spark, scratch_dir):
    with pytest.raises(ValueError, match="notices"):
        apply_deletions(spark, IngestTables(scratch_dir))


def test_one_scan_finds_all_deliveries_of_withdrawn_posts(spark, scratch_dir):
    rows = [(1, None, "a"), (2, 20, "b"), (2, 20, "c"), (3, 30, "d"), (3, None, "e"), (4, 30, "f"), (4, 30, "f"), (5, None, None), (None, 20, "g"), (None, 30, "h")]
    spark.createDataFrame(rows, "id BIGINT, user_id BIGINT, lang STRING").write.parquet(f"{scratch_dir}/posts")
    notices = spark.createDataFrame([(2, 99), (2, 99), (3, 98), (77, 30), (None, None)], "deleted_id BIGINT, deleted_user BIGINT")
    found = withdrawn_posts(spark.read.parquet(f"{scratch_dir}/posts"), notices)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([*rows[1:7], rows[9]], key=repr)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1
