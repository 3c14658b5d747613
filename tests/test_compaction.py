"""Merging the closed days of an ingest while posts keep coming. The messages are made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from clientpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream
from clientpulse.sources.versions import TableVersions, is_part
from clientpulse.streaming import compaction
from clientpulse.streaming.compaction import compact_closed_days
from clientpulse.streaming.ingest import IngestTables, read_archive_table, run_available_now, table_contents

START = datetime(2024, 3, 9, 22)


def add_posts(spark, folder, ids, hours) -> None:
    """Adds a file of posts to the topic, created so many hours after the start."""
    rows = []
    for i, hour in zip(ids, hours):
        ms = int(((START + timedelta(hours=hour)) - datetime(1970, 1, 1)).total_seconds() * 1000)
        rows.append((f'{{"id": {i}, "createdAt": {ms}, "source": "web", "text": "t", "lang": "en"}}', "t", 0, i, START + timedelta(hours=max(hours))))
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def ids(df) -> list[int]:
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.mark.parametrize("counts_format", ["parquet", "csv"])
def test_late_posts_of_merged_days_still_count(spark, scratch_dir, counts_format):
    topic, t = os.path.join(scratch_dir, "topic"), IngestTables(os.path.join(scratch_dir, "out"), counts_format=counts_format)
    versions = TableVersions(spark, t.root)
    for batch, hours in enumerate([[0, 1], [1, 3], [1, 4], [1, 5]]):
        add_posts(spark, topic, [10 * batch + n for n in range(len(hours))], hours)
        run_available_now(read_topic_stream(spark, topic), t)
        before = sorted(map(tuple, table_contents(spark, t).collect()), key=repr)
        planned = read_archive_table(spark, t)
        merged = compact_closed_days(spark, t)
        assert ("archive" in merged) == (batch >= 1)
        assert sorted(map(tuple, table_contents(spark, t).collect()), key=repr) == before
        assert ids(planned) == ids(read_archive_table(spark, t))
        number = versions.newest().number
        assert compact_closed_days(spark, t) == {} and versions.newest().number == number
    assert ids(read_archive_table(spark, t)) == [0, 1, 10, 11, 20, 21, 30, 31]
    day = versions.newest().tables["archive"]["20240309"]
    assert len(day) == 3 and all(map(is_part, day))
    assert len([f for f in versions.replaced() if f.startswith("archive")]) == 5


def test_files_written_during_a_run_and_a_run_cut_off(spark, scratch_dir, monkeypatch):
    topic, t = os.path.join(scratch_dir, "topic"), IngestTables(os.path.join(scratch_dir, "out"))
    for batch, hours in enumerate([[0], [3], [4]]):
        add_posts(spark, topic, [batch], hours)
        run_available_now(read_topic_stream(spark, topic), t)
    write = compaction.write_partitioned

    def cut_off(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("cut off")

    monkeypatch.setattr(compaction, "write_partitioned", cut_off)
    with pytest.raises(RuntimeError, match="cut off"):
        compact_closed_days(spark, t)
    assert ids(read_archive_table(spark, t)) == [0, 1, 2]

    def with_a_late_post(*args, **kwargs):
        if TableVersions(spark, t.root).newest().through == 2:
            add_posts(spark, topic, [3], [1])
            run_available_now(read_topic_stream(spark, topic), t)
        write(*args, **kwargs)

    monkeypatch.setattr(compaction, "write_partitioned", with_a_late_post)
    assert compact_closed_days(spark, t)["archive"] == ["20240309"]
    assert ids(read_archive_table(spark, t)) == [0, 1, 2, 3]


def test_many_parts_of_a_day_are_merged_again(monkeypatch):
    parts = [f"parts/archive/part={n}/day=20240309" for n in range(compaction.MOST_PARTS)]
    late = ["archive/day=20240309/hour=22/batch=7"]
    assert compaction._to_merge(parts[1:] + late) == late
    assert compaction._to_merge(parts + late) == parts + late
    assert compaction._to_merge(parts) == []
