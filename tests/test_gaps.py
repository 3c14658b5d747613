"""Unread offsets found and repaired. The messages are made up for these tests."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from clientpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream
from clientpulse.streaming import gaps, ingest
from clientpulse.streaming.gaps import joined_gaps, repair_gaps, unread_pieces
from clientpulse.streaming.ingest import IngestTables, offset_runs, read_rejects_table, run_available_now, table_contents


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    for module in (gaps, ingest):
        monkeypatch.setattr(module, "BLOCK_OFFSETS", 10)


def records(spark, offsets):
    """One record per (partition, offset); every seventh is no message."""
    rows = []
    for partition, offset in offsets:
        message = f'{{"id": {offset}, "createdAt": {1710018300000 + offset * 9000}, "source": "web"}}' if offset % 7 else "{"
        rows.append((message, "t", partition, offset, datetime(2024, 3, 9, 23, 50) + timedelta(minutes=offset)))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def plain_gaps(read: set, partition: int, first: int, last: int) -> list[tuple]:
    found = []
    for offset in range(first, last + 1):
        if (partition, offset) not in read:
            if found and found[-1][2] == offset - 1:
                found[-1] = (*found[-1][:2], offset)
            else:
                found.append((partition, offset, offset))
    return found


def test_gaps_equal_a_plain_search_also_at_block_edges(spark):
    random.seed(1)
    ranges = {0: (0, 99), 1: (5, 64), 2: (7, 7), 3: (20, 59)}
    read = {(p, o) for p, (a, b) in ranges.items() for o in range(a, b + 1) if random.random() < 0.6} - {(0, o) for o in range(18, 51)}
    read = {r for r in read if r[0] != 3} | {(0, 0), (0, 9), (0, 10)}
    runs = offset_runs(records(spark, sorted(read) * 2))
    pieces = unread_pieces(runs, spark.createDataFrame([(p, *r) for p, r in ranges.items()], "kafka_partition int, first long, last long"))
    found = joined_gaps(pieces).groupBy("kafka_partition", "gap_start").agg({"last_offset": "max"}).collect()
    assert sorted(map(tuple, found)) == [gap for p, (a, b) in ranges.items() for gap in plain_gaps(read, p, a, b)]


def test_repaired_tables_equal_those_of_an_ingest_without_gaps(spark, scratch_dir):
    everything = [(p, o) for p in (0, 1) for o in range(40)]
    missed = {(0, o) for o in range(8, 23)} | {(1, 0), (1, 39)}
    lost = {(0, 8), (0, 9), (1, 0)}
    contents = []
    for name, read in (("whole", set(everything) - lost), ("gaps", set(everything) - missed)):
        topic, t = os.path.join(scratch_dir, name, "topic"), IngestTables(os.path.join(scratch_dir, name, "out"), offsets=True)
        records(spark, sorted(read)).coalesce(1).write.parquet(topic)
        run_available_now(read_topic_stream(spark, topic), t)
        if name == "gaps":
            ranges = spark.createDataFrame([(0, 0, 39), (1, 0, 39)], "kafka_partition int, first long, last long")
            held = records(spark, sorted(set(everything) - lost))
            report = repair_gaps(spark, t, held, ranges)
            assert sorted(map(tuple, report.collect())) == [(0, 8, 22, 15, 13, 11, 2), (1, 0, 0, 1, 0, 0, 1), (1, 39, 39, 1, 1, 1, 0)]
            again = repair_gaps(spark, t, held, ranges)
            assert sorted(map(tuple, again.collect())) == [(0, 8, 9, 2, 0, 0, 2), (1, 0, 0, 1, 0, 0, 1)]
        rejects = read_rejects_table(spark, t).select("kafka_partition", "kafka_offset", "reason", "day", "hour").collect()
        contents.append((sorted(map(str, summed(table_contents(spark, t)))), sorted(map(tuple, rejects))))
    assert contents[0] == contents[1]


def summed(contents) -> list[tuple]:
    return [tuple(r) for r in contents.collect()]
