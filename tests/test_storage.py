"""Stored layouts: exact round trips, partition values, and repeatable maintenance."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clientpulse.plans import maintenance
from clientpulse.sources.count_logs import read_lang_log, stored_lang_rows, write_count_log
from clientpulse.sources.files import read_partitioned, write_partitioned

# Made-up texts that stress CSV: line breaks, quotes, commas, outer spaces, empty and null.
TEXTS = ["plain", "", None, "  outer  ", "line1\nline2", "crlf\r\nx", 'say "hi", ok', "é 日本 🎉", ",", '"', "\\", "tab\tx"]


def posts(spark):
    rows = [(i, 1710018000000 + i, t, "Twitter for iPhone", None if i % 3 else "en", "20240309", "08")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "id bigint, created_ms bigint, text string, device string, lang string, day string, hour string"
    )


def test_lang_log_round_trip_keeps_separator_in_names(spark, scratch_dir):
    rows = [("Alerts | Relay Bot", "en", 3), ("Alerts | Relay Bot", None, 1), ('Quote "A", B', "und", 2),
            ("Twitter for iPad", "zh-cn", None)]
    df = spark.createDataFrame(rows, "device string, lang string, n bigint").withColumn(
        "calc_time", F.lit(datetime(2024, 3, 10, 8, 0, 30))).withColumn("day", F.lit("20240310")).withColumn("hour", F.lit("08"))
    path = os.path.join(scratch_dir, "lang")
    write_count_log(stored_lang_rows(df), path, "csv")
    back = read_lang_log(spark, path, "csv")
    assert sorted(map(tuple, back.select("device", "lang", "n", "calc_time", "day", "hour").collect()), key=str) == \
        sorted(map(tuple, df.select("device", "lang", "n", "calc_time", "day", "hour").collect()), key=str)


def _counts(spark, rows):
    return spark.createDataFrame(rows, "calc_time timestamp, device string, n bigint").select(
        "calc_time", "device", "n", F.date_format("calc_time", "yyyyMMdd").alias("day"),
        F.date_format("calc_time", "HH").alias("hour"))


def test_merge_counts_once_per_batch(spark, scratch_dir):
    table = os.path.join(scratch_dir, "counts")
    t1, t2 = datetime(2024, 3, 10, 8, 0, 30), datetime(2024, 3, 10, 9, 0, 30)
    base = _counts(spark, [(t1, "a", 2), (t2, "b", 5)])
    new = _counts(spark, [(t1, "a", 1), (t1, "c", 4)])
    assert maintenance.merge_device_counts(spark, table, base, "base", scratch_dir)
    assert maintenance.merge_device_counts(spark, table, new, "b1", scratch_dir)
    assert not maintenance.merge_device_counts(spark, table, new, "b1", scratch_dir)
    assert maintenance.merge_device_counts(spark, table, new.limit(0), "empty", scratch_dir)
    got = {(r.calc_time, r.device): r.n for r in read_partitioned(spark, table, maintenance.TYPED_COUNTS_SCHEMA).collect()}
    assert got == {(t1, "a"): 3, (t1, "c"): 4, (t2, "b"): 5}


def test_backfill_replaces_only_its_range(spark, scratch_dir):
    table = os.path.join(scratch_dir, "counts")
    at = lambda hour, minute=0, second=0: datetime(2024, 3, 10, hour, minute, second)
    # Counts stamped from 08:00:00 on are replaced, those stamped 09:00:00 are not, though their posts are from before nine.
    stored = [(at(7, 59, 30), "a", 7), (at(8), "a", 98), (at(8, 30), "a", 99), (at(9), "a", 5), (at(11, 0, 30), "z", 1)]
    maintenance.merge_device_counts(spark, table, _counts(spark, stored), "old", scratch_dir)
    created = [(at(7, 59, 29), "x"), (at(7, 59, 30), "b"), (at(8, 29, 50), "a"), (at(8, 29, 50), "a"), (at(8, 59, 30), "y")]
    ms = lambda t: int((t - datetime(1970, 1, 1)).total_seconds() * 1000)
    archive = spark.createDataFrame(
        [(i, ms(t), "t", source, None, "20240310", f"{t:%H}") for i, (t, source) in enumerate(created)],
        "id bigint, created_ms bigint, text string, source string, lang string, day string, hour string")
    new = {(at(8), "b"): 1, (at(8, 30), "a"): 2}
    for _ in range(2):
        rebuilt = maintenance.backfill_counts(spark, archive, table, "2024-03-10 08:00:00", "2024-03-10 09:00:00",
                                              scratch_dir)
        assert {(r.calc_time, r.device): r.n for r in rebuilt.collect()} == new
    got = {(r.calc_time, r.device): r.n for r in read_partitioned(spark, table, maintenance.TYPED_COUNTS_SCHEMA).collect()}
    assert got == new | {(t, device): n for t, device, n in (stored[0], stored[3], stored[4])}


def test_insert_new_posts_is_repeatable(spark, scratch_dir):
    table = os.path.join(scratch_dir, "by_id")
    first = spark.createDataFrame([(1, 10, "x", "a", "en", "20240310", "08")],
                                  "id bigint, created_ms bigint, text string, source string, lang string, day string, hour string")
    first.select("id", F.lit("archive").alias("origin"), "created_ms", "text", "source", "lang", "day", "hour") \
        .write.partitionBy("day", "hour").parquet(table)
    new = spark.createDataFrame([(1, 10, "y", "a", "en", "20240310", "08"), (2, 20, "z", "b", None, "20240310", "09"),
                                 (2, 20, "z", "b", None, "20240310", "09")],
                                "id bigint, created_ms bigint, text string, source string, lang string, day string, hour string")
    assert maintenance.insert_new_posts(spark, table, new) == 1
    assert maintenance.insert_new_posts(spark, table, new) == 0
    got = {r.id: (r.origin, r.text) for r in spark.read.parquet(table).collect()}
    assert got == {1: ("archive", "x"), 2: ("topic", "z")}


def test_compaction_keeps_rows_and_leaves_one_file_per_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    rows = [(f"dev{i % 7}", str(i) if i % 11 else " 7", f"2024/03/10 0{i % 3}:00:30", "20240310", f"0{i % 3}")
            for i in range(200)]
    df = spark.createDataFrame(rows, "key string, value string, calculateTime string, day string, hour string")
    write_partitioned(df.repartition(10), path, "csv", rebalance=False, max_records_per_file=5)
    schema = "key STRING, value STRING, calculateTime STRING, day STRING, hour STRING"
    old = maintenance.compact_partitions(spark, path, schema, "csv")
    assert os.path.isdir(old.replace("file:", ""))
    for hour_dir in glob.glob(os.path.join(path, "day=*", "hour=*")):
        assert len(glob.glob(os.path.join(hour_dir, "*.csv"))) == 1
    back = read_partitioned(spark, path, schema, "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_compaction_keeps_files_added_meanwhile(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "log")
    schema = "key STRING, value STRING, calculateTime STRING, day STRING, hour STRING"
    row = lambda key: spark.createDataFrame([(key, "1", "2024/03/10 08:00:30", "20240310", "08")], schema)
    write_partitioned(row("early"), path, "csv")
    rename, moved = maintenance.rename_path, []

    def append_then_rename(spark, src, dst):
        if not moved:
            write_partitioned(row("late"), path, "csv")
        moved.append(src)
        rename(spark, src, dst)

    monkeypatch.setattr(maintenance, "rename_path", append_then_rename)
    maintenance.compact_partitions(spark, path, schema, "csv")
    assert sorted(r.key for r in read_partitioned(spark, path, schema, "csv").collect()) == ["early", "late"]


def test_backfill_clears_an_hour_without_posts(spark, scratch_dir):
    table = os.path.join(scratch_dir, "counts")
    gone, other = datetime(2024, 3, 10, 8, 30, 0), datetime(2024, 3, 10, 11, 0, 30)
    maintenance.merge_device_counts(spark, table, _counts(spark, [(gone, "a", 99), (other, "z", 1)]), "old", scratch_dir)
    archive = posts(spark).withColumnRenamed("device", "source").limit(0)
    rebuilt = maintenance.backfill_counts(spark, archive, table, "2024-03-10 08:00:00", "2024-03-10 09:00:00", scratch_dir)
    assert rebuilt.collect() == []
    assert [r.device for r in read_partitioned(spark, table, maintenance.TYPED_COUNTS_SCHEMA).collect()] == ["z"]


def test_merge_stopped_before_its_record_counts_once(spark, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "counts")
    t = datetime(2024, 3, 10, 8, 0, 30)
    maintenance.merge_device_counts(spark, table, _counts(spark, [(t, "a", 2)]), "base", scratch_dir)
    replace = maintenance._replace_partitions

    def replace_then_stop(*args):
        replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "_replace_partitions", replace_then_stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.merge_device_counts(spark, table, _counts(spark, [(t, "a", 1)]), "b1", scratch_dir)
    assert maintenance.merge_device_counts(spark, table, _counts(spark, [(t, "a", 5)]), "b2", scratch_dir)
    assert not maintenance.merge_device_counts(spark, table, _counts(spark, [(t, "a", 1)]), "b1", scratch_dir)
    assert [r.n for r in read_partitioned(spark, table, maintenance.TYPED_COUNTS_SCHEMA).collect()] == [8]


def test_merge_reads_only_the_hours_it_changes(spark, scratch_dir):
    table = os.path.join(scratch_dir, "counts")
    changed, untouched = datetime(2024, 3, 10, 8, 0, 30), datetime(2024, 3, 10, 9, 0, 30)
    maintenance.merge_device_counts(spark, table, _counts(spark, [(changed, "a", 2), (untouched, "b", 5)]), "base", scratch_dir)
    with open(os.path.join(table, "day=20240310", "hour=09", "part-unreadable.parquet"), "w") as f:
        f.write("not a Parquet file")
    assert maintenance.merge_device_counts(spark, table, _counts(spark, [(changed, "a", 1)]), "b1", scratch_dir)
    rows = read_partitioned(spark, table, maintenance.TYPED_COUNTS_SCHEMA).where("hour = '08'").collect()
    assert [r.n for r in rows] == [3]
