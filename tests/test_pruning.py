"""Trailing intervals and hour scans read only the partitions that can hold their rows.

Each test plants an unreadable file in a partition outside the request: the query can
only succeed if that partition is never read.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from clientpulse.operators.trailing import trailing_rows
from clientpulse.plans.archive import scan_archive_hour
from clientpulse.sources.count_logs import read_device_log, stored_device_rows, write_count_log


def plant_garbage(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-99999-garbage.parquet"), "wb") as f:
        f.write(b"this is not a parquet file")  # made up for the test


def counts(spark, stamps):
    rows = [("Twitter for iPhone", i + 1, t) for i, t in enumerate(stamps)]
    df = spark.createDataFrame(rows, "device string, n bigint, calc_time timestamp")
    return df.selectExpr("device", "n", "calc_time", "date_format(calc_time, 'yyyyMMdd') AS day",
                         "date_format(calc_time, 'HH') AS hour")


def test_trailing_interval_reads_only_overlapping_hours(spark, scratch_dir):
    path = os.path.join(scratch_dir, "device_counts")
    stamps = [datetime(2024, 3, 9, 22, 50, 0), datetime(2024, 3, 9, 23, 55, 0), datetime(2024, 3, 10, 0, 5, 0),
              datetime(2024, 3, 10, 2, 0, 0)]
    write_count_log(stored_device_rows(counts(spark, stamps)), path, "parquet")
    plant_garbage(os.path.join(path, "day=20240309", "hour=22"))
    plant_garbage(os.path.join(path, "day=20240310", "hour=02"))
    log = read_device_log(spark, path, "parquet")
    rows = trailing_rows(log, "2024-03-10 00:05:00", 900)
    assert sorted(r.n for r in rows.collect()) == [2, 3]
    with pytest.raises(Exception):
        log.count()  # reading every partition hits the planted file


def test_one_hour_scan_of_a_count_log(spark, scratch_dir):
    from clientpulse.sources.count_logs import read_device_log_hour

    path = os.path.join(scratch_dir, "device_counts_csv")
    stamps = [datetime(2024, 3, 9, 23, 55, 0), datetime(2024, 3, 10, 8, 0, 30)]
    write_count_log(stored_device_rows(counts(spark, stamps)), path, "csv")
    plant_garbage(os.path.join(path, "day=20240309", "hour=23"))
    got = read_device_log_hour(spark, path, "20240310", "08").collect()
    assert [(r.n, r.hour) for r in got] == [(2, "08")]
