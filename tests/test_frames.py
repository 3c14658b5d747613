"""Sliding frames equal the single-stop queries at every stop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clientpulse.operators import frames as sweep
from clientpulse.jobs.common import typed_device_log, typed_lang_log
from clientpulse.plans import frames, trailing
from clientpulse.operators.typed import typed_device_counts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def dev(spark):
    df = typed_device_log(spark, data_dir("sf0.01")).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def lang(spark):
    df = typed_lang_log(spark, data_dir("sf0.01")).cache()
    yield df
    df.unpersist()


STOPS = [datetime(2024, 3, 9, 23, 0, 0) + timedelta(seconds=30 * i) for i in range(0, 240, 37)]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_device_trend_frames_equal_device_totals(dev):
    trend = frames.device_trend_frames(dev, STOPS[0], STOPS[-1] + timedelta(seconds=30 * 5), step=30).cache()
    for stop in STOPS:
        frame = trend.where(F.col("stop_time") == F.lit(stop))
        assert rows(frame, ["device", "n"]) == rows(trailing.device_totals(dev, stop), ["device", "n"])
    trend.unpersist()


def test_language_frames_equal_top_languages(lang):
    board = frames.language_leaderboard_frames(lang, STOPS[0], STOPS[-1]).cache()
    for stop in STOPS[::2]:
        for device in ("Twitter for Android", "Twitter for iPhone"):
            frame = board.where((F.col("stop_time") == F.lit(stop)) & (F.col("device") == device))
            single = trailing.top_languages_for_device(lang, device, stop)
            assert rows(frame, ["rank", "lang", "n"]) == rows(single, ["rank", "lang", "n"])
    board.unpersist()


def test_step_longer_than_interval(dev):
    trend = frames.device_trend_frames(dev, STOPS[0], STOPS[-1], step=600, interval=60)
    for r in trend.select("stop_time").distinct().collect():
        frame = trend.where(F.col("stop_time") == F.lit(r.stop_time))
        assert rows(frame, ["device", "n"]) == rows(trailing.device_totals(dev, r.stop_time, 60), ["device", "n"])


def test_recent_history_fills_gaps_with_zero(spark):
    log = spark.createDataFrame(
        [("Twitter for iPhone", "3", "2024/03/09 21:00:30", "20240309", "21")],
        "key string, value string, calculate_time string, day string, hour string",
    )
    hist = frames.recent_device_history(typed_device_counts(log), "2024-03-09 21:20:00", points=10).orderBy("stop_time")
    got = [(r.android, r.iphone, r.ipad) for r in hist.collect()]
    assert len(got) == 10
    # stops 21:15:30 .. 21:20:00; the row at 21:00:30 is in [stop - 900, stop] up to 21:15:30 only
    assert got[0] == (0, 3, 0)
    assert all(g == (0, 0, 0) for g in got[1:])


@pytest.mark.parametrize("step,interval", [(30, 900), (30, 100), (45, 30), (600, 60), (30, 0)])
def test_totals_at_every_stop_equal_brute_force(spark, monkeypatch, step, interval):
    monkeypatch.setattr(sweep, "CHUNK_STOPS", 7)
    random.seed(step + interval)
    start = 1710025200
    log = [(random.choice(["a", "b", None]), random.choice([None, None, -2, 1, 5]), start + random.randrange(-1000, 6000)) for _ in range(60)]
    log += [("nulls", None, start + 300), ("before", 1, start - 901), ("after", 1, start + 5001)]
    typed = spark.createDataFrame([(k, n, datetime.fromtimestamp(t)) for k, n, t in log], "device string, n bigint, calc_time timestamp")
    typed = typed.withColumns({"day": F.date_format("calc_time", "yyyyMMdd"), "hour": F.date_format("calc_time", "HH")})
    expected = set()
    for stop in range(start, start + 5001, step):
        for key in {k for k, _, _ in log}:
            held = [n for k, n, t in log if k == key and stop - interval <= t <= stop]
            if held:
                known = [n for n in held if n is not None]
                expected.add((datetime.fromtimestamp(stop), key, sum(known) if known else None))
    found = sweep.trailing_totals(typed, ("device",), start, start + 5000, step, interval).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
