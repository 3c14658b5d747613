"""Known answers on the three sample batches of stored counts (device and language logs)."""

from __future__ import annotations

import pytest

from clientpulse.operators.typed import typed_device_counts, typed_device_lang_counts
from clientpulse.plans import trailing

A, I, P, W = "Twitter for Android", "Twitter for iPhone", "Twitter for iPad", "Twitter Web App"

DEVICE_ROWS = [
    # batch A
    (A, "1", "2020/12/21 14:45:37"), (I, "3", "2020/12/21 14:45:37"), (P, "1", "2020/12/21 14:45:37"),
    (W, "1", "2020/12/21 14:45:37"),
    # batch B
    (A, "8", "2020/12/21 14:46:02"), (I, "7", "2020/12/21 14:46:02"), (P, "1", "2020/12/21 14:46:02"),
    (W, "5", "2020/12/21 14:46:02"),
    # batch C
    (I, "1", "2020/12/22 00:08:08"), (W, "1", "2020/12/22 00:08:08"),
]

LANG_ROWS = [
    (A, "th", 1, "2020/12/21 14:45:38"), (I, "ja", 2, "2020/12/21 14:45:38"), (I, "ar", 1, "2020/12/21 14:45:38"),
    (P, "ja", 1, "2020/12/21 14:45:38"), (W, "tr", 1, "2020/12/21 14:45:38"),
] + [(A, lg, c, "2020/12/21 14:46:02") for lg, c in
     [("ja", 2), ("es", 1), ("in", 1), ("it", 1), ("th", 1), ("tr", 1), ("und", 1)]] + [
    (I, lg, c, "2020/12/21 14:46:02") for lg, c in [("ja", 2), ("ar", 1), ("en", 1), ("th", 1), ("tl", 1), ("und", 1)]
] + [(P, "ja", 1, "2020/12/21 14:46:02")] + [(W, lg, 1, "2020/12/21 14:46:02") for lg in ["ar", "en", "hi", "ja", "tr"]]

STOP = "2020-12-21 14:46:02"


def _log(spark, rows):
    out = [(k, v, t, t[:10].replace("/", ""), t[11:13]) for k, v, t in rows]
    return spark.createDataFrame(out, "key string, value string, calculate_time string, day string, hour string")


@pytest.fixture(scope="module")
def devices(spark):
    return typed_device_counts(_log(spark, DEVICE_ROWS))


@pytest.fixture(scope="module")
def langs(spark):
    return _log(spark, [(f"{d} | {lg}", str(c), t) for d, lg, c, t in LANG_ROWS])


def _ordered(df, key):
    return [(r[key], r["n"]) for r in df.orderBy(df["n"].desc(), df[key]).collect()]


@pytest.mark.parametrize("stop,interval,expected", [
    (STOP, 900, [(I, 10), (A, 9), (P, 2)]),
    (STOP, 25, [(I, 10), (A, 9), (P, 2)]),
    (STOP, 24, [(A, 8), (I, 7), (P, 1)]),
    ("2020-12-21 14:46:01", 900, [(I, 3), (A, 1), (P, 1)]),
    ("2020-12-22 00:10:00", 900, [(I, 1)]),
])
def test_device_totals(devices, stop, interval, expected):
    assert _ordered(trailing.device_totals(devices, stop, interval), "device") == expected


@pytest.mark.parametrize("device,mode,expected", [
    (A, "whole", [("ja", 2), ("th", 2), ("es", 1), ("in", 1), ("it", 1), ("tr", 1), ("und", 1)]),
    (A, "suffix2", [("ja", 2), ("th", 2), ("es", 1), ("in", 1), ("it", 1), ("nd", 1), ("tr", 1)]),
    (I, "whole", [("ja", 4), ("ar", 2), ("en", 1), ("th", 1), ("tl", 1), ("und", 1)]),
    (P, "whole", [("ja", 2)]),
])
def test_top_languages(langs, device, mode, expected):
    typed = typed_device_lang_counts(langs, mode, keep_key=True)
    board = trailing.top_languages_for_device(typed, device, STOP)
    assert [(r.lang, r.n) for r in board.orderBy("rank").collect()] == expected
    assert [r.rank for r in board.orderBy("rank").collect()] == list(range(1, len(expected) + 1))


def test_ios_android_share(devices):
    got = {r.platform: (r.n, r.share) for r in trailing.ios_android_share(devices, STOP).collect()}
    assert got == {"iOS": (12, 12 / 21), "Android": (9, 9 / 21)}


def test_leading_language_per_platform(langs):
    typed = typed_device_lang_counts(langs, keep_key=True)
    got = {r.platform: (r.lang, r.n) for r in trailing.leading_language_per_platform(typed, STOP).collect()}
    assert got == {"iOS": ("ja", 6), "Android": ("ja", 2)}


def test_bad_count_is_skipped(spark):
    typed = typed_device_counts(_log(spark, [(A, "x", "2020/12/21 14:46:02"), (A, "2", "2020/12/21 14:46:02")]))
    assert _ordered(trailing.device_totals(typed, STOP), "device") == [(A, 2)]


def test_tablets_are_not_android_but_count_for_contains(spark):
    dev = typed_device_counts(_log(spark, [("Twitter for Android Tablets", "4", "2020/12/21 14:46:02")]))
    assert trailing.device_totals(dev, STOP).count() == 0
    lg = typed_device_lang_counts(_log(spark, [("Twitter for Android Tablets | en", "4", "2020/12/21 14:46:02")]),
                                  keep_key=True)
    assert [(r.lang, r.n) for r in trailing.top_languages_for_device(lg, A, STOP).collect()] == [("en", 4)]
    assert trailing.top_languages_for_device(lg, A, STOP, match="exact").count() == 0


def test_tie_at_rank_ten_goes_to_lower_code(spark):
    rows = [(f"{A} | {c}", "1", "2020/12/21 14:46:02") for c in ["zz", "aa", "mm", "bb", "cc", "dd", "ee", "ff", "gg", "hh", "ii"]]
    typed = typed_device_lang_counts(_log(spark, rows), keep_key=True)
    board = [r.lang for r in trailing.top_languages_for_device(typed, A, STOP).orderBy("rank").collect()]
    assert board == ["aa", "bb", "cc", "dd", "ee", "ff", "gg", "hh", "ii", "mm"]


def test_interval_across_midnight_reads_both_days(spark):
    rows = [(A, "1", "2020/12/21 23:59:00"), (A, "2", "2020/12/22 00:01:00")]
    typed = typed_device_counts(_log(spark, rows))
    assert _ordered(trailing.device_totals(typed, "2020-12-22 00:05:00"), "device") == [(A, 3)]


def test_interval_ends(spark):
    rows = [(A, "1", "2020/12/21 14:31:01"), (A, "10", "2020/12/21 14:31:02"), (A, "100", "2020/12/21 14:46:02"),
            (A, "1000", "2020/12/21 14:46:03")]
    typed = typed_device_counts(_log(spark, rows))
    assert _ordered(trailing.device_totals(typed, STOP), "device") == [(A, 110)]
