"""Approximate reports against exact answers computed by brute force."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from clientpulse.jobs import sketches
from clientpulse.jobs.common import typed_device_log
from clientpulse.operators.decode import decode_messages
from clientpulse.sources import tables
from tests.conftest import data_dir


def within(est, exact):
    return abs(est - exact) <= (0.05 * exact if exact >= 1000 else 2)


def test_distinct_posts_per_device(spark):
    for name in ("sf0.01", "odd"):
        d = data_dir(name)
        got = {(r.day, r.hour, r.device): (r.posts, r.est_distinct)
               for r in sketches.approx_distinct_posts_per_device(spark, d).collect()}
        posts = decode_messages(tables.topic_records(spark, d))
        exact = posts.groupBy("day", "hour", "device").agg(F.count(F.lit(1)).alias("p"), F.count_distinct("id").alias("e"))
        exp = {(r.day, r.hour, r.device): (r.p, r.e) for r in exact.collect()}
        assert got.keys() == exp.keys()
        for k, (p, e) in exp.items():
            assert got[k][0] == p and within(got[k][1], e)


def test_distinct_posts_per_hour(spark):
    d = data_dir("odd")
    got = {(r.day, r.hour): (r.rows, r.est_distinct) for r in sketches.approx_distinct_posts_per_hour(spark, d).collect()}
    a = spark.read.parquet(f"{d}/post_archive.parquet")
    for r in a.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("c"), F.count_distinct("id").alias("e")).collect():
        assert got[(r.day, r.hour)][0] == r.c and within(got[(r.day, r.hour)][1], r.e)


def test_stamp_quantiles_are_exact_nearest_rank_for_small_m(spark):
    d = data_dir("sf0.01")
    got = {r.device: (r.stamps, r.p50, r.p95) for r in sketches.approx_stamp_count_quantiles(spark, d).collect()}
    typed = typed_device_log(spark, d).where("n IS NOT NULL AND calc_time IS NOT NULL")
    per = typed.groupBy("device", "calc_time").agg(F.sum("n").alias("n")).toPandas()
    for device, g in per.groupby("device"):
        vals = sorted(g["n"].tolist())
        m = len(vals)
        exp = (m, vals[math.ceil(0.5 * m) - 1], vals[math.ceil(0.95 * m) - 1])
        if m <= 100:
            assert got[device] == exp
        else:
            assert got[device][0] == m


def test_sample_is_repeatable_and_within_error(spark):
    d = data_dir("sf0.01")
    a = sketches.sampled_device_share(spark, d, 0.2, 7).toPandas().sort_values("device").reset_index(drop=True)
    b = sketches.sampled_device_share(spark, d, 0.2, 7).toPandas().sort_values("device").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert abs(a["share"].sum() - 1) < 1e-9
    exact = decode_messages(tables.topic_records(spark, d)).groupBy("device").count().toPandas()
    n_by = dict(zip(exact["device"], exact["count"]))
    for r in a.itertuples():
        n = n_by[r.device]
        assert abs(r.est_posts - n) <= 4 * math.sqrt(n * 0.8 / 0.2)


def test_full_sample_is_exact(spark):
    d = data_dir("sf0.001")
    got = {r.device: r.sample_posts for r in sketches.sampled_device_share(spark, d, 1.0, 1).collect()}
    exact = {r.device: r["count"] for r in decode_messages(tables.topic_records(spark, d)).groupBy("device").count().collect()}
    assert got == exact
