"""Column functions on small hand-made inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clientpulse.functions import (
    bucket_end,
    clean_client_label,
    day_of,
    hour_of,
    lang_key,
    lang_suffix2,
    parse_count,
    parse_stamp,
    platform_of,
    split_lang_key,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_clean_client_label_cases(spark):
    cases = {
        "web": "web",
        '<a title="a>b"><b>Bo</b>ld</a>': "Bold",
        "<a>A &amp; B &#233; &apos;</a>": "A & B é '",
        "<a>&amp;lt;</a>": "&lt;",
        "<a>I <3 U</a>": "I <3 U",
        "<a href='x>y' rel=\"nofollow\">  Twitter\n  for   iPhone </a>": "Twitter for iPhone",
        "<a>&#101;x &quot;q&quot;</a>": 'ex "q"',
        "<a>&nbsp;x&nbsp;</a>": "x",
        "a < b > c": "a < b > c",
        "<a>&amp;apos;</a>": "&apos;",
        None: None,
    }
    df = one_col(spark, list(cases)).select("x", clean_client_label("x").alias("y"))
    got = {r.x: r.y for r in df.collect()}
    assert got == cases


def test_cleaning_is_stable_on_clean_names(spark):
    names = ["Twitter for Android", "News & Views | Bot", "Café Pixel", "I <3 U", "web"]
    df = one_col(spark, names).select("x", clean_client_label("x").alias("y"))
    for r in df.collect():
        assert r.y == r.x


def test_parse_count(spark):
    cases = {"1": 1, "+5": 5, " 7": 7, "3.0": 3, "-3.7": -3, "007": 7, "\t8\n": 8, "x": None, "NaN": None,
             "12a": None, "-": None, "": None, None: None, "3.": None, ".5": None,
             "99999999999999999999": None, "9223372036854775807": 9223372036854775807, "4294967296": 4294967296,
             "7\u0085": None, "7\u2028": None}
    df = one_col(spark, list(cases)).select("x", parse_count("x").alias("n"))
    assert {r.x: r.n for r in df.collect()} == cases


def test_lang_key_round_trip(spark):
    rows = [("News & Views | Bot", "und"), ("News & Views | Bot", None), ("Twitter for iPhone", "zh-cn"), ("a", "")]
    df = spark.createDataFrame(rows, "device string, lang string").withColumn("key", lang_key("device", "lang"))
    d, lg = split_lang_key("key")
    back = df.select("device", "lang", "key", d.alias("d"), lg.alias("l"), lang_suffix2("key").alias("s2")).collect()
    for r in back:
        assert r.d == r.device
        assert r.l == r.lang
    assert [r.key for r in back][:2] == ["News & Views | Bot | und", "News & Views | Bot | null"]
    assert [r.s2 for r in back][:2] == ["nd", "ll"]


def test_key_without_separator_is_all_device(spark):
    df = one_col(spark, ["plain"])
    d, lg = split_lang_key("x")
    r = df.select(d.alias("d"), lg.alias("l")).first()
    assert (r.d, r.l) == ("plain", None)


def test_bucket_end_and_partition_keys(spark):
    # Creation times in epoch ms (made up for the test).
    ms = [1704153599500, 1704153600000, 1704153570000, 1704153569999]
    df = spark.createDataFrame([(m,) for m in ms], "ms bigint").select(
        "ms", bucket_end(F.timestamp_millis("ms")).alias("b")
    ).select("ms", "b", day_of("b").alias("d"), hour_of("b").alias("h"))
    got = {r.ms: (r.b, r.d, r.h) for r in df.collect()}
    assert got[1704153599500] == (datetime(2024, 1, 2, 0, 0, 0), "20240102", "00")
    assert got[1704153600000] == (datetime(2024, 1, 2, 0, 0, 30), "20240102", "00")
    assert got[1704153570000][0] == datetime(2024, 1, 2, 0, 0, 0)
    assert got[1704153569999][0] == datetime(2024, 1, 1, 23, 59, 30)


def test_parse_stamp(spark):
    df = one_col(spark, ["2024/03/09 21:00:30", "garbage", "2024/3/9 21:00:30", None])
    got = [r.t for r in df.select(parse_stamp("x").alias("t")).collect()]
    assert got == [datetime(2024, 3, 9, 21, 0, 30), None, None, None]


def test_platform(spark):
    names = ["Twitter for iPhone", "Twitter for iPad", "Twitter for Android", "Twitter for Android Tablets", "web"]
    got = [r.p for r in one_col(spark, names).select(platform_of("x").alias("p")).collect()]
    assert got == ["iOS", "iOS", "Android", None, None]


def test_labels_with_bare_quotes_and_impossible_characters(spark):
    # Made-up labels: a quote that opens no attribute value, and a number beyond all characters.
    labels = ["<a title=Bob's>Name</a>", "Bot &#99999999; x", "<a href='x>y' title=\"a>b\">It's</a>"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    assert [r[0] for r in df.select(clean_client_label("label")).collect()] == ["Name", "Bot &#99999999; x", "It's"]


def test_labels_with_wide_spaces_and_later_entities(spark):
    cases = {"a\u2003\u3000 b": "a b", "a&emsp;b&#x3000;": "a b", "&lbrack;x&rsqb;": "[x]", "&amp;lbrack;": "&lbrack;", "&nosuch; &bne;": "&nosuch; =\u20e5",
             "&apos;&amp;apos;": "\'&apos;", "x\x85y": "x y"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.d for r in df.select("s", clean_client_label("s").alias("d")).collect()} == cases
