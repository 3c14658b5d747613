"""Property tests on generated strings (Hypothesis); each example is one small DataFrame."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clientpulse.functions import clean_client_label, lang_key, parse_count, split_lang_key

SETTINGS = settings(max_examples=15, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

COUNT_RE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\x0b\f\r]*$")


def python_count(s):
    if s is None:
        return None
    m = COUNT_RE.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


count_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A\s?[+-]?[0-9]{1,21}(\.[0-9]{1,3})?\s?\Z"),
    st.text(alphabet="0123456789+-. xNa\t", max_size=8),
)


@SETTINGS
@given(st.lists(count_texts, min_size=1, max_size=40))
def test_count_parsing_matches_plain_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string").select("x", parse_count("x").alias("n"))
    for r in df.collect():
        assert r.n == python_count(r.x), r.x


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=30)
langs = st.one_of(st.none(), st.text(alphabet="abcdefghijklmnopqrstuvwxyz-", min_size=0, max_size=6))


@SETTINGS
@given(st.lists(st.tuples(names, langs), min_size=1, max_size=30))
def test_key_split_round_trip(spark, pairs):
    # The text `null` stands for a null language, and a language holding the separator
    # cannot be split back; both are outside what a language code can be.
    pairs = [(d, lg) for d, lg in pairs if lg != "null" and " | " not in (lg or "")]
    if not pairs:
        return
    df = spark.createDataFrame(pairs, "device string, lang string").withColumn("key", lang_key("device", "lang"))
    d, lg = split_lang_key("key")
    for r in df.select("device", "lang", d.alias("d"), lg.alias("l")).collect():
        assert (r.d, r.l) == (r.device, r.lang)


clean_names = st.text(alphabet=st.characters(blacklist_characters="<&", blacklist_categories=("Cs", "Zs", "Cc", "Zl", "Zp")),
                      min_size=1, max_size=20)


@SETTINGS
@given(st.lists(st.lists(clean_names, min_size=1, max_size=3).map(" ".join), min_size=1, max_size=30))
def test_cleaning_keeps_plain_names_and_strips_markup(spark, labels):
    rows = [(x, f'<a href="https://x.example/app" rel="nofollow">  {x}\n</a>') for x in labels]
    df = spark.createDataFrame(rows, "plain string, html string").select(
        "plain", clean_client_label("plain").alias("a"), clean_client_label("html").alias("b"))
    for r in df.collect():
        assert r.a == r.plain and r.b == r.plain
