"""Reports by people instead of posts. All posts are made up for these tests."""

from __future__ import annotations

import random

import pytest

from clientpulse.plans.users import SLICE_MS, client_switches, trending_hashtags

POSTS = "id BIGINT, created_ms BIGINT, user_id BIGINT, device STRING, kafka_ts TIMESTAMP, kafka_partition INT, kafka_offset BIGINT"


def test_switches_within_and_across_slices(spark):
    random.seed(3)
    posts = [(i, random.randrange(6 * SLICE_MS), random.choice([1, 1, 1, 2, 3, None]), random.choice("aAb")) for i in range(400)]
    rows = [(*p, None, 0, n) for n, p in enumerate(posts)]
    # Later deliveries that say something else are ignored.
    rows += [(i, ms, user, "late", None, 1, n) for n, (i, ms, user, _) in enumerate(posts[:50])]
    expected = {}
    for user in (1, 2, 3):
        devices = [d for _, _, d in sorted((ms, i, d) for i, ms, u, d in posts if u == user)]
        for pair in zip(devices, devices[1:]):
            if pair[0] != pair[1]:
                expected.setdefault(pair, []).append(user)
    found = client_switches(spark.createDataFrame(rows, POSTS)).collect()
    assert {(r.from_device, r.to_device): (r.switches, r.users) for r in found} == {k: (len(v), len(set(v))) for k, v in expected.items()}
    assert client_switches(spark.createDataFrame([], POSTS)).count() == 0


@pytest.mark.parametrize("text,tags", [
    ("#One #oNE two#no &#39; ##deep", {"one", "deep"}),
    ("#2024 #_ #4ever #a_b-c", {"4ever", "a_b"}),
    ("(#日本語)#東京 #é́t", {"日本語", "東京", "é́t"}),
    ("#" * 1000 + "1" * 100_000, set()),
    (None, set()),
])
def test_what_a_hashtag_is(spark, text, tags):
    posts = spark.createDataFrame([(1, 7, text, "20240309", "21")] * 2, "id BIGINT, user_id BIGINT, text STRING, day STRING, hour STRING")
    assert {(r.tag, r.users, r.posts) for r in trending_hashtags(posts).collect()} == {(tag, 1, 1) for tag in tags}
