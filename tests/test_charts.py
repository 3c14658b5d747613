"""Charts that follow an ingest. The messages are made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException

from clientpulse.functions.platforms import ANDROID, TRACKED_DEVICES
from clientpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream
from clientpulse.streaming import running
from clientpulse.streaming.charts import read_charts, start_charts
from clientpulse.streaming.ingest import IngestTables

START = 1710027000  # 23:30, so that intervals cross midnight


def expected(posts) -> set:
    stamps = [START + s // 30 * 30 + 30 for s, _, _ in posts]
    found = set()
    for stop in range(min(stamps), max(stamps) + 1, 30):
        held = [(d, lang) for t, (_, d, lang) in zip(stamps, posts) if stop - 900 <= t <= stop]
        charts = {"devices": Counter(d for d, _ in held if d in TRACKED_DEVICES)}
        charts |= {c: Counter(lang for d, lang in held if c in d) for c in TRACKED_DEVICES}
        for chart, names in charts.items():
            order = sorted(names.items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))[:10]
            found |= {(datetime.fromtimestamp(stop, timezone.utc), chart, name, i + 1, n) for i, (name, n) in enumerate(order)}
    return found


def test_charts_are_right_after_every_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", 2)
    random.seed(5)
    topic, t = os.path.join(scratch_dir, "topic"), IngestTables(os.path.join(scratch_dir, "out"), archive=False, device_counts=False)
    devices, langs = [*TRACKED_DEVICES, f"{ANDROID} Tablets", "web"], [*"abcdefghijkl", None]
    posts: list[tuple] = []

    def run(after_write=None):
        start_charts(read_topic_stream(spark, topic), t, trigger={"availableNow": True}, after_write=after_write).awaitTermination()

    def stop(batch):
        raise RuntimeError("stopped")

    # The third batch has only late posts, the last one comes after a gap and is from no tracked client.
    for batch, (first, last, some) in enumerate([(0, 900, devices), (900, 2400, devices), (300, 600, devices), (3000, 3030, ["web"])]):
        new = [(random.randrange(first, last), random.choice(some), random.choice(langs)) for _ in range(60)]
        posts += new
        value = '{{"id": 1, "createdAt": {}, "source": "{}", "lang": {}}}'
        rows = [(value.format((START + s) * 1000, d, f'"{lang}"' if lang else "null"), "t", batch, i, datetime(2024, 3, 9)) for i, (s, d, lang) in enumerate(new)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        if batch == 1:  # stopped between writing and committing, so the batch is replayed
            try:
                run(stop)
            except StreamingQueryException:
                pass
        run()
        found = {(r.stop_time.replace(tzinfo=timezone.utc), *r[1:]) for r in read_charts(spark, t).collect()}
        assert found == expected(posts)


def test_no_posts_no_charts(spark, scratch_dir):
    assert read_charts(spark, IngestTables(scratch_dir)).count() == 0
