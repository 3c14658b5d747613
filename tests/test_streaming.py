"""Streaming ingest laws: batch splits, caps, switches, crashes and late posts."""

from __future__ import annotations

import os
import threading
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clientpulse.jobs import analysis, streaming
from clientpulse.operators.counting import device_counts_30s, device_lang_counts_30s, summed_counts
from clientpulse.operators.decode import decode_messages
from clientpulse.sources import tables
from clientpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream, spool_topic
from clientpulse.streaming import heavy_hitters, ingest, running
from clientpulse.streaming.drill import run_with_interruptions
from clientpulse.streaming.ingest import (
    IngestTables,
    read_archive_table,
    read_device_counts_table,
    read_device_lang_counts_table,
    run_available_now,
)
from tests.conftest import data_dir

SMALL = "sf0.001"


def multiset(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def spooled(spark, scratch_dir, per_file):
    path = os.path.join(scratch_dir, "topic")
    spool_topic(tables.topic_records(spark, data_dir(SMALL)), path, per_file)
    return path


def test_counts_do_not_depend_on_batch_split(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 150)
    t = IngestTables(os.path.join(scratch_dir, "out"))
    q = run_available_now(read_topic_stream(spark, topic, max_files_per_trigger=1), t)
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert len(sizes) > 3 and max(sizes) <= 150
    got = summed_counts(read_device_counts_table(spark, t), ("device",))
    exp = device_counts_30s(decode_messages(tables.topic_records(spark, data_dir(SMALL))))
    assert multiset(got, ["calc_time", "device", "n", "day", "hour"]) == multiset(exp, ["calc_time", "device", "n", "day", "hour"])
    lang = read_device_lang_counts_table(spark, t).groupBy("calc_time", "device", "lang").agg(F.sum("n").alias("n"))
    exp_lang = device_lang_counts_30s(decode_messages(tables.topic_records(spark, data_dir(SMALL))))
    assert multiset(lang, ["calc_time", "device", "lang", "n"]) == multiset(exp_lang, ["calc_time", "device", "lang", "n"])


def test_small_batches_share_one_plan_and_are_written_side_by_side(spark, scratch_dir, monkeypatch):
    """With a low cap there are many batches, so what each costs beside its records decides how long the ingest takes."""
    parse, write, parsed = ingest.parse_records, ingest._write_batch, []
    all_begun = threading.Barrier(4)

    def counted_parse(*args, **options):
        parsed.append(1)
        return parse(*args, **options)

    def met_write(df, path, batch_id, fmt="parquet"):
        all_begun.wait(timeout=60)
        write(df, path, batch_id, fmt)

    monkeypatch.setattr(ingest, "parse_records", counted_parse)
    monkeypatch.setattr(ingest, "_write_batch", met_write)
    t = IngestTables(os.path.join(scratch_dir, "out"))
    q = run_available_now(read_topic_stream(spark, spooled(spark, scratch_dir, 400), max_files_per_trigger=1), t)
    assert len(q.recentProgress) > 1 and len(parsed) == 1
    assert read_archive_table(spark, t).count() == decode_messages(tables.topic_records(spark, data_dir(SMALL))).count()


def test_writes_begin_once_the_batch_is_decoded_and_kept(spark, scratch_dir, monkeypatch):
    write, kept = ingest._write_batch, []

    def watched_write(df, *args):
        stored = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        kept.append(any(rdd.numCachedPartitions() == rdd.numPartitions() for rdd in stored))
        write(df, *args)

    monkeypatch.setattr(ingest, "_write_batch", watched_write)
    t = IngestTables(os.path.join(scratch_dir, "out"))
    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    assert kept == [True] * 4


def test_a_batch_fails_only_after_all_its_writes_have_ended(spark):
    """A restarted ingest replays the batch, and must not meet writes that still go on."""
    ended = []

    def slow_write():
        time.sleep(0.5)
        ended.append(1)

    def failing_write():
        raise OSError("made up for this test")

    with pytest.raises(OSError, match="made up"):
        ingest._at_once(spark, [failing_write, slow_write])
    assert ended == [1]


def test_switched_off_table_is_not_written(spark, scratch_dir):
    t = IngestTables(os.path.join(scratch_dir, "out"), archive=False, device_lang_counts=False)
    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    assert not os.path.exists(t.archive_path) and not os.path.exists(t.device_lang_counts_path)
    assert read_device_counts_table(spark, t).agg(F.sum("n")).first()[0] == \
        decode_messages(tables.topic_records(spark, data_dir(SMALL))).count()


def test_ingest_goes_on_with_all_tables_switched_off(spark, scratch_dir):
    t = IngestTables(os.path.join(scratch_dir, "out"), archive=False, device_counts=False, device_lang_counts=False, rejects=False)
    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    assert ingest.last_committed(spark, t) == 0 and read_archive_table(spark, t).count() == 0


def test_crash_after_write_then_resume_equals_clean_run(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 200)
    clean = IngestTables(os.path.join(scratch_dir, "clean"))
    run_available_now(read_topic_stream(spark, topic, max_files_per_trigger=1), clean)
    cut = IngestTables(os.path.join(scratch_dir, "cut"))
    interrupted = run_with_interruptions(lambda: read_topic_stream(spark, topic, max_files_per_trigger=1), cut)
    assert interrupted >= 2
    cols = ["calc_time", "device", "n"]
    assert multiset(summed_counts(read_device_counts_table(spark, cut), ("device",)), cols) == \
        multiset(summed_counts(read_device_counts_table(spark, clean), ("device",)), cols)
    acols = ["id", "created_ms", "text", "source", "lang", "day", "hour"]
    assert multiset(read_archive_table(spark, cut), acols) == multiset(read_archive_table(spark, clean), acols)
    lcols = ["calc_time", "device", "lang", "key", "n", "day", "hour"]
    assert multiset(read_device_lang_counts_table(spark, cut), lcols) == \
        multiset(read_device_lang_counts_table(spark, clean), lcols)


def test_analyses_read_what_the_ingest_wrote(spark, scratch_dir):
    t = IngestTables(os.path.join(scratch_dir, "out"))
    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    posts = decode_messages(tables.topic_records(spark, data_dir(SMALL)))
    stop = "2024-03-10 00:30:00"
    near = device_counts_30s(posts).where("calc_time between timestamp'2024-03-10 00:20:00' and timestamp'2024-03-10 00:30:00'")
    expected = {r.device: r.n for r in near.groupBy("device").agg(F.sum("n").alias("n")).collect()}
    found = analysis.devices_in_use(spark, t.root, stop=stop, interval=600).collect()
    assert {r.device: r.n for r in found} == expected and [r.n for r in found] == sorted(expected.values(), reverse=True)
    top = analysis.top_languages_for_device(spark, t.root, stop=stop, interval=86400, device="Twitter for iPhone", k=1, match="exact")
    assert top.first().lang == "en"


def test_restarts_do_not_grow_with_the_batches(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 60)
    t = IngestTables(os.path.join(scratch_dir, "out"), archive=False, device_lang_counts=False, rejects=False)
    assert run_with_interruptions(lambda: read_topic_stream(spark, topic, max_files_per_trigger=1), t, interruptions=1) == 1


def test_last_session_takes_the_backlog_at_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streaming, "run_folder", lambda spark, job: os.path.join(scratch_dir, job))
    found = streaming.resume_ingest_after_stop(spark, data_dir(SMALL), max_records=60)
    posts = decode_messages(tables.topic_records(spark, data_dir(SMALL)))
    cols = ["calc_time", "device", "n"]
    assert multiset(found, cols) == multiset(device_counts_30s(posts), cols)
    folder = os.path.join(scratch_dir, "resume_ingest_after_stop")
    files = [f for f in os.listdir(f"{folder}/topic") if f.endswith(".parquet")]
    batches = [f for f in os.listdir(f"{folder}/tables/_checkpoint/commits") if f.isdigit()]
    assert len(files) > 10 and len(batches) <= 6


def test_late_post_goes_to_its_creation_hour(spark, scratch_dir):
    # Made-up records: the second post was created at 10:00:05 but arrives at 11:10, in a later file.
    msg = '{{"id": {i}, "createdAt": {ms}, "source": "web", "lang": "en", "text": "t"}}'
    early = [(msg.format(i=1, ms=1710064805000), "social_posts", 0, 0, datetime(2024, 3, 10, 10, 0, 6))]
    late = [(msg.format(i=2, ms=1710064805000), "social_posts", 0, 1, datetime(2024, 3, 10, 11, 10, 0))]
    schema = "value string, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"
    topic = os.path.join(scratch_dir, "topic")
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(topic)
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(topic)
    t = IngestTables(os.path.join(scratch_dir, "out"))
    run_available_now(read_topic_stream(spark, topic, max_files_per_trigger=1), t)
    assert {(r.id, r.day, r.hour) for r in read_archive_table(spark, t).collect()} == {(1, "20240310", "10"), (2, "20240310", "10")}
    counts = summed_counts(read_device_counts_table(spark, t), ("device",)).collect()
    assert [(c.calc_time, c.n, c.hour) for c in counts] == [(datetime(2024, 3, 10, 10, 0, 30), 2, "10")]


def test_running_totals_match_batch_counts(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 300)
    for keys in (("device",), ("device", "lang"), ("day", "hour", "device")):
        folder = os.path.join(scratch_dir, "_".join(keys))
        q = running.start_running_totals(read_topic_stream(spark, topic, max_files_per_trigger=1), keys,
                                         f"{folder}/totals", f"{folder}/cp", {"availableNow": True})
        q.awaitTermination()
        got = running.current_totals(spark, f"{folder}/totals", keys)
        exp = decode_messages(tables.topic_records(spark, data_dir(SMALL))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        assert multiset(got, [*keys, "n"]) == multiset(exp, [*keys, "n"])


def test_totals_are_read_from_the_last_snapshot(spark, scratch_dir, monkeypatch):
    topic, keys = spooled(spark, scratch_dir, 100), ("device", "lang")
    folder, rename = os.path.join(scratch_dir, "totals"), running.rename_path
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", 3)

    def run():
        running.start_running_totals(read_topic_stream(spark, topic, max_files_per_trigger=1), keys, f"{folder}/t", f"{folder}/cp",
                                     {"availableNow": True}).awaitTermination()

    def cut_off(*args):
        raise RuntimeError("cut off")

    monkeypatch.setattr(running, "rename_path", cut_off)
    with pytest.raises(Exception, match="cut off"):
        run()
    assert running.files_to_read(spark, f"{folder}/t")[0] is None
    monkeypatch.setattr(running, "rename_path", rename)
    run()  # replays the batch whose snapshot was cut off
    last, batches = running.files_to_read(spark, f"{folder}/t")
    assert last >= 8 and len(batches) < 3
    exp = decode_messages(tables.topic_records(spark, data_dir(SMALL))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    assert multiset(running.current_totals(spark, f"{folder}/t", keys), [*keys, "n"]) == multiset(exp, [*keys, "n"])


def test_misra_gries_error_bound(spark):
    # Made-up skewed stream of keys: key k appears 2**(10-k) times, plus 50 singletons.
    rows = [(f"k{k}",) for k in range(10) for _ in range(2 ** (10 - k))] + [(f"s{i}",) for i in range(50)]
    n = len(rows)
    counts = spark.createDataFrame(rows, "lang string").groupBy("lang").agg(F.count(F.lit(1)).alias("c"))
    empty = spark.createDataFrame([], "lang string, c bigint")
    for counters in (3, 8, 1000):
        summary = {r.lang: r.c for r in heavy_hitters.merge_summaries(empty, counts, "lang", counters).collect()}
        exact = {r.lang: r.c for r in counts.collect()}
        assert len(summary) <= counters
        for key, c in exact.items():
            est = summary.get(key, 0)
            assert c - n / (counters + 1) <= est <= c


def test_frequent_languages_over_stream(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 250)
    folder = os.path.join(scratch_dir, "hh")
    q = heavy_hitters.start_frequent_languages(read_topic_stream(spark, topic, max_files_per_trigger=1),
                                               f"{folder}/s", f"{folder}/cp", counters=15, trigger={"availableNow": True})
    q.awaitTermination()
    posts = decode_messages(tables.topic_records(spark, data_dir(SMALL)))
    n = posts.count()
    exact = {r.lang: r["count"] for r in posts.groupBy("lang").count().collect()}
    top = heavy_hitters.top_frequent(spark, f"{folder}/s", 10).collect()
    assert len(top) <= 10
    for r in top:
        assert exact[r.lang] - n / 16 <= r.est_n <= exact[r.lang]


def test_arrival_time_basis_counts_late_posts_on_arrival(spark, scratch_dir):
    t = IngestTables(os.path.join(scratch_dir, "out"), time_basis="arrival", archive=False, device_lang_counts=False)
    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    from clientpulse.operators.counting import arrival_time_device_counts
    from clientpulse.operators.decode import parse_records, posts_from_parsed

    exp = arrival_time_device_counts(posts_from_parsed(parse_records(tables.topic_records(spark, data_dir(SMALL))),
                                                       keep=("kafka_ts",)))
    got = summed_counts(read_device_counts_table(spark, t), ("device",))
    cols = ["calc_time", "device", "n", "day", "hour"]
    assert multiset(got, cols) == multiset(exp, cols)


def test_switchable_sinks_report(spark):
    from clientpulse.jobs import streaming as jobs

    rows = {r.table_name: (r.written, r.posts) for r in
            jobs.switchable_sinks(spark, data_dir(SMALL), archive=False).collect()}
    valid = decode_messages(tables.topic_records(spark, data_dir(SMALL))).count()
    assert rows == {"device_counts": (True, valid), "device_lang_counts": (True, valid), "archive": (False, None)}


def test_second_available_now_run_writes_nothing(spark, scratch_dir):
    t = IngestTables(os.path.join(scratch_dir, "out"))

    def files():
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(t.root) if "_checkpoint" not in d for f in fs)

    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    before = [(f, os.path.getmtime(f)) for f in files()]
    q = run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    assert [p for p in q.recentProgress if p["numInputRows"]] == []
    assert [(f, os.path.getmtime(f)) for f in files()] == before


def test_ingest_can_write_counts_in_the_csv_layout(spark, scratch_dir):
    t = IngestTables(os.path.join(scratch_dir, "out"), archive=False, device_lang_counts=False, counts_format="csv")
    run_available_now(read_topic_stream(spark, tables.table_path(data_dir(SMALL), tables.TOPIC)), t)
    got = summed_counts(read_device_counts_table(spark, t), ("device",))
    exp = device_counts_30s(decode_messages(tables.topic_records(spark, data_dir(SMALL))))
    cols = ["calc_time", "device", "n", "day", "hour"]
    assert multiset(got, cols) == multiset(exp, cols)
    some_csv = [f for d, _, fs in os.walk(t.device_counts_path) for f in fs if f.endswith(".csv")]
    assert some_csv


def test_hourly_counts_with_a_generous_watermark_drop_nothing(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 300)
    folder = os.path.join(scratch_dir, "hourly")
    q = running.start_hourly_counts(read_topic_stream(spark, topic, max_files_per_trigger=1), f"{folder}/t",
                                    f"{folder}/cp", watermark="30 days", trigger={"availableNow": True})
    q.awaitTermination()
    keys = ("day", "hour", "device")
    got = running.current_totals(spark, f"{folder}/t", keys)
    exp = decode_messages(tables.topic_records(spark, data_dir(SMALL))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    assert multiset(got, [*keys, "n"]) == multiset(exp, [*keys, "n"])


def test_batch_time_basis_gives_one_stamp_per_batch(spark, scratch_dir):
    topic = spooled(spark, scratch_dir, 300)
    t = IngestTables(os.path.join(scratch_dir, "out"), time_basis="batch", archive=False)
    run_available_now(read_topic_stream(spark, topic, max_files_per_trigger=1), t)
    counts = spark.read.parquet(t.device_counts_path)
    per_batch = counts.groupBy("batch").agg(F.countDistinct("calc_time").alias("stamps"), F.sum("n").alias("n"))
    rows = per_batch.collect()
    assert len(rows) > 1 and all(r.stamps == 1 for r in rows)
    assert sum(r.n for r in rows) == decode_messages(tables.topic_records(spark, data_dir(SMALL))).count()
    lang = read_device_lang_counts_table(spark, t)
    assert lang.agg(F.sum("n")).first()[0] == sum(r.n for r in rows)


def test_batches_are_bounded_by_bytes(spark, scratch_dir):
    # Made-up posts with short texts and, in two files, very long ones.
    topic = os.path.join(scratch_dir, "topic")
    lengths = [10, 400_000, 10, 10, 900_000, 10, 10]
    for i, length in enumerate(lengths):
        text = os.urandom(length // 2).hex()
        row = (f'{{"id": {i}, "createdAt": 1710064805000, "source": "web", "text": "{text}"}}', "t", 0, i, datetime(2024, 3, 10, 10, i))
        spark.createDataFrame([row], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    sizes = sorted(os.path.getsize(os.path.join(topic, f)) for f in os.listdir(topic) if f.endswith(".parquet"))
    bound = sizes[-2] + sizes[0]
    t = IngestTables(os.path.join(scratch_dir, "out"), device_lang_counts=False)
    q = run_available_now(read_topic_stream(spark, topic, max_bytes_per_trigger=bound), t)
    batches = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert sum(batches) == len(lengths) and len(batches) >= 3
    largest = read_archive_table(spark, t).where("length(text) > 800000")
    assert largest.count() == 1 and 1 in batches
