"""Run one query over a folder of tables and show or save the result.

    python -m clientpulse list
    python -m clientpulse device_totals /data/tables --show 20
    python -m clientpulse device_trend_frames /data/tables --out /data/reports/trend --format parquet
    python -m clientpulse ingest --kafka b1:9092,b2:9092 --topic social_posts --out /data/posts
    python -m clientpulse ingest --topic-dir /data/topic_dump --out /data/posts --available-now
    python -m clientpulse compact /data/logs/device_counts --format csv
    python -m clientpulse compact-ingest /data/posts

Queries are the public functions of `clientpulse.jobs.*` that take (spark, tables_folder).
`ingest` runs the streaming ingest (archive, 30 s device and device-language counts,
quarantine) every 30 seconds until stopped, or once over what is there with --available-now.
"""

from __future__ import annotations

import argparse
import inspect

from clientpulse.jobs import analysis, archive, sketches, storage, streaming, topic

MODULES = (topic, analysis, archive, storage, streaming, sketches)


def available() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def ingest(argv) -> None:
    p = argparse.ArgumentParser(prog="python -m clientpulse ingest")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--topic-dir", help="folder of topic record files")
    p.add_argument("--topic", default="social_posts")
    p.add_argument("--out", required=True, help="root folder of the written tables and the checkpoint")
    p.add_argument("--max-records", type=int, help="cap on topic records per micro-batch (Kafka)")
    p.add_argument("--max-files", type=int, help="cap on files per micro-batch (topic folder)")
    p.add_argument("--max-bytes", type=int, help="cap on the size of the files of a micro-batch (topic folder)")
    p.add_argument("--keep-offsets", action="store_true", help="note which offsets were read, for finding and repairing gaps")
    p.add_argument("--keep-notices", action="store_true", help="keep deletion notices and the authors of posts, for taking withdrawn posts out")
    p.add_argument("--charts", action="store_true", help="keep the chart table current after every batch")
    p.add_argument("--no-archive", action="store_true")
    p.add_argument("--no-device-counts", action="store_true")
    p.add_argument("--no-device-lang-counts", action="store_true")
    p.add_argument("--counts-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--time-basis", default="event", choices=["event", "arrival", "batch"])
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    a = p.parse_args(argv)
    from clientpulse.session import build_session, use_utc
    from clientpulse.sources.topic import read_topic_stream
    from clientpulse.streaming.charts import start_charts
    from clientpulse.streaming.ingest import IngestTables, start_ingest

    spark = build_session(a.master)
    use_utc(spark)
    records = read_topic_stream(spark, a.topic_dir, bootstrap_servers=a.kafka, topic=a.topic,
                                max_files_per_trigger=a.max_files, max_records_per_trigger=a.max_records, max_bytes_per_trigger=a.max_bytes)
    tables = IngestTables(a.out, archive=not a.no_archive, device_counts=not a.no_device_counts,
                          device_lang_counts=not a.no_device_lang_counts, counts_format=a.counts_format,
                          time_basis=a.time_basis, offsets=a.keep_offsets, notices=a.keep_notices)
    trigger = {"availableNow": True} if a.available_now else {"processingTime": "30 seconds"}
    if a.charts:
        start_charts(records, tables, trigger=trigger).awaitTermination()
    else:
        start_ingest(records, tables, trigger=trigger, query_name="clientpulse_ingest").awaitTermination()


def compact(argv) -> None:
    p = argparse.ArgumentParser(prog="python -m clientpulse compact")
    p.add_argument("table", help="day/hour partitioned count log (key, value, calculateTime)")
    p.add_argument("--format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    from clientpulse.plans.maintenance import compact_partitions
    from clientpulse.session import build_session
    from clientpulse.sources.count_logs import RAW_COUNT_SCHEMA

    old = compact_partitions(build_session(a.master), a.table, RAW_COUNT_SCHEMA, a.format)
    print(f"compacted {a.table}; the previous files are kept in {old}")


def compact_ingest(argv) -> None:
    p = argparse.ArgumentParser(prog="python -m clientpulse compact-ingest")
    p.add_argument("root", help="root folder of the tables of an ingest, which may be running")
    p.add_argument("--counts-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    from clientpulse.session import build_session, use_utc
    from clientpulse.streaming.compaction import compact_closed_days
    from clientpulse.streaming.ingest import IngestTables

    spark = build_session(a.master)
    use_utc(spark)
    for table, days in compact_closed_days(spark, IngestTables(a.root, counts_format=a.counts_format)).items():
        print(f"{table}: merged {', '.join(days)}")


def main(argv=None) -> None:
    import sys

    args = sys.argv[1:] if argv is None else argv
    commands = {"ingest": ingest, "compact": compact, "compact-ingest": compact_ingest}
    if args and args[0] in commands:
        commands[args[0]](args[1:])
        return
    p = argparse.ArgumentParser(prog="python -m clientpulse", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("query", help="query name, or 'list'")
    p.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    p.add_argument("--out", help="write the result here instead of printing it")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--master", default="local[*]")
    p.add_argument("--stop", help="end of the trailing interval, as '2024-03-10 01:30:00' (default: the newest stamp)")
    p.add_argument("--interval", type=int, help="seconds of the trailing interval (default 900)")
    p.add_argument("--device", help="client whose languages are ranked")
    p.add_argument("--k", type=int, help="how many languages are ranked (default 10)")
    p.add_argument("--match", choices=["contains", "exact"], help="how --device is compared")
    a = p.parse_args(args)
    queries = available()
    if a.query == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if a.query not in queries or not a.tables:
        p.error(f"unknown query {a.query!r} or missing tables folder; try 'list'")
    given = {name: getattr(a, name) for name in ("stop", "interval", "device", "k", "match") if getattr(a, name) is not None}
    if unknown := given.keys() - inspect.signature(queries[a.query]).parameters.keys():
        p.error(f"{a.query} takes no {', '.join(sorted(unknown))}")
    from clientpulse.session import build_session

    spark = build_session(a.master)
    df = queries[a.query](spark, a.tables, **given)
    if a.out:
        df.write.mode("errorifexists").format(a.format).save(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
