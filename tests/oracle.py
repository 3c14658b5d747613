"""Run reference SQL in DuckDB over the stored tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("post_messages", "post_archive", "device_counts", "device_lang_counts", "lang_names", "batch_device_counts", "nation")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """The Spark result and the SQL result hold the same multiset of rows (floats to 1e-9)."""
    cols, expected = run_sql(data_dir, sql)
    use = columns or cols
    assert list(spark_df.columns) == cols or columns, f"columns {spark_df.columns} != {cols}"
    got = [tuple(r[c] for c in use) for r in spark_df.select(*use).collect()]
    idx = [cols.index(c) for c in use]
    exp = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalise(got), normalise(exp)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}")
    return len(got)
