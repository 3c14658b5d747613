"""Analyses over the whole count logs: catalogue, rollups, daily peaks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.plans.reference_sql import TYPED_DEVICE_COUNTS_CTE, TYPED_DEVICE_LANG_COUNTS_CTE


def device_catalog(typed: DataFrame) -> DataFrame:
    """Every client in the device log: first/last stamp, rows, total posts and unreadable counts."""
    return typed.groupBy("device").agg(
        F.min("calc_time").alias("first_seen"),
        F.max("calc_time").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("n").alias("total"),
        F.count_if(F.col("n").isNull()).alias("bad_values"),
    )


def hourly_rollup_counts(typed: DataFrame) -> DataFrame:
    """Per stored (day, hour, device): n, rows and distinct stamps."""
    return typed.groupBy("day", "hour", "device").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("calc_time").alias("stamps"),
    )


def hourly_language_rollup(typed_lang: DataFrame) -> DataFrame:
    """Per stored (day, hour, device, lang): n (null if none parse) and rows, for charts over days."""
    return typed_lang.groupBy("day", "hour", "device", "lang").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")
    )


def daily_device_summary(typed: DataFrame) -> DataFrame:
    """Per (day, device): total, the busiest stamp (earliest on ties) and active stamps.

    Stamps are first summed per (day, device, calc_time); the peak is then a max over a
    struct ordered by (n, -stamp), which keeps the daily aggregate a plain hash aggregate.
    """
    ok = typed.where(F.col("n").isNotNull() & F.col("calc_time").isNotNull())
    per_stamp = ok.groupBy("day", "device", "calc_time").agg(F.sum("n").alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.unix_micros("calc_time")).alias("neg_t"), F.col("calc_time")))
    daily = per_stamp.groupBy("day", "device").agg(
        F.sum("n").alias("total"), best.alias("_best"), F.count(F.lit(1)).alias("active_stamps")
    )
    return daily.select(
        "day", "device", "total",
        F.col("_best.n").alias("peak"), F.col("_best.calc_time").alias("peak_time"), "active_stamps",
    )


def reconcile_archive_and_counts(archive: DataFrame, typed: DataFrame, typed_lang: DataFrame) -> DataFrame:
    """Per stored (day, hour) in any table: archived rows, device and language sums, and agreement."""
    a = archive.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("archive_posts"))
    d = typed.groupBy("day", "hour").agg(F.sum("n").alias("device_sum"))
    lg = typed_lang.groupBy("day", "hour").agg(F.sum("n").alias("lang_sum"))
    j = a.join(d, ["day", "hour"], "full").join(lg, ["day", "hour"], "full")
    a_n, d_n, l_n = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("archive_posts", "device_sum", "lang_sum"))
    return j.select(
        "day", "hour", a_n.alias("archive_posts"), d_n.alias("device_sum"), l_n.alias("lang_sum"),
        ((a_n == d_n) & (d_n == l_n)).alias("agree"),
    )


def reconcile_lang_and_device_counts(typed: DataFrame, typed_lang: DataFrame) -> DataFrame:
    """Per (calc_time, device) in either log: device count, summed language counts, difference."""
    d = typed.where(F.col("calc_time").isNotNull()).groupBy("calc_time", "device").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("device_n")
    )
    lg = typed_lang.where(F.col("calc_time").isNotNull()).groupBy("calc_time", "device").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lang_n")
    )
    j = d.join(lg, ["calc_time", "device"], "full")
    dn = F.coalesce("device_n", F.lit(0)).cast("bigint")
    ln = F.coalesce("lang_n", F.lit(0)).cast("bigint")
    return j.select("calc_time", "device", dn.alias("device_n"), ln.alias("lang_n"), (dn - ln).alias("diff"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DEVICE_CATALOG_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}
SELECT device, min(calc_time) AS first_seen, max(calc_time) AS last_seen, count(*) AS rows,
       CAST(sum(n) AS BIGINT) AS total, count(*) FILTER (WHERE n IS NULL) AS bad_values
FROM typed_dc GROUP BY device"""

HOURLY_ROLLUP_COUNTS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}
SELECT day, hour, device, CAST(sum(n) AS BIGINT) AS n, count(*) AS rows, count(DISTINCT calc_time) AS stamps
FROM typed_dc GROUP BY day, hour, device"""

DAILY_DEVICE_SUMMARY_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE},
per AS (SELECT day, device, calc_time, CAST(sum(n) AS BIGINT) AS n FROM typed_dc
        WHERE n IS NOT NULL AND calc_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT day, device, CAST(sum(n) AS BIGINT) AS total, max(n) AS peak,
       arg_min(calc_time, (-n, calc_time)) AS peak_time, count(*) AS active_stamps
FROM per GROUP BY day, device"""

RECONCILE_ARCHIVE_AND_COUNTS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {TYPED_DEVICE_LANG_COUNTS_CTE},
a AS (SELECT day, hour, count(*) AS c FROM post_archive GROUP BY 1, 2),
d AS (SELECT day, hour, sum(n) AS c FROM typed_dc GROUP BY 1, 2),
l AS (SELECT day, hour, sum(n) AS c FROM typed_dlc GROUP BY 1, 2),
k AS (SELECT day, hour FROM a UNION SELECT day, hour FROM d UNION SELECT day, hour FROM l)
SELECT k.day, k.hour, CAST(coalesce(a.c, 0) AS BIGINT) AS archive_posts, CAST(coalesce(d.c, 0) AS BIGINT) AS device_sum,
       CAST(coalesce(l.c, 0) AS BIGINT) AS lang_sum,
       coalesce(a.c, 0) = coalesce(d.c, 0) AND coalesce(d.c, 0) = coalesce(l.c, 0) AS agree
FROM k LEFT JOIN a USING (day, hour) LEFT JOIN d USING (day, hour) LEFT JOIN l USING (day, hour)"""

RECONCILE_LANG_AND_DEVICE_COUNTS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {TYPED_DEVICE_LANG_COUNTS_CTE},
d AS (SELECT calc_time, device, coalesce(sum(n), 0) AS c FROM typed_dc WHERE calc_time IS NOT NULL GROUP BY 1, 2),
l AS (SELECT calc_time, device, coalesce(sum(n), 0) AS c FROM typed_dlc WHERE calc_time IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.calc_time, l.calc_time) AS calc_time, coalesce(d.device, l.device) AS device,
       CAST(coalesce(d.c, 0) AS BIGINT) AS device_n, CAST(coalesce(l.c, 0) AS BIGINT) AS lang_n,
       CAST(coalesce(d.c, 0) - coalesce(l.c, 0) AS BIGINT) AS diff
FROM d FULL JOIN l ON d.calc_time = l.calc_time AND d.device = l.device"""

TYPED_DEVICE_COUNTS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE} SELECT device, n, calc_time, day, hour FROM typed_dc"""

TYPED_DEVICE_LANG_COUNTS_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE} SELECT device, lang, n, calc_time, day, hour FROM typed_dlc"""

CONVERT_COUNTS_TO_TYPED_TABLE_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {TYPED_DEVICE_LANG_COUNTS_CTE}
SELECT 'device' AS table_name, device, CAST(NULL AS VARCHAR) AS lang, n, calc_time, day, hour FROM typed_dc
UNION ALL
SELECT 'device_lang' AS table_name, device, lang, n, calc_time, day, hour FROM typed_dlc"""

_COUNT_TEXT = r"TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS BIGINT)"

BAD_COUNT_ROWS_SQL = f"""SELECT 'device_counts' AS table_name, key, value, calculate_time, day, hour FROM device_counts
WHERE {_COUNT_TEXT} IS NULL
UNION ALL
SELECT 'device_lang_counts' AS table_name, key, value, calculate_time, day, hour FROM device_lang_counts
WHERE {_COUNT_TEXT} IS NULL"""

STORED_DEVICE_COUNTS_SQL = "SELECT key, value, calculate_time, day, hour FROM device_counts"

HOURLY_LANGUAGE_ROLLUP_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}
SELECT day, hour, device, lang, CAST(sum(n) AS BIGINT) AS n, count(*) AS rows FROM typed_dlc GROUP BY 1, 2, 3, 4"""
