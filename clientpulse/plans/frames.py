"""Sliding analyses: a trailing-interval result at every stop of a regular grid.

Instead of one query per stop, each plan adds up all stops in one sweep over time
(`operators.frames.trailing_totals`). Rankings are per stop (and client), over the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.functions.platforms import ANDROID, IPAD, IPHONE, TRACKED_DEVICES, platform_of
from clientpulse.functions.times import epoch_seconds
from clientpulse.operators.frames import stop_grid_size, trailing_totals
from clientpulse.operators.ranking import top_k_per_group
from clientpulse.operators.trailing import DEFAULT_INTERVAL
from clientpulse.plans.reference_sql import (
    DC_GRID_CTE,
    DC_STOP_CTE,
    DLC_GRID_CTE,
    TYPED_DEVICE_COUNTS_CTE,
    TYPED_DEVICE_LANG_COUNTS_CTE,
)

DEFAULT_STEP = 30


def _grid(first_stop, last_stop) -> tuple[int, int]:
    return epoch_seconds(first_stop), epoch_seconds(last_stop)


def device_trend_frames(
    typed: DataFrame, first_stop, last_stop, step: int = DEFAULT_STEP, interval: int = DEFAULT_INTERVAL,
    devices=TRACKED_DEVICES,
) -> DataFrame:
    """Per stop and tracked client, the trailing-interval total: stop_time, device, n."""
    lo, hi = _grid(first_stop, last_stop)
    return trailing_totals(typed.where(F.col("device").isin(*devices)), ("device",), lo, hi, step, interval)


def recent_device_history(
    typed: DataFrame, last_stop, points: int = 10, step: int = DEFAULT_STEP, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """The chart table: the last `points` stops, one row each, Android/iPhone/iPad totals (0 when none).

    Series are keyed by client name. The fixed grid of stops is unioned in with zero
    counts, so every stop appears exactly once without a join.
    """
    hi = epoch_seconds(last_stop)
    lo = hi - (points - 1) * step
    rows = trailing_totals(typed.where(F.col("device").isin(*TRACKED_DEVICES)), ("device",), lo, hi, step, interval)
    spark = typed.sparkSession
    grid = spark.range(points).select(
        F.timestamp_seconds(F.lit(lo) + F.col("id") * F.lit(step)).alias("stop_time"),
        F.lit(None).cast("string").alias("device"),
        F.lit(None).cast("bigint").alias("n"),
    )
    both = rows.select("stop_time", "device", "n").unionByName(grid)

    def series(name: str):
        return F.coalesce(F.sum(F.when(F.col("device") == F.lit(name), F.col("n"))), F.lit(0)).cast("bigint")

    return both.groupBy("stop_time").agg(
        series(ANDROID).alias("android"), series(IPHONE).alias("iphone"), series(IPAD).alias("ipad")
    )


def language_leaderboard_frames(
    typed_lang: DataFrame, first_stop, last_stop, step: int = DEFAULT_STEP, interval: int = DEFAULT_INTERVAL,
    k: int = 10, devices=TRACKED_DEVICES, match: str = "contains",
) -> DataFrame:
    """Per stop and client name, the k leading languages: stop_time, device, rank, lang, n.

    With `match="contains"` a stored row counts for every name its raw key contains.
    """
    lo, hi = _grid(first_stop, last_stop)
    names = F.array(*[F.lit(d) for d in devices])
    if match == "contains":
        matched = F.filter(names, lambda nm: F.col("key").contains(nm))
    elif match == "exact":
        matched = F.filter(names, lambda nm: F.col("device") == nm)
    else:
        raise ValueError("match must be 'contains' or 'exact'")
    tagged = typed_lang.select(F.explode(matched).alias("name"), "lang", "n", "calc_time", "day", "hour")
    per = trailing_totals(tagged, ("name", "lang"), lo, hi, step, interval)
    ranked = top_k_per_group(per, ["stop_time", "name"], "lang", k)
    return ranked.select("stop_time", F.col("name").alias("device"), F.col("rank").cast("int"), "lang", "n")


def platform_share_trend(
    typed: DataFrame, first_stop, last_stop, step: int = DEFAULT_STEP, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Per stop, iOS and Android totals and shares: stop_time, platform, n, share."""
    lo, hi = _grid(first_stop, last_stop)
    plat = typed.withColumn("platform", platform_of("device")).where(F.col("platform").isNotNull())
    per = trailing_totals(plat, ("platform",), lo, hi, step, interval)
    both = F.sum("n").over(Window.partitionBy("stop_time"))
    return per.select("stop_time", "platform", "n", F.try_divide(F.col("n"), both).alias("share"))


def leading_language_trend(
    typed_lang: DataFrame, first_stop, last_stop, step: int = DEFAULT_STEP, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Per stop and platform, the language with most posts: stop_time, platform, lang, n."""
    lo, hi = _grid(first_stop, last_stop)
    plat = typed_lang.withColumn("platform", platform_of("device")).where(F.col("platform").isNotNull())
    per = trailing_totals(plat, ("platform", "lang"), lo, hi, step, interval)
    return top_k_per_group(per, ["stop_time", "platform"], "lang", 1).select("stop_time", "platform", "lang", "n")


def top_devices_frames(
    typed: DataFrame, first_stop, last_stop, step: int = DEFAULT_STEP, interval: int = DEFAULT_INTERVAL, k: int = 10
) -> DataFrame:
    """Per stop, the k clients with most posts: stop_time, rank, device, n."""
    lo, hi = _grid(first_stop, last_stop)
    per = trailing_totals(typed, ("device",), lo, hi, step, interval)
    ranked = top_k_per_group(per, ["stop_time"], "device", k)
    return ranked.select("stop_time", F.col("rank").cast("int"), "device", "n")


__all__ = [
    "device_trend_frames",
    "language_leaderboard_frames",
    "leading_language_trend",
    "platform_share_trend",
    "recent_device_history",
    "stop_grid_size",
    "top_devices_frames",
]

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): a range join of the stop grid with the log, for the default grid
# (every 30 s from the oldest to the newest stamp, 900 s intervals, k = 10).

_PLATFORM = (
    "CASE WHEN device IN ('Twitter for iPhone', 'Twitter for iPad') THEN 'iOS' "
    "WHEN device = 'Twitter for Android' THEN 'Android' END"
)
_JOIN = "JOIN {grid} g ON t.calc_time BETWEEN g.stop_time - INTERVAL 900 SECOND AND g.stop_time"

DEVICE_TREND_FRAMES_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_GRID_CTE}
SELECT g.stop_time, t.device, CAST(sum(t.n) AS BIGINT) AS n
FROM typed_dc t {_JOIN.format(grid='dc_grid')}
WHERE t.device IN ('Twitter for Android', 'Twitter for iPhone', 'Twitter for iPad')
GROUP BY 1, 2"""

RECENT_DEVICE_HISTORY_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_STOP_CTE},
g AS (SELECT unnest(generate_series(stop - INTERVAL 270 SECOND, stop, INTERVAL 30 SECOND)) AS stop_time FROM dc_stop)
SELECT g.stop_time,
  CAST(coalesce(sum(t.n) FILTER (WHERE t.device = 'Twitter for Android'), 0) AS BIGINT) AS android,
  CAST(coalesce(sum(t.n) FILTER (WHERE t.device = 'Twitter for iPhone'), 0) AS BIGINT) AS iphone,
  CAST(coalesce(sum(t.n) FILTER (WHERE t.device = 'Twitter for iPad'), 0) AS BIGINT) AS ipad
FROM g LEFT JOIN typed_dc t ON t.calc_time BETWEEN g.stop_time - INTERVAL 900 SECOND AND g.stop_time
GROUP BY g.stop_time ORDER BY g.stop_time"""

LANGUAGE_LEADERBOARD_FRAMES_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}, {DLC_GRID_CTE},
names AS (SELECT unnest(['Twitter for Android', 'Twitter for iPhone', 'Twitter for iPad']) AS name),
per AS (SELECT g.stop_time, nm.name AS device, t.lang, CAST(sum(t.n) AS BIGINT) AS n
        FROM typed_dlc t JOIN names nm ON contains(t.key, nm.name) {_JOIN.format(grid='dlc_grid')}
        GROUP BY 1, 2, 3)
SELECT stop_time, device,
       CAST(row_number() OVER (PARTITION BY stop_time, device ORDER BY n DESC NULLS LAST, lang ASC NULLS LAST) AS INTEGER) AS rank,
       lang, n
FROM per QUALIFY rank <= 10"""

PLATFORM_SHARE_TREND_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_GRID_CTE},
per AS (SELECT g.stop_time, {_PLATFORM} AS platform, CAST(sum(t.n) AS BIGINT) AS n
        FROM typed_dc t {_JOIN.format(grid='dc_grid')} WHERE {_PLATFORM} IS NOT NULL GROUP BY 1, 2)
SELECT stop_time, platform, n, CAST(n AS DOUBLE) / NULLIF(sum(n) OVER (PARTITION BY stop_time), 0) AS share FROM per"""

LEADING_LANGUAGE_TREND_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}, {DLC_GRID_CTE},
per AS (SELECT g.stop_time, {_PLATFORM} AS platform, t.lang, CAST(sum(t.n) AS BIGINT) AS n
        FROM typed_dlc t {_JOIN.format(grid='dlc_grid')} WHERE {_PLATFORM} IS NOT NULL GROUP BY 1, 2, 3)
SELECT stop_time, platform, lang, n FROM per
QUALIFY row_number() OVER (PARTITION BY stop_time, platform ORDER BY n DESC NULLS LAST, lang ASC NULLS LAST) = 1"""

TOP_DEVICES_FRAMES_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_GRID_CTE},
per AS (SELECT g.stop_time, t.device, CAST(sum(t.n) AS BIGINT) AS n FROM typed_dc t {_JOIN.format(grid='dc_grid')} GROUP BY 1, 2)
SELECT stop_time,
       CAST(row_number() OVER (PARTITION BY stop_time ORDER BY n DESC NULLS LAST, device ASC NULLS LAST) AS INTEGER) AS rank,
       device, n
FROM per QUALIFY rank <= 10"""
