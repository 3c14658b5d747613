"""Analyses of one closed trailing interval before a stop time.

Every plan here filters the typed count log to [stop - interval, stop] (pruned by day and
hour), aggregates with a partial map-side phase, and ranks only the aggregated rows.
The default interval is the 15 minutes the analysts chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.functions.platforms import TRACKED_DEVICES, platform_of
from clientpulse.functions.times import epoch_seconds, seconds_literal
from clientpulse.operators.ranking import rank_order, top_k, top_k_per_group
from clientpulse.operators.trailing import DEFAULT_INTERVAL, trailing_rows
from clientpulse.plans.reference_sql import (
    DC_STOP_CTE,
    DLC_STOP_CTE,
    TYPED_DEVICE_COUNTS_CTE,
    TYPED_DEVICE_LANG_COUNTS_CTE,
)
from clientpulse.plans.users import by_question

MATCH_MODES = ("contains", "exact")


def device_totals(typed: DataFrame, stop, interval: int = DEFAULT_INTERVAL, devices=TRACKED_DEVICES) -> DataFrame:
    """Posts per tracked client (exact names) in the interval, most posts first: device, n."""
    rows = trailing_rows(typed, stop, interval).where(F.col("device").isin(*devices))
    return rows.groupBy("device").agg(F.sum("n").alias("n")).orderBy(*rank_order("device"))


def devices_in_use(typed: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Posts per client, every client, in the interval, most posts first: device, n."""
    totals = trailing_rows(typed, stop, interval).groupBy("device").agg(F.sum("n").alias("n"))
    return totals.orderBy(*rank_order("device"))


def _matching(typed_lang: DataFrame, device: str, match: str) -> DataFrame:
    if match == "contains":
        return typed_lang.where(F.col("key").contains(device))
    if match == "exact":
        return typed_lang.where(F.col("device") == F.lit(device))
    raise ValueError(f"match must be one of {MATCH_MODES}")


def top_languages_for_device(
    typed_lang: DataFrame, device: str, stop, interval: int = DEFAULT_INTERVAL, k: int = 10, match: str = "contains"
) -> DataFrame:
    """The k languages with most posts for one client: rank, lang, n.

    `typed_lang` must carry the raw `key`; with `match="contains"` every stored key that
    contains the name counts, with `"exact"` only the parsed device equal to it.
    """
    rows = _matching(trailing_rows(typed_lang, stop, interval), device, match)
    totals = rows.groupBy("lang").agg(F.sum("n").alias("n"))
    return top_k(totals, "lang", k).select(F.col("rank").cast("int"), "lang", "n")


def usage_report(device_counts: DataFrame, lang_counts: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Clients, platforms, and languages on each platform in the interval: question, name, rank, n, share.

    Clients and platforms come from the device counts, languages from the device-language counts.
    """
    devices = trailing_rows(device_counts, stop, interval).groupBy("device").agg(F.sum("n").alias("n"))
    langs = trailing_rows(lang_counts, stop, interval).groupBy("device", "lang").agg(F.sum("n").alias("n"))
    of_devices = by_question(devices.withColumn("lang", F.lit(None).cast("string")), "n").where(F.col("question").isin("device", "platform"))
    of_langs = by_question(langs, "n").where(F.col("question").endswith("_language"))
    totals = of_devices.unionAll(of_langs).groupBy("question", "name").agg(F.sum("n").alias("n"))
    ranked = F.row_number().over(Window.partitionBy("question").orderBy(*rank_order("name")))
    share = F.try_divide("n", F.sum("n").over(Window.partitionBy("question")))
    return totals.select("question", "name", ranked.alias("rank"), "n", share.alias("share"))


def leaderboard_with_language_names(leaderboard: DataFrame, names: DataFrame) -> DataFrame:
    """Each ranked language with its display name (the code itself when unknown): rank, lang, lang_name, n."""
    named = leaderboard.join(names.select("lang", F.col("lang_name").alias("_name")), "lang", "left")
    return named.select(
        "rank",
        "lang",
        F.when(F.col("lang").isNotNull(), F.coalesce("_name", "lang")).alias("lang_name"),
        "n",
    ).orderBy("rank")


def language_totals_all_devices(typed_lang: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Posts per language over all clients in the interval: lang, n."""
    return trailing_rows(typed_lang, stop, interval).groupBy("lang").agg(F.sum("n").alias("n"))


def language_mix_per_device(
    typed_lang: DataFrame, stop, interval: int = DEFAULT_INTERVAL, devices=TRACKED_DEVICES
) -> DataFrame:
    """Per tracked client and language: n and its share of the client's posts."""
    rows = trailing_rows(typed_lang, stop, interval).where(F.col("device").isin(*devices))
    per_lang = rows.groupBy("device", "lang").agg(F.sum("n").alias("n"))
    device_total = F.sum("n").over(Window.partitionBy("device"))
    return per_lang.select("device", "lang", "n", F.try_divide(F.col("n"), device_total).alias("share"))


def _platform_rows(typed: DataFrame, stop, interval: int) -> DataFrame:
    rows = trailing_rows(typed, stop, interval)
    return rows.withColumn("platform", platform_of("device")).where(F.col("platform").isNotNull())


def ios_android_share(typed: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Posts per platform and its share of iOS plus Android: platform, n, share."""
    per = _platform_rows(typed, stop, interval).groupBy("platform").agg(F.sum("n").alias("n"))
    both = F.sum("n").over(Window.partitionBy())
    return per.select("platform", "n", F.try_divide(F.col("n"), both).alias("share"))


def top_languages_per_platform(typed_lang: DataFrame, stop, interval: int = DEFAULT_INTERVAL, k: int = 10) -> DataFrame:
    """The k leading languages of iOS and of Android posts: platform, rank, lang, n."""
    per = _platform_rows(typed_lang, stop, interval).groupBy("platform", "lang").agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(per, ["platform"], "lang", k)
    return ranked.select("platform", F.col("rank").cast("int"), "lang", "n")


def leading_language_per_platform(typed_lang: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """The language with most posts per platform: platform, lang, n."""
    return top_languages_per_platform(typed_lang, stop, interval, k=1).select("platform", "lang", "n")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters: stop = newest stamp, 900 s, k = 10.

_TRAIL_DC = "trail AS (SELECT t.* FROM typed_dc t, dc_stop s WHERE t.calc_time BETWEEN s.stop - INTERVAL 900 SECOND AND s.stop)"
_TRAIL_DLC = "trail AS (SELECT t.* FROM typed_dlc t, dlc_stop s WHERE t.calc_time BETWEEN s.stop - INTERVAL 900 SECOND AND s.stop)"
_PLATFORM = (
    "CASE WHEN device IN ('Twitter for iPhone', 'Twitter for iPad') THEN 'iOS' "
    "WHEN device = 'Twitter for Android' THEN 'Android' END"
)

DEVICE_TOTALS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_STOP_CTE}, {_TRAIL_DC}
SELECT device, CAST(sum(n) AS BIGINT) AS n FROM trail
WHERE device IN ('Twitter for Android', 'Twitter for iPhone', 'Twitter for iPad')
GROUP BY device ORDER BY n DESC NULLS LAST, device"""

DEVICES_IN_USE_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_STOP_CTE}, {_TRAIL_DC}
SELECT device, CAST(sum(n) AS BIGINT) AS n FROM trail GROUP BY device ORDER BY n DESC NULLS LAST, device"""


def _top_languages_sql(device: str, lang_expr: str) -> str:
    return f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}, {DLC_STOP_CTE}, {_TRAIL_DLC},
tot AS (SELECT {lang_expr} AS lang, CAST(sum(n) AS BIGINT) AS n FROM trail WHERE contains(key, '{device}') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC NULLS LAST, lang ASC NULLS LAST) AS INTEGER) AS rank, lang, n
FROM tot QUALIFY rank <= 10 ORDER BY rank"""


TOP_LANGUAGES_FOR_ANDROID_SQL = _top_languages_sql("Twitter for Android", "lang")
TOP_LANGUAGES_SUFFIX2_FOR_ANDROID_SQL = _top_languages_sql("Twitter for Android", "right(key, 2)")

LEADERBOARD_WITH_NAMES_FOR_ANDROID_SQL = f"""WITH top AS ({TOP_LANGUAGES_FOR_ANDROID_SQL})
SELECT t.rank, t.lang, CASE WHEN t.lang IS NOT NULL THEN coalesce(l.lang_name, t.lang) END AS lang_name, t.n
FROM top t LEFT JOIN lang_names l ON l.lang = t.lang ORDER BY t.rank"""

LANGUAGE_TOTALS_ALL_DEVICES_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}, {DLC_STOP_CTE}, {_TRAIL_DLC}
SELECT lang, CAST(sum(n) AS BIGINT) AS n FROM trail GROUP BY lang"""

LANGUAGE_MIX_PER_DEVICE_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}, {DLC_STOP_CTE}, {_TRAIL_DLC},
per AS (SELECT device, lang, CAST(sum(n) AS BIGINT) AS n FROM trail
        WHERE device IN ('Twitter for Android', 'Twitter for iPhone', 'Twitter for iPad') GROUP BY device, lang)
SELECT device, lang, n, CAST(n AS DOUBLE) / NULLIF(sum(n) OVER (PARTITION BY device), 0) AS share FROM per"""

IOS_ANDROID_SHARE_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_STOP_CTE}, {_TRAIL_DC},
per AS (SELECT {_PLATFORM} AS platform, CAST(sum(n) AS BIGINT) AS n FROM trail WHERE {_PLATFORM} IS NOT NULL GROUP BY 1)
SELECT platform, n, CAST(n AS DOUBLE) / NULLIF(sum(n) OVER (), 0) AS share FROM per"""

TOP_LANGUAGES_PER_PLATFORM_SQL = f"""WITH {TYPED_DEVICE_LANG_COUNTS_CTE}, {DLC_STOP_CTE}, {_TRAIL_DLC},
per AS (SELECT {_PLATFORM} AS platform, lang, CAST(sum(n) AS BIGINT) AS n FROM trail WHERE {_PLATFORM} IS NOT NULL GROUP BY 1, 2)
SELECT platform, CAST(row_number() OVER (PARTITION BY platform ORDER BY n DESC NULLS LAST, lang ASC NULLS LAST) AS INTEGER) AS rank,
       lang, n
FROM per QUALIFY rank <= 10"""

LEADING_LANGUAGE_PER_PLATFORM_SQL = f"""SELECT platform, lang, n FROM ({TOP_LANGUAGES_PER_PLATFORM_SQL}) WHERE rank = 1"""

TRAILING_WINDOW_COUNTS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_STOP_CTE}, {_TRAIL_DC}
SELECT device, n, calc_time, day, hour FROM trail"""


def device_growth_between_windows(typed: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Per client: posts in [stop - interval, stop] against the same-length closed window
    just before it, [stop - 2*interval - 1, stop - interval - 1]; change and ratio.

    Both windows come from one filtered scan and one aggregate with conditional sums.
    """
    hi = epoch_seconds(stop)
    cur_lo = hi - int(interval)
    prev_lo = cur_lo - int(interval) - 1
    rows = trailing_rows(typed, hi, hi - prev_lo)
    now = F.col("calc_time") >= seconds_literal(cur_lo)
    per = rows.groupBy("device").agg(
        F.sum(F.when(now, F.col("n"))).alias("n_now"), F.sum(F.when(~now, F.col("n"))).alias("n_before")
    )
    now_n, before_n = F.coalesce("n_now", F.lit(0)), F.coalesce("n_before", F.lit(0))
    return per.select(
        "device", now_n.alias("n_now"), before_n.alias("n_before"), (now_n - before_n).alias("change"),
        F.try_divide(now_n, before_n).alias("ratio"),
    )


DEVICE_GROWTH_BETWEEN_WINDOWS_SQL = f"""WITH {TYPED_DEVICE_COUNTS_CTE}, {DC_STOP_CTE},
w AS (SELECT t.device, t.n, t.calc_time >= s.stop - INTERVAL 900 SECOND AS now FROM typed_dc t, dc_stop s
      WHERE t.calc_time BETWEEN s.stop - INTERVAL 1801 SECOND AND s.stop),
per AS (SELECT device, coalesce(sum(n) FILTER (WHERE now), 0) AS n_now, coalesce(sum(n) FILTER (WHERE NOT now), 0) AS n_before
        FROM w GROUP BY device)
SELECT device, CAST(n_now AS BIGINT) AS n_now, CAST(n_before AS BIGINT) AS n_before, CAST(n_now - n_before AS BIGINT) AS change,
       CASE WHEN n_before <> 0 THEN CAST(n_now AS DOUBLE) / n_before END AS ratio
FROM per"""
