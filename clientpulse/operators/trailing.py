"""Closed trailing intervals on count stamps: stop - interval <= calc_time <= stop.

The stamp predicate is paired with a predicate on the `day` and `hour` partition values
(which are derived from the stamp), so a partitioned log is pruned to the hours that can
hold matching rows and a Parquet log skips row groups by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.functions.times import epoch_seconds, seconds_literal, utc_datetime

DEFAULT_INTERVAL = 900


def hour_range_predicate(lo_s: int, hi_s: int) -> Column:
    """`day`/`hour` partition values that overlap [lo_s, hi_s] (epoch seconds)."""
    lo, hi = utc_datetime(lo_s), utc_datetime(hi_s)
    lo_day, hi_day = lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d")
    lo_dh, hi_dh = lo.strftime("%Y%m%d%H"), hi.strftime("%Y%m%d%H")
    dh = F.concat(F.col("day"), F.col("hour"))
    return F.col("day").between(lo_day, hi_day) & dh.between(lo_dh, hi_dh)


def stamp_between(lo_s: int, hi_s: int, col: str = "calc_time") -> Column:
    return F.col(col).between(seconds_literal(lo_s), seconds_literal(hi_s))


def trailing_rows(typed: DataFrame, stop, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Rows stamped within [stop - interval, stop], both ends inclusive; null stamps are out."""
    hi = epoch_seconds(stop)
    lo = hi - int(interval)
    return typed.where(hour_range_predicate(lo, hi)).where(stamp_between(lo, hi))


def _seconds(v) -> int | None:
    return None if v is None else int(v)


def latest_stamp(typed: DataFrame) -> int | None:
    """Epoch seconds of the newest readable stamp, the default `now` of a count log.

    The newest `day` partition value is found first (partition values only), and stamps
    are parsed in that day alone; the whole log is parsed only if that day has none.
    """
    day = typed.agg(F.max("day")).first()[0]
    if day is None:
        return None
    s = typed.where(F.col("day") == F.lit(day)).agg(F.unix_seconds(F.max("calc_time"))).first()[0]
    if s is None:
        s = typed.agg(F.unix_seconds(F.max("calc_time"))).first()[0]
    return _seconds(s)


def stamp_bounds(typed: DataFrame) -> tuple[int | None, int | None]:
    """Epoch seconds of the oldest and newest readable stamps, parsed only in the oldest
    and newest `day` partitions (the whole log only if those hold none)."""
    days = typed.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if days is None or days["hi"] is None:
        return None, None
    edge = typed.where(F.col("day").isin(days["lo"], days["hi"])).agg(
        F.unix_seconds(F.min(F.when(F.col("day") == F.lit(days["lo"]), F.col("calc_time")))).alias("lo"),
        F.unix_seconds(F.max(F.when(F.col("day") == F.lit(days["hi"]), F.col("calc_time")))).alias("hi"),
    ).first()
    lo, hi = edge["lo"], edge["hi"]
    if lo is None or hi is None:
        whole = typed.agg(F.unix_seconds(F.min("calc_time")).alias("lo"), F.unix_seconds(F.max("calc_time")).alias("hi")).first()
        lo, hi = whole["lo"], whole["hi"]
    if hi is None:
        return None, None
    return _seconds(lo), _seconds(hi)
