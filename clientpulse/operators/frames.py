"""Sliding frames: trailing-interval totals at every stop of a regular grid, by a sweep over time.

A stored row stamped t belongs to every stop s of the grid with s - interval <= t <= s. It is not copied to
them: it enters a running sum at the first of these stops and leaves after the last. Stops are swept in chunks, as a key
can have counts for years; what is still open at a chunk's first stop enters there again, so chunks need nothing of each other.
This is the closed-interval equivalent of a sliding `window()`, and it also works when the step is longer than the interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.operators.trailing import hour_range_predicate, stamp_between

#: Stops in a chunk, at least. A row that is open for no more stops than that lies in two chunks at most.
CHUNK_STOPS = 1000


def stop_grid_size(first_stop_s: int, last_stop_s: int, step: int) -> int:
    if step <= 0:
        raise ValueError("step must be positive")
    if last_stop_s < first_stop_s:
        return 0
    return (last_stop_s - first_stop_s) // step + 1


def trailing_totals(
    typed: DataFrame, keys: tuple[str, ...], first_stop_s: int, last_stop_s: int, step: int = 30, interval: int = 900, time_col: str = "calc_time",
) -> DataFrame:
    """The sum of `n` per key in the closed trailing interval of each stop: stop_time, *keys, n.

    Keys without rows in an interval have no row at its stop. Where all their rows have a null `n`, so has the sum.
    """
    stops = stop_grid_size(first_stop_s, last_stop_s, step)
    if stops == 0:
        return typed.where(F.lit(False)).select(F.col(time_col).alias("stop_time"), *keys, "n")
    chunk = max(CHUNK_STOPS, interval // step + 1)
    last_s, since_first = first_stop_s + (stops - 1) * step, F.unix_seconds(time_col) - F.lit(first_stop_s)
    rows = typed.where(hour_range_predicate(first_stop_s - interval, last_s)).where(stamp_between(first_stop_s - interval, last_s, time_col))
    rows = rows.select(*keys, "n", F.greatest(F.lit(0), F.ceil(since_first / step)).cast("int").alias("_first"),
                       F.least(F.lit(stops - 1), F.floor((since_first + interval) / step)).cast("int").alias("_last")).where("_first <= _last")

    def event(at, sign: int, of_chunk):
        return F.struct(of_chunk.cast("int").alias("_chunk"), at.cast("int").alias("_at"), F.lit(sign).alias("_sign"))

    first, last, leaves = F.floor(F.col("_first") / chunk), F.floor(F.col("_last") / chunk), F.col("_last") + 1
    # A chunk's end closes all that is open, so rows that last until then need not leave.
    events = F.array_compact(F.array(
        event(F.col("_first"), 1, first), F.when(last > first, event(last * chunk, 1, last)), F.when(leaves < (last + 1) * chunk, event(leaves, -1, last))))
    changes = rows.select(*keys, "n", F.inline(events)).groupBy(*keys, "_chunk", "_at").agg(
        F.sum(F.col("n") * F.col("_sign")).alias("n"), F.sum("_sign").alias("_rows"), F.sum(F.when(F.col("n").isNotNull(), F.col("_sign"))).alias("_known"))

    in_order = Window.partitionBy(*keys, "_chunk").orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.coalesce(F.lead("_at").over(in_order), F.least((F.col("_chunk") + 1) * chunk, F.lit(stops)))
    totals = changes.select(*keys, "_at", end.alias("_end"), *(F.sum(c).over(so_far).alias(c) for c in ("n", "_rows", "_known"))).where("_rows > 0")
    stop = F.timestamp_seconds(F.lit(first_stop_s) + F.col("_stop").cast("long") * step)
    totals = totals.select(*keys, F.when(F.col("_known") > 0, F.col("n")).alias("n"), F.explode(F.sequence(F.col("_at"), F.col("_end") - 1)).alias("_stop"))
    return totals.select(stop.alias("stop_time"), *keys, "n")
