"""Reports on the count log of a writer that notes batch and bucket with each row.

After a crash the writer writes a batch again, whole, and the earlier write stays. `calculate_time` tells the writes of a
batch apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.functions.numbers import parse_count
from clientpulse.functions.times import day_of, hour_of, parse_stamp


def typed_batch_counts(log: DataFrame) -> DataFrame:
    """batch_id, device, n (null when unreadable), calc_time (the bucket's end), written_at; without rows whose times are unreadable."""
    typed = log.select("batch_id", F.col("key").alias("device"), parse_count("value").alias("n"),
                       parse_stamp("bucket_end").alias("calc_time"), parse_stamp("calculate_time").alias("written_at"))
    return typed.where(F.col("calc_time").isNotNull() & F.col("written_at").isNotNull())


def last_writes(typed: DataFrame) -> DataFrame:
    """The rows of each batch's last write. An earlier write is dropped whole, also where the last one has no such row.

    The last times make up a small table, one row per batch, that is joined back; no batch is gathered in one place.
    """
    last = typed.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return typed.join(last, ["batch_id", "written_at"], "left_semi")


def counts_without_rewrites(typed: DataFrame) -> DataFrame:
    """Posts per bucket and client with each batch counted once: calc_time, device, n, day, hour."""
    summed = last_writes(typed).groupBy("calc_time", "device").agg(F.sum("n").alias("n"))
    return summed.select("calc_time", "device", "n", day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour"))


def write_delay(typed: DataFrame) -> DataFrame:
    """Per hour of the buckets, how many seconds after a bucket's end its rows were written: day, hour, rows, p50_s, p95_s, max_s.

    The percentiles are exact: rows are counted per delay, and running sums of these counts show which delay stands at a
    position. So an hour costs as many rows as it has different delays, not as many as it has counts.
    """
    delay = (F.unix_seconds("written_at") - F.unix_seconds("calc_time")).alias("delay")
    hours = (day_of("calc_time").alias("day"), hour_of("calc_time").alias("hour"))
    counted = typed.groupBy(*hours, delay).agg(F.count(F.lit(1)).alias("rows"))
    by_hour = Window.partitionBy("day", "hour")
    placed = counted.withColumns({"upto": F.sum("rows").over(by_hour.orderBy("delay")), "all": F.sum("rows").over(by_hour)})

    def at(percent: int) -> Column:
        # The position is the share of all rows, rounded up; the first delay that reaches it stands there.
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))

    return placed.groupBy("day", "hour").agg(
        F.sum("rows").alias("rows"), at(50).alias("p50_s"), at(95).alias("p95_s"), F.max("delay").alias("max_s")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_TYPED_CTE = r"""typed AS (
  SELECT batch_id, key AS device,
         TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS n,
         try_strptime(bucket_end, '%Y/%m/%d %H:%M:%S') AS calc_time, try_strptime(calculate_time, '%Y/%m/%d %H:%M:%S') AS written_at
  FROM batch_device_counts WHERE calc_time IS NOT NULL AND written_at IS NOT NULL)"""

COUNTS_WITHOUT_REWRITES_SQL = f"""WITH {_TYPED_CTE},
last AS (SELECT *, max(written_at) OVER (PARTITION BY batch_id) AS last FROM typed)
SELECT calc_time, device, CAST(sum(n) AS BIGINT) AS n, strftime(calc_time, '%Y%m%d') AS day, strftime(calc_time, '%H') AS hour
FROM last WHERE written_at = last GROUP BY calc_time, device"""

WRITE_DELAY_SQL = f"""WITH {_TYPED_CTE},
d AS (SELECT strftime(calc_time, '%Y%m%d') AS day, strftime(calc_time, '%H') AS hour, CAST(epoch(written_at) - epoch(calc_time) AS BIGINT) AS delay FROM typed),
l AS (SELECT day, hour, list_sort(list(delay)) AS delays, count(*) AS rows FROM d GROUP BY 1, 2)
SELECT day, hour, rows, delays[(rows + 1) // 2] AS p50_s, delays[(95 * rows + 99) // 100] AS p95_s, delays[-1] AS max_s FROM l"""
