"""Time stamps: creation time from epoch milliseconds, partition keys, count stamps and buckets.

All expressions assume the session time zone is UTC (see ``clientpulse.session.use_utc``).
Bucket arithmetic is done on integer microseconds so boundaries are exact.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a count stamp, as stored in the count logs; it sorts in time order.
STAMP_FORMAT = "yyyy/MM/dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"
HOUR_FORMAT = "HH"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(ms))


def day_of(ts: Column | str) -> Column:
    """`yyyyMMdd` of a timestamp."""
    return F.date_format(_c(ts), DAY_FORMAT)


def hour_of(ts: Column | str) -> Column:
    """`HH` (two digits) of a timestamp."""
    return F.date_format(_c(ts), HOUR_FORMAT)


def format_stamp(ts: Column | str) -> Column:
    """Timestamp as `yyyy/MM/dd HH:mm:ss`."""
    return F.date_format(_c(ts), STAMP_FORMAT)


def parse_stamp(text: Column | str) -> Column:
    """`yyyy/MM/dd HH:mm:ss` text as a timestamp; null when the text does not match."""
    return F.try_to_timestamp(_c(text), F.lit(STAMP_FORMAT))


def bucket_end(ts: Column | str, seconds: int = 30) -> Column:
    """End of the tumbling bucket [k*seconds, (k+1)*seconds) since the epoch that holds `ts`."""
    step = seconds * 1_000_000
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))


def seconds_literal(epoch_s: int) -> Column:
    """A timestamp literal from whole epoch seconds."""
    return F.timestamp_seconds(F.lit(int(epoch_s)))


def epoch_seconds(value) -> int:
    """Whole epoch seconds of a parameter given as datetime (naive means UTC), text or number.

    Text may be `yyyy-MM-dd HH:mm:ss` or the stored `yyyy/MM/dd HH:mm:ss`.
    """
    if isinstance(value, bool):
        raise TypeError("a time stamp is needed, not a boolean")
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S"):
            try:
                value = datetime.strptime(text, fmt)
                break
            except ValueError:
                continue
        else:
            raise ValueError(f"unreadable time stamp: {value!r}")
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return int(value.timestamp())
    raise TypeError(f"unsupported time stamp: {value!r}")


def utc_datetime(epoch_s: int) -> datetime:
    """Aware UTC datetime of whole epoch seconds."""
    return datetime.fromtimestamp(int(epoch_s), tz=timezone.utc)
