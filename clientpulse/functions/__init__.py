"""Column expressions shared by batch and streaming code. All run inside the JVM."""

from clientpulse.functions.keys import LANG_SEPARATOR, lang_key, lang_suffix2, split_lang_key
from clientpulse.functions.labels import clean_client_label
from clientpulse.functions.numbers import parse_count
from clientpulse.functions.platforms import (
    ANDROID,
    IPAD,
    IPHONE,
    TRACKED_DEVICES,
    platform_of,
)
from clientpulse.functions.times import (
    STAMP_FORMAT,
    bucket_end,
    day_of,
    epoch_seconds,
    format_stamp,
    hour_of,
    parse_stamp,
    seconds_literal,
    stamp_from_millis,
)

__all__ = [
    "ANDROID",
    "IPAD",
    "IPHONE",
    "LANG_SEPARATOR",
    "STAMP_FORMAT",
    "TRACKED_DEVICES",
    "bucket_end",
    "clean_client_label",
    "day_of",
    "epoch_seconds",
    "format_stamp",
    "hour_of",
    "lang_key",
    "lang_suffix2",
    "parse_count",
    "parse_stamp",
    "platform_of",
    "seconds_literal",
    "split_lang_key",
    "stamp_from_millis",
]
