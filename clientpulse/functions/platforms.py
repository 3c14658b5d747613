"""The three tracked clients and the platform each belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client names exactly as the counts store them (case-sensitive).
ANDROID = "Twitter for Android"
IPHONE = "Twitter for iPhone"
IPAD = "Twitter for iPad"
TRACKED_DEVICES = (ANDROID, IPHONE, IPAD)

IOS_PLATFORM = "iOS"
ANDROID_PLATFORM = "Android"


def platform_of(device: Column | str) -> Column:
    """`iOS` for the iPhone and iPad clients, `Android` for the Android client, else null.

    Matching is exact, so `Twitter for Android Tablets` belongs to no platform.
    """
    d = F.col(device) if isinstance(device, str) else device
    return F.when(d.isin(IPHONE, IPAD), F.lit(IOS_PLATFORM)).when(
        d == F.lit(ANDROID), F.lit(ANDROID_PLATFORM)
    )
