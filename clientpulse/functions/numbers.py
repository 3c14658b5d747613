"""Reading counts stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding white space, optional sign, digits, and an optional fraction
# that is dropped. Anything else reads as null. `\z` anchors at the very end (Java's `$`
# would also accept a trailing line terminator such as U+0085).
COUNT_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*\z"


def parse_count(text: Column | str) -> Column:
    """A stored count as a 64-bit integer; null for non-numbers and values outside 64 bits."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(c, COUNT_PATTERN, 1).try_cast("bigint")
