"""The composite key of the device-language count log: `<device> | <lang>`.

A client name may itself contain ` | `, so stored keys are split at the last separator.
A null language is stored as the text `null`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANG_SEPARATOR = " | "
NULL_LANG_TEXT = "null"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lang_key(device: Column | str, lang: Column | str) -> Column:
    """`device | lang`, with the text `null` for a null language (concat_ws would drop it)."""
    return F.concat(_c(device), F.lit(LANG_SEPARATOR), F.coalesce(_c(lang), F.lit(NULL_LANG_TEXT)))


def split_lang_key(key: Column | str) -> tuple[Column, Column]:
    """(device, lang) of a stored key, split at the last separator.

    The whole language code is kept (`und` stays `und`), the text `null` becomes null,
    and a key without separator is all device with a null language.
    """
    k = _c(key)
    has_sep = k.contains(LANG_SEPARATOR)
    tail = F.substring_index(k, LANG_SEPARATOR, -1)
    device = F.when(
        has_sep, F.left(k, F.length(k) - F.length(tail) - F.lit(len(LANG_SEPARATOR)))
    ).otherwise(k)
    lang = F.when(has_sep & (tail != F.lit(NULL_LANG_TEXT)), tail)
    return device, lang


def lang_suffix2(key: Column | str) -> Column:
    """The last two characters of a stored key, the language as older charts read it."""
    return F.substring(_c(key), -2, 2)
