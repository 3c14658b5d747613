"""Decode topic records into posts, and set aside the records that are not posts.

A record is a post when its value is one JSON object whose top-level `id` and `createdAt`
are JSON integers within 64 bits and whose top-level `source` is a string; `text` and
`lang` must be strings, null or absent. Creation times outside the years 1 to 9999 have no
day to be stored under. Everything else is rejected with a reason.

The value is parsed once with `from_json`, keeping only the five top-level fields as
VARIANT so their JSON types can be checked exactly (a string "123" is not an integer, a
number is not a string). Nested and extra fields are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.functions.labels import clean_client_label
from clientpulse.functions.times import day_of, hour_of, stamp_from_millis

# The value is parsed as the first element of an array that ends with the value's hash. The parser stops at the end of one
# value, so text after it would go unseen otherwise; this way such text makes the array invalid or of another length.
MESSAGE = "id: VARIANT, createdAt: VARIANT, source: VARIANT, text: VARIANT, lang: VARIANT"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Epoch milliseconds of the first and last instant of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# A date as text, in English; the month, day, hour, minute, second and year are captured.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
DATE_TEXT = (
    rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ({'|'.join(MONTHS)}) ([0-9]{{2}}) ([0-9]{{2}}):([0-9]{{2}}):([0-5][0-9]) \+0000 ([0-9]{{4}})\z"
)

# The parsed message (internal; null unless the value is one whole object) and the rejection
# reason (part of `parse_records` output).
_M = "_msg"
_REASON = "reason"


_FIELDS = ("id", "createdAt", "source", "text", "lang")


def _type(field: str) -> Column:
    """JSON type of a top-level field (computed once per record, see `parse_records`)."""
    return F.col(f"_t_{field}")


def millis_from_text(text: Column) -> Column:
    """Epoch milliseconds of a date such as `Sat Mar 09 21:05:00 +0000 2024`, or null. The weekday need not fit the date."""
    part = lambda n: F.regexp_extract(text, DATE_TEXT, n)
    month = (F.instr(F.lit("".join(MONTHS)), part(1)) + 2) / 3
    numbers = [part(n).try_cast("int") for n in (6, 2, 3, 4, 5)]
    return F.unix_millis(F.try_make_timestamp(numbers[0], month.cast("int"), *numbers[1:4], numbers[4].cast("decimal(8,6)")))


def _reason(value: Column, created: Column) -> Column:
    """The first failed check, or null for a valid record. `created` is the creation time, where it can be read."""
    m = F.col(_M)
    id_t, ca_t, src_t, text_t, lang_t = (_type(f) for f in ("id", "createdAt", "source", "text", "lang"))
    starts_object = F.ltrim(value).startswith("{")
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.trim(value) == "", F.lit("empty value"))
        .when(m.isNull(),
              F.when(starts_object, F.lit("malformed JSON")).otherwise(F.lit("not a JSON object")))
        .when(id_t.isNull() | (id_t == "VOID"), F.lit("missing id"))
        .when(id_t != "BIGINT", F.lit("id is not a 64-bit integer"))
        .when(ca_t.isNull() | (ca_t == "VOID"), F.lit("missing createdAt"))
        .when(created.isNull(), F.lit("createdAt is not a 64-bit integer"))
        .when(~created.between(FIRST_MS, LAST_MS),
              F.lit("createdAt is outside the years 1 to 9999"))
        .when(src_t.isNull() | (src_t == "VOID"), F.lit("missing source"))
        .when(src_t != "STRING", F.lit("source is not a string"))
        .when(text_t.isNotNull() & ~text_t.isin("STRING", "VOID"), F.lit("text is not a string"))
        .when(lang_t.isNotNull() & ~lang_t.isin("STRING", "VOID"), F.lit("lang is not a string"))
    )


def parse_records(
    records: DataFrame, value_col: str = "value", date_texts: bool = False, users: bool = False, notices: bool = False
) -> DataFrame:
    """Records with a `reason` column (null when valid) and the raw decoded fields.

    Adds `id`, `created_ms`, `raw_source`, `text`, `lang` (set only where valid) and
    keeps every input column. This is the single JSON parse shared by all consumers.
    With `date_texts`, a creation time may also be a date as text (see `millis_from_text`). `users` adds
    `user_id`: the id of the top-level `user` object where it is a 64-bit integer, in valid records. `notices` adds
    `deleted_id` and `deleted_user`: the post and its author in a deletion notice, whose top-level `delete` has a `status` with both ids.
    """
    value = F.col(value_col)
    # The parse is emitted by a one-row generator: filters on what is derived from it
    # (such as `reason IS NULL`) then stay above it, and each value is parsed once
    # instead of once per reference.
    check = F.xxhash64(value)
    wrapped = F.concat(F.lit("["), value, F.lit(',{"check":'), check, F.lit("}]"))
    schema = f"ARRAY<STRUCT<{MESSAGE}{', user: VARIANT' if users else ''}{', `delete`: VARIANT' if notices else ''}, check: BIGINT>>"
    parsed = records.select(*records.columns, F.inline(F.array(F.struct(F.from_json(wrapped, schema, _JSON_OPTIONS).alias("_w")))))
    whole = (F.size("_w") == 2) & (F.get("_w", F.lit(1))["check"] == check) & F.ltrim(value, F.lit(" \t\r\n")).startswith("{")
    parsed = parsed.select(*records.columns, F.when(whole, F.get("_w", F.lit(0))).alias(_M))
    # The JSON type of each field, behind a second one-row generator for the same reason:
    # the validity filter and the field extraction then read the types, not recompute them.
    types = F.struct(*[F.schema_of_variant(F.col(f"{_M}.{f}")).alias(f"_t_{f}") for f in _FIELDS])
    parsed = parsed.select(*records.columns, _M, F.inline(F.array(types)))
    created = F.when(_type("createdAt") == "BIGINT", F.variant_get(F.col(f"{_M}.createdAt"), "$", "bigint"))
    if date_texts:
        dated = F.when(_type("createdAt") == "STRING", millis_from_text(F.variant_get(F.col(f"{_M}.createdAt"), "$", "string")))
        created = F.coalesce(created, dated)
    reason = _reason(value, created)
    ok = reason.isNull()

    user = F.try_variant_get(F.col(f"{_M}.user"), "$.id", "variant") if users else None
    more = [F.when(ok & (F.schema_of_variant(user) == "BIGINT"), F.try_variant_get(user, "$", "bigint")).alias("user_id")] if users else []
    if notices:
        named = [F.try_variant_get(F.col(f"{_M}.delete"), f"$.status.{field}", "variant") for field in ("id", "userId")]
        both = (F.schema_of_variant(named[0]) == "BIGINT") & (F.schema_of_variant(named[1]) == "BIGINT")
        more += [F.when(both, F.try_variant_get(v, "$", "bigint")).alias(name) for v, name in zip(named, ("deleted_id", "deleted_user"))]

    def get(field: str, typ: str) -> Column:
        return F.when(ok, F.variant_get(F.col(f"{_M}.{field}"), "$", typ))

    return parsed.select(
        *records.columns,
        reason.alias(_REASON),
        get("id", "bigint").alias("id"),
        F.when(ok, created).alias("created_ms"),
        get("source", "string").alias("raw_source"),
        get("text", "string").alias("text"),
        get("lang", "string").alias("lang"),
        # The top-level source of any whole JSON object whose source is a string, valid or not.
        F.when(_type("source") == "STRING", F.variant_get(F.col(f"{_M}.source"), "$", "string")).alias("any_source"),
        *more,
    )


def post_fields() -> list[Column]:
    """The fields of a post, from those of `parse_records`: with a clean device and creation day and hour. Null in rejected records."""
    created_at = stamp_from_millis("created_ms")
    return [
        F.col("id"),
        F.col("created_ms"),
        created_at.alias("created_at"),
        F.col("text"),
        clean_client_label("raw_source").alias("device"),
        F.col("lang"),
        day_of(created_at).alias("day"),
        hour_of(created_at).alias("hour"),
    ]


def posts_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of `parse_records` as posts."""
    return parsed.where(F.col(_REASON).isNull()).select(*keep, *post_fields())


def rejects_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Invalid records of `parse_records`: the raw value unchanged and the reason."""
    return parsed.where(F.col(_REASON).isNotNull()).select(*keep, "value", _REASON)


def decode_messages(records: DataFrame) -> DataFrame:
    """Topic records -> posts (kafka_partition, kafka_offset, id, created_ms, created_at,
    text, device, lang, day, hour). Redeliveries stay; each is a post of its own."""
    return posts_from_parsed(parse_records(records), keep=("kafka_partition", "kafka_offset"))


def reject_bad_messages(records: DataFrame) -> DataFrame:
    """Topic records that are not posts: kafka_partition, kafka_offset, value, reason."""
    return rejects_from_parsed(parse_records(records))


def clean_client_labels(records: DataFrame) -> DataFrame:
    """One row per distinct raw `source` string seen on the topic, with its cleaned name."""
    parsed = parse_records(records)
    labels = parsed.where(F.col("any_source").isNotNull()).select(F.col("any_source").alias("raw_source")).distinct()
    return labels.select("raw_source", clean_client_label("raw_source").alias("device"))
