"""Decoding topic records: validity rules, exact ids, and the valid/rejected split."""

from __future__ import annotations

from datetime import datetime
from clientpulse.operators.counting import device_counts_30s
from clientpulse.operators.decode import decode_messages, parse_records, reject_bad_messages

# A made-up message: nested user fields that must not win over the top-level ones.
GOOD = ('{"id": 1340000000000000001, "createdAt": 1704153599000, "text": "hello", "lang": "en", '
        '"source": "<a href=\\"https://example.com/app\\" rel=\\"nofollow\\">Twitter for iPhone</a>", '
        '"user": {"id": 7, "lang": "fr"}}')

# Made-up broken records, one per rejection rule.
BAD = [
    None,
    "",
    "null",
    "[1, 2]",
    '{"id": 1, "createdAt": ',
    '{"id": 1, "createdAt": "2024-01-01", "source": "web"}',
    '{"createdAt": 1, "source": "web"}',
    '{"id": 1, "source": "web"}',
    '{"id": 1, "createdAt": 1}',
    '{"id": 1, "createdAt": 1, "source": null}',
    '{"id": "1", "createdAt": 1, "source": "web"}',
    '{"id": 1.5, "createdAt": 1, "source": "web"}',
    '{"id": 18446744073709551615, "createdAt": 1, "source": "web"}',
    '{"id": 1, "createdAt": 1, "source": 5}',
    '{"id": 1, "createdAt": 1, "source": "web", "text": 5}',
    '{"id": 1, "createdAt": 1, "source": "web", "lang": ["en"]}',
    '{"delete": {"status": {"id": 1}}}',
    GOOD + " xyz",
    GOOD + GOOD,
    GOOD + ', "x": 1',
    GOOD + ', {"x": 1}',
    GOOD + "]",
    f"[{GOOD}]",
    GOOD.replace('"', "'"),
    '{"id": 1, "createdAt": NaN, "source": "web"}',
    '{"id": 1, "createdAt": 9223372036854775807, "source": "web"}',
    '{"id": 1, "createdAt": 1704153599000000, "source": "web"}',
]


def records(spark, values):
    rows = [(v, "social_posts", 0, i, datetime(2024, 1, 2, 0, 0, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "value string, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"
    )


def test_known_message(spark):
    df = records(spark, [GOOD])
    p = decode_messages(df).first()
    assert p.id == 1340000000000000001
    assert (p.device, p.lang, p.text, p.day, p.hour) == ("Twitter for iPhone", "en", "hello", "20240101", "23")
    c = device_counts_30s(decode_messages(df)).first()
    assert (c.calc_time, c.day, c.hour, c.n) == (datetime(2024, 1, 2, 0, 0, 0), "20240102", "00", 1)


def test_every_broken_record_is_rejected_with_a_reason(spark):
    df = records(spark, BAD + [GOOD, '{"id": 2, "createdAt": 3, "source": "web", "text": null}'])
    rejected = reject_bad_messages(df).collect()
    assert len(rejected) == len(BAD)
    assert all(r.reason for r in rejected)
    assert [r.value for r in sorted(rejected, key=lambda r: r.kafka_offset)] == BAD
    posts = decode_messages(df).collect()
    assert sorted(p.id for p in posts) == [2, 1340000000000000001]


def test_repeated_ids_count_twice(spark):
    df = records(spark, [GOOD, GOOD])
    assert device_counts_30s(decode_messages(df)).first().n == 2


def test_white_space_around_a_message(spark):
    assert decode_messages(records(spark, [f"\n\t {GOOD} \r\n"])).count() == 1


def test_dates_as_text(spark):
    # Made-up dates: the first three exist and are written as expected, though the third has the wrong weekday.
    dates = {
        "Sat Mar 09 21:05:00 +0000 2024": 1710018300000, "Thu Feb 29 00:00:00 +0000 2024": 1709164800000,
        "Mon Mar 09 21:05:00 +0000 2024": 1710018300000, "Fri Feb 30 00:00:00 +0000 2024": None, "Sat Mar 9 21:05:00 +0000 2024": None,
        "sat Mar 09 21:05:00 +0000 2024": None, "Sat Mar 09 21:05:60 +0000 2024": None, "Sat Mar 09 24:00:00 +0000 2024": None,
        "Sat Mar 09 21:05:00 +0100 2024": None, " Sat Mar 09 21:05:00 +0000 2024": None, "Sat Mar 09 21:05:00 +0000 2024\\n": None,
    }
    made = records(spark, [f'{{"id": 1, "createdAt": "{date}", "source": "web"}}' for date in dates])
    found = parse_records(made, date_texts=True).orderBy("kafka_offset").collect()
    assert [r["created_ms"] for r in found] == list(dates.values())
    assert parse_records(made).where("reason is null").isEmpty()


def test_user_ids(spark):
    # Made-up users.
    users = {'{"id": 884211930077412865, "lang": "x"}': 884211930077412865, '{"id": "5"}': None, '{"id": 1.0}': None, "5": None,
             "null": None, "[]": None, '{"id": 9223372036854775808}': None, '{"id": -3, "user": {"id": 4}}': -3}
    made = records(spark, [f'{{"id": 1, "createdAt": 5, "source": "web", "user": {user}}}' for user in users])
    assert [r["user_id"] for r in parse_records(made, users=True).orderBy("kafka_offset").collect()] == list(users.values())
