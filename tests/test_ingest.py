"""Ingest queries against SQL, plus hand-made malformed messages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import decode as D


# Made-up messages for the test, one per decoding case.
CASES = [
    (1, b'{"symbol": "A", "timestamp": "2025-03-03T09:30:00", "price": 1.5, "volume": 3, "bid": 1.4, "ask": 1.6}'),
    (2, b"oops"),
    (3, b'{"symbol": "A", "timestamp": "2025-03-03T09:30:00", "price": 1.5, "volume": 3, "bid": 1.4}'),
    (4, b'{"symbol": "A", "timestamp": "bad", "price": 1.5, "volume": 3, "bid": 1.4, "ask": 1.6}'),
    (5, b'{"symbol": "A", "timestamp": "2025-03-03 09:30:00.5", "price": null, "volume": 3, "bid": 1.4, "ask": 1.6}'),
    (6, b'{"symbol": "A", "timestamp": "2025-03-03T09:30:00", "price": "x", "volume": 3, "bid": 1.4, "ask": 1.6}'),
    (7, b'\xff\xfe{"symbol": "A"}'),
    (8, None),
    (9, b'[1, 2]'),
    (10, b'{"symbol": 5, "timestamp": "2025-03-03T09:30:00", "price": 1, "volume": 2.5, "bid": 1, "ask": 1}'),
    (1, b'{"symbol": "A", "timestamp": "2025-03-03T09:30:00", "price": 1.5, "volume": 3, "bid": 1.4, "ask": 1.6}'),
]


@pytest.fixture()
def cases(spark):
    return spark.createDataFrame(
        [(i, 0, None, p) for i, p in CASES],
        "msg_id bigint, stream_partition int, arrival_time timestamp, payload binary")


def test_lenient_decode_keeps_every_row(spark, cases):
    out = {r.msg_id: r for r in D.decode_ticks(cases).collect()}
    assert D.decode_ticks(cases).count() == len(CASES)
    assert out[2].symbol is None and out[7].symbol is None and out[9].symbol is None
    assert out[3].ask is None and out[3].price == 1.5
    assert out[4].event_time is None and out[4].timestamp == "bad"
    assert out[6].price is None and out[6].volume == 3
    assert out[10].symbol is None and out[10].volume is None and out[10].price == 1.0


def test_strict_decode_reasons(spark, cases):
    out = {r.msg_id: r for r in D.validate_ticks(cases).collect()}
    assert len(out) == 10
    reasons = {i: out[i].reason for i in out}
    assert reasons == {1: None, 2: "not_json", 3: "missing_key", 4: "bad_timestamp", 5: None,
                       6: "bad_type", 7: "not_json", 8: "not_json", 9: "not_json",
                       10: "bad_type"}
    assert out[5].valid and out[5].price is None
    assert out[6].symbol is None


def test_tick_time_is_read_as_utc_whatever_the_session_zone(spark):
    from marketpulse.functions.ticks import parse_tick_time
    df = spark.createDataFrame([("2025-03-03T09:08:48.6714",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (micros,) = df.select(F.unix_micros(parse_tick_time(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == 1740992928671400


# Made-up texts around a good message, each with the reason that it is rejected for.
GOOD = '{"symbol": "A", "timestamp": "2025-03-03T09:30:00", "price": 1.5, "volume": %s, "bid": 1.4, "ask": 1.6}'
TEXTS = [
    (GOOD % "3", None), (" " + GOOD % "3" + "\n", None), (GOOD % "9223372036854775807", None), (GOOD % "null", None),
    (GOOD % '3, "more": [{"a": 1}], "text": "}]"', None),
    (GOOD % "3" + "]", "not_json"), (GOOD % "3" + "] trailing", "not_json"), (GOOD % "3" + "]}", "not_json"),
    (GOOD % "3" + "}", "not_json"), (GOOD % "3" + ", {}", "not_json"), (GOOD % "3" + "\n ] , [ {}", "not_json"),
    (GOOD % '3, "volume": 4', "not_json"),
    (GOOD % "3.0", "bad_type"), (GOOD % "3e0", "bad_type"), (GOOD % "12345678901234567890", "bad_type"), (GOOD % "9223372036854775808", "bad_type"),
]


def test_only_whole_messages_with_whole_volumes_are_valid(spark):
    rows = spark.createDataFrame([(i, t.encode()) for i, (t, _) in enumerate(TEXTS)], "msg_id bigint, payload binary")
    checked = {r.msg_id: r for r in D.validate_ticks(rows).collect()}
    assert [checked[i].reason for i in range(len(TEXTS))] == [reason for _, reason in TEXTS]
    assert [checked[i].volume for i in range(5)] == [3, 3, 9223372036854775807, None, 3]


def test_quotes_are_read_strictly(spark):
    """Made-up quote bodies; only the first and the last are usable."""
    quote = '{"05. price": "%s", "06. volume": "%s", "08. bid price": "1", "09. ask price": "2"}'
    bodies = [quote % ("1.5", "12"), quote % ("1.5", "12") + "x", quote % ("1.5", "12") + "]", quote % ("1.5", " 12 "), quote % (" 1.5", "12"),
              quote % ("1.5", "+12"), None, "{}", "[]", quote % (".5", "0012")]
    rows = spark.createDataFrame([(i, "A", None, b) for i, b in enumerate(bodies)], "quote_id bigint, symbol string, fetched_at timestamp, body string")
    assert {r.quote_id: (r.price, r.volume) for r in D.normalize_quotes(rows).collect()} == {0: (1.5, 12), 9: (0.5, 12)}
