"""Decoding, permissive parsing and strict validation of single payloads.

All payloads here are made up for the test; several are deliberately broken.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from emberlog.functions.levels import is_level_exact, is_level_ignore_case, level_key, type_key
from emberlog.functions.payloads import decode_payload, encode_logs, parse_logs, validate_logs
from emberlog.functions.text import customer_id, failure_reason, message_shape

BASE = b'{"timestamp": "2025-05-25 12:00:00", "log_level": "ERROR", "log_type": "payment", "message": "m"}'


def _one(spark, value: bytes | None):
    df = spark.createDataFrame([(value,)], "value binary").select(decode_payload(F.col("value")).alias("payload"))
    parsed = parse_logs(df).first()
    checked = validate_logs(df).first()
    return parsed, checked


def test_decode_replaces_invalid_bytes_and_keeps_empty(spark):
    rows = [(b"caf\xc3\xa9 \xff\xfe!",), (b"",), (None,), (b" x ",), (b"a\xe2\x82\n\xf0\x9f\x98\x80\xed\xa0\x80\xe2\x82\xac\xf0\x9f",)]
    got = [r[0] for r in spark.createDataFrame(rows, "value binary").select(decode_payload(F.col("value"))).collect()]
    assert got == ["café ��!", "", None, " x ", "a\ufffd\ufffd\n\U0001f600\ufffd\ufffd\ufffd€\ufffd\ufffd"]


def test_base_record(spark):
    parsed, checked = _one(spark, BASE)
    assert (parsed.log_level, parsed.log_type, parsed.message) == ("ERROR", "payment", "m")
    assert parsed.timestamp == datetime(2025, 5, 25, 12, 0, 0)
    assert checked.valid and checked.reject_reason is None


@pytest.mark.parametrize(
    "payload, level",
    [
        (BASE.replace(b'"ERROR"', b'"error"'), "error"),
        (BASE.replace(b'"ERROR"', b'" ERROR "'), " ERROR "),
        (BASE.replace(b'"ERROR"', b"5"), "5"),
        (BASE.replace(b'"ERROR"', b"null"), None),
        (BASE.replace(b'"log_level"', b'"LOG_LEVEL"'), None),
        (BASE.replace(b'"payment"}', b'"payment", "host": "h1"}'), "ERROR"),
    ],
)
def test_levels_are_kept_as_sent_and_stay_valid(spark, payload, level):
    parsed, checked = _one(spark, payload)
    assert parsed.log_level == level
    assert checked.valid


def test_object_message_becomes_compact_json(spark):
    parsed, _ = _one(spark, BASE.replace(b'"m"', b'{"a": 1}'))
    assert parsed.message == '{"a":1}'


@pytest.mark.parametrize(
    "stamp, exact_ok, lenient_ok",
    [
        (b"2025-5-5 1:2:3", False, True),
        (b"2025-05-25T12:00:00", False, False),
        (b"2025-05-25 12:00:00.5", False, False),
        (b"2025-02-30 12:00:00", False, False),
        (b"2025-005-05 01:02:03", False, False),
        (b" 2025-05-25 12:00:00", False, False),
        (b"0000-05-25 12:00:00", False, False),
    ],
)
def test_timestamp_forms(spark, stamp, exact_ok, lenient_ok):
    parsed, checked = _one(spark, BASE.replace(b"2025-05-25 12:00:00", stamp))
    assert (parsed.timestamp is not None) == exact_ok
    assert checked.valid == lenient_ok
    assert parsed.log_level == "ERROR"


@pytest.mark.parametrize(
    "payload",
    [BASE + b', "k": 1', BASE + b"}]", BASE + b"}] junk", BASE + b', "v": ' + BASE, BASE + b"," + BASE, BASE + b"]", BASE + b',{"__end":"1"}',
     BASE.replace(b'"m"', b"NaN"), b"not json", BASE[:40], b"[" + BASE + b"]", b"null", b"", b"{}", None, BASE + b" tail"],
)
def test_broken_payloads_parse_to_nulls_and_are_rejected(spark, payload):
    parsed, checked = _one(spark, payload)
    assert (parsed.log_level, parsed.log_type, parsed.message, parsed.timestamp) == (None, None, None, None)
    assert not checked.valid and checked.reject_reason


def test_single_quotes_parse_but_are_rejected(spark):
    parsed, checked = _one(spark, BASE.replace(b'"', b"'"))
    assert parsed.log_level == "ERROR" and parsed.timestamp is not None
    assert not checked.valid


def test_missing_or_numeric_timestamp_rejected(spark):
    _, checked = _one(spark, b'{"log_level": "ERROR"}')
    assert not checked.valid
    _, checked = _one(spark, b'{"timestamp": 1772409600, "log_level": "ERROR"}')
    assert not checked.valid


def test_level_tests(spark):
    rows = [("ERROR",), ("error",), (" ERROR ",), (None,), ("5",)]
    df = spark.createDataFrame(rows, "l string")
    got = df.select(is_level_exact(F.col("l")), is_level_ignore_case(F.col("l")), level_key(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [
        (True, True, "ERROR"), (False, True, "ERROR"), (False, False, "ERROR"), (False, False, None),
        (False, False, "5"),
    ]
    t = spark.createDataFrame([(" Payment ",), ("payment",), (None,)], "t string").select(type_key(F.col("t")))
    assert [r[0] for r in t.collect()] == ["payment", "payment", None]


def test_text_helpers(spark):
    rows = [
        ("Payment for order 123 failed, reason: card expired \nstack 42",),
        ("Customer 0042 viewed item 7",),
        ("Customer x",),
        ("no reason here",),
    ]
    df = spark.createDataFrame(rows, "m string")
    got = df.select(message_shape(F.col("m")), customer_id(F.col("m")), failure_reason(F.col("m"))).collect()
    assert [tuple(r) for r in got] == [
        ("Payment for order # failed, reason: card expired ", None, "card expired"),
        ("Customer # viewed item #", 42, None),
        ("Customer x", None, None),
        ("no reason here", None, None),
    ]


def test_encode_then_parse_round_trip(spark):
    rows = [("ERROR", "payment", 'quote " and \\ and é', datetime(2026, 3, 1, 5, 6, 7, 890000)),
            (None, None, None, None)]
    df = spark.createDataFrame(rows, "log_level string, log_type string, message string, timestamp timestamp")
    back = parse_logs(encode_logs(df).withColumnRenamed("value", "payload")).collect()
    assert [tuple(r) for r in back] == [
        ("ERROR", "payment", 'quote " and \\ and é', datetime(2026, 3, 1, 5, 6, 7)),
        (None, None, None, None),
    ]
