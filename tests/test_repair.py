"""Backfill and repair of the log table, on made-up rows and deliberately faulty payloads."""

from __future__ import annotations

import collections
import json
from datetime import datetime

from pyspark.sql import functions as F

from emberlog.functions.payloads import repair_logs
from emberlog.operators import copies
from emberlog.operators.copies import missing_copies
from emberlog.plans.repair import repair_quarantine, repaired_records
from emberlog.session import run_dir, use_utc

TIME = datetime(2026, 3, 5, 7, 8, 9)


def test_missing_copies(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_AT_ONCE", 7)
    have = [("a", 1)] * 3 + [("b", None)] * 2 + [(None, None)]
    want = [("a", 1)] * 2 + [("b", None)] * 40 + [(None, None)] * 8 + [("A", 1), ("a ", 1), ("é", 1), ("é", 1)]
    frame = lambda rows: spark.createDataFrame(rows, "x string, y int")
    got = collections.Counter(tuple(r) for r in missing_copies(frame(have), frame(want)).collect())
    assert got == collections.Counter(want) - collections.Counter(have)


OBJECT = '{{"timestamp": {}, "log_level": "INFO", "log_type": "t", "message": "m"}}'
PAYLOADS = [
    (OBJECT.format('"2026-03-05T07:08:09"'), TIME),
    (OBJECT.format('"2026-3-5 7:8:9.123456789"'), TIME),
    (OBJECT.format('"2026-03-05T07:08:09.5Z"'), TIME),
    (OBJECT.format('"2026-03-05 07:08:09Z"'), TIME),
    (OBJECT.format("1772694489"), TIME),
    (OBJECT.format("-1"), datetime(1969, 12, 31, 23, 59, 59)),
    (OBJECT.format('"2026-03-05 07:08:09"').replace('"', "'"), TIME),
    (f' [ {OBJECT.format("1772694489")} ]\n', TIME),
    (OBJECT.format('"1772694489"'), None),
    (OBJECT.format("1772694489.0"), None),
    (OBJECT.format("1772694489.5"), None),
    (OBJECT.format("1.772694489e9"), None),
    (OBJECT.format("1772694489000"), None),
    (OBJECT.format("99999999999999999999999"), None),
    (OBJECT.format("true"), None),
    (OBJECT.format("null"), None),
    (OBJECT.format('"2026-02-30T07:08:09"'), None),
    (OBJECT.format('"2026-03-05T07:08:09Z.5"'), None),
    (OBJECT.format('"2026-03-05T07:08:09+01:00"'), None),
    (OBJECT.format('"2026-03-05  07:08:09"'), None),
    (f"[{OBJECT.format(1)}, {OBJECT.format(1)}]", None),
    (f"[[{OBJECT.format(1)}]]", None),
    (f"[{OBJECT.format(1)},]", None),
    (f"[{OBJECT.format(1)}] x", None),
    (OBJECT.format(1)[:-1], None),
    ("[]", None), ("", None), ("{}", None), ("null", None), (None, None),
]


def test_known_faults_are_repaired(spark):
    use_utc(spark)
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "id int, payload string")
    got = {r.id: tuple(r)[1:] for r in repair_logs(rows, "payload", ("id",)).collect()}
    want = {i: (True, "INFO", "t", "m", t) if t else (False, None, None, None, None) for i, (_, t) in enumerate(PAYLOADS)}
    assert {PAYLOADS[i][0]: g for i, g in got.items() if g != want[i]} == {}


def test_a_second_repair_appends_nothing(spark):
    use_utc(spark)
    store = run_dir(spark, "test-repair")
    quarantine = spark.createDataFrame([(0, i, p) for i, (p, _) in enumerate(PAYLOADS)], "kafka_partition int, kafka_offset long, payload string")
    known = sum(t is not None for _, t in PAYLOADS)
    assert repair_quarantine(spark, quarantine.where("kafka_offset < 3"), store, 0) == 3
    assert repair_quarantine(spark, quarantine, store, 1) == known - 3
    assert repair_quarantine(spark, quarantine, store, 2) == 0
    assert repaired_records(spark, store).agg(F.count_distinct("kafka_offset"), F.count("*")).first() == (known, known)
