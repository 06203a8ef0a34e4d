"""Golden sequences: trailing-window edges, per-batch counts and the retention boundary.

The records are made up for the test; times are seconds from an arbitrary origin.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from emberlog.functions.levels import is_error
from emberlog.operators.prefix import bucket_bounds
from emberlog.operators.trailing import trailing_counts

from helpers import utc

ORIGIN = datetime(2024, 1, 1)

# (seq, level, own time, arrival time) and the expected count after each record.
SEQUENCE = (
    [(s, "ERROR", 0, 0, s + 1) for s in range(9)]
    + [
        (9, "ERROR", 0, 0, 10),
        (10, "INFO", 1, 1, 10),
        (11, "error", 2, 2, 11),
        (12, "INFO", 300, 300, 11),
        (13, "INFO", 301, 301, 1),
        (14, "ERROR", 0, 302, 1),
        (15, "ERROR", 900, 303, 1),
        (16, "INFO", 1200, 1200, 1),
        (17, "INFO", 1201, 1201, 0),
    ]
)


def _records(spark):
    rows = [(s, lvl, ORIGIN + timedelta(seconds=t), ORIGIN + timedelta(seconds=a)) for s, lvl, t, a, _ in SEQUENCE]
    return spark.createDataFrame(rows, "seq long, log_level string, timestamp timestamp, ingest_time timestamp")


def _counts(spark, bounds):
    out = trailing_counts(
        _records(spark),
        clock="ingest_time",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), 300)},
        order=(F.col("seq"),),
        bounds=bounds,
    )
    return {r.seq: r.error_count for r in out.collect()}


def test_trailing_golden_sequence(spark):
    want = {s: c for s, _, _, _, c in SEQUENCE}
    assert _counts(spark, []) == want


def test_trailing_golden_sequence_many_buckets(spark):
    bounds = bucket_bounds(_records(spark), F.unix_micros("ingest_time"), min_buckets=6)
    assert len(bounds) >= 3
    want = {s: c for s, _, _, _, c in SEQUENCE}
    assert _counts(spark, bounds) == want


def test_alerts_fire_at_threshold_inclusive(spark):
    counts = _counts(spark, [])
    assert sorted(s for s, c in counts.items() if c >= 10) == [9, 10, 11, 12]
    assert sorted(s for s, c in counts.items() if c > 10) == [11, 12]
