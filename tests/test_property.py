"""Property: the bucketed sweep equals the record-at-a-time rule for any input and bucket count.

Records are generated, not real: random levels, arrival gaps, late and future stamps.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error
from emberlog.operators.prefix import bucket_bounds
from emberlog.operators.trailing import trailing_counts

from model import trailing

T0 = datetime(2026, 3, 2)

record = st.tuples(
    st.sampled_from(["ERROR", "error", "INFO", " ERROR ", None]),
    st.sampled_from([0, 0, 0, 1, 5, 60, 299, 300, 301]),          # gap to the previous arrival
    st.sampled_from([0, 1, 2, 120, 299, 300, 301, 900, -60, -400]),  # arrival minus own stamp
    st.integers(min_value=0, max_value=2),                         # partition
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record, min_size=1, max_size=60), buckets=st.integers(min_value=1, max_value=6))
def test_sweep_equals_sequential_rule(spark, records, buckets):
    rows, now = [], T0
    for i, (level, gap, lag, part) in enumerate(records):
        now = now + timedelta(seconds=gap)
        rows.append((part, i, now, now - timedelta(seconds=lag), level))
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    model_rows = [{"kafka_time": r[2], "timestamp": r[3], "log_level": r[4]} for r in ordered]
    want = {(r[0], r[1]): c for r, c in zip(ordered, trailing(model_rows))}
    df = spark.createDataFrame(rows, "p int, o long, kafka_time timestamp, timestamp timestamp, log_level string")
    bounds = bucket_bounds(df, F.unix_micros("kafka_time"), min_buckets=buckets)
    got = trailing_counts(
        df, clock="kafka_time", event_time="timestamp",
        hits={"n": (is_error(F.col("log_level")), 300)},
        order=(F.col("p"), F.col("o")), bounds=bounds,
    )
    assert {(r.p, r.o): r.n for r in got.collect()} == want


def test_grouped_sweep_with_many_buckets(spark):
    """Per-group counts, NULL as its own group, across many buckets; records are made up."""
    import random

    rng = random.Random(3)
    rows, now = [], T0
    for i in range(600):
        now = now + timedelta(seconds=rng.choice([0, 1, 7, 40, 150]))
        group = rng.choice(["a", "b", None, "hot", "hot", "hot"])
        level = rng.choice(["ERROR", "error", "INFO"])
        lag = rng.choice([0, 2, 250, 400, -90])
        rows.append((i % 4, i, now, now - timedelta(seconds=lag), level, group))
    df = spark.createDataFrame(
        rows, "p int, o long, kafka_time timestamp, timestamp timestamp, log_level string, g string"
    )
    bounds = bucket_bounds(df, F.unix_micros("kafka_time"), min_buckets=9)
    assert len(bounds) >= 6
    got = trailing_counts(
        df, clock="kafka_time", event_time="timestamp",
        hits={"n": (is_error(F.col("log_level")), 300)},
        order=(F.col("p"), F.col("o")), group=("g",), bounds=bounds,
        keep=("p", "o"),
    )
    want = {}
    for g in {r[5] for r in rows}:
        part = sorted((r for r in rows if r[5] == g), key=lambda r: (r[2], r[0], r[1]))
        model_rows = [{"kafka_time": r[2], "timestamp": r[3], "log_level": r[4]} for r in part]
        for r, c in zip(part, trailing(model_rows)):
            want[(r[0], r[1])] = (g, c)
    assert {(r.p, r.o): (r.g, r.n) for r in got.collect()} == want


def test_several_counts_in_one_pass_across_buckets(spark):
    """Two rules with different windows, evaluated together; records are made up."""
    import random

    rng = random.Random(11)
    rows, now = [], T0
    for i in range(500):
        now = now + timedelta(seconds=rng.choice([0, 2, 20, 90, 200]))
        msg = rng.choice(["order declined", "timed out", "ok", None])
        rows.append((i % 3, i, now, now - timedelta(seconds=rng.choice([0, 30, 700])), rng.choice(["ERROR", "INFO"]), msg))
    df = spark.createDataFrame(
        rows, "p int, o long, kafka_time timestamp, timestamp timestamp, log_level string, message string"
    )
    bounds = bucket_bounds(df, F.unix_micros("kafka_time"), min_buckets=7)
    hits = {
        "errors": (is_error(F.col("log_level")), 300),
        "declines": (F.col("message").rlike("declined"), 600),
    }
    got = trailing_counts(df, clock="kafka_time", event_time="timestamp", hits=hits,
                          order=(F.col("p"), F.col("o")), bounds=bounds, keep=("p", "o"))
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    model_rows = [{"kafka_time": r[2], "timestamp": r[3], "log_level": r[4], "message": r[5]} for r in ordered]
    errors = trailing(model_rows)
    declines = trailing(model_rows, window=600, hit=lambda r: r["message"] is not None and "declined" in r["message"])
    want = {(r[0], r[1]): (e, d) for r, e, d in zip(ordered, errors, declines)}
    assert {(r.p, r.o): (r.errors, r.declines) for r in got.collect()} == want
