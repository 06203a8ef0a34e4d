"""Producer retries among a few made-up records."""

from __future__ import annotations

from datetime import datetime, timedelta

from emberlog.plans.records import without_redeliveries


def test_retries_across_slots_and_topics(spark):
    start = datetime(2026, 1, 1)
    # Topic, offset, seconds, payload; all invented. Slots of a minute begin at 0, 60, 120, ...
    records = [
        ("a", 0, 59, b"x"), ("a", 1, 61, b"x"), ("a", 2, 119, b"x"), ("a", 3, 179, b"x"), ("a", 4, 239.000001, b"x"),
        ("b", 5, 60, b"x"), ("a", 6, 60, b"y"), ("a", 7, 60, b"y"), ("a", 8, 300, b"y"), ("a", 9, 60, None), ("a", 10, 60, None),
    ]
    rows = [(t, 0, o, start + timedelta(seconds=s), v) for t, o, s, v in records]
    topic = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_time timestamp, value binary")
    kept = without_redeliveries(topic)
    assert sorted(r.kafka_offset for r in kept.collect()) == [0, 4, 5, 6, 8, 9, 10]


def test_shuffles_only_one_small_row_per_payload_and_minute(spark):
    topic = spark.range(20_000).selectExpr(
        "'a' topic", "0 kafka_partition", "id kafka_offset", "timestamp_micros(id) kafka_time", "binary('same') value"
    )
    kept = without_redeliveries(topic)
    assert [r.kafka_offset for r in kept.collect()] == [0]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "RDD" not in plan
