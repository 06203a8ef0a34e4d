"""The distributed trailing counts equal a record-at-a-time model of the rule."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberlog.operators.prefix import bucket_bounds
from emberlog.plans.trailing import topic_error_counts, event_clock_counts
from emberlog.sources.tables import read_topic, table_path

from model import trailing, validate


def _valid_rows(data_dir):
    t = pq.read_table(table_path(data_dir, "log_topic"),
                      columns=["kafka_partition", "kafka_offset", "kafka_time", "value"]).to_pylist()
    rows = []
    for r in t:
        ok, f = validate(r["value"])
        if ok:
            rows.append({**f, "p": r["kafka_partition"], "o": r["kafka_offset"], "kafka_time": r["kafka_time"]})
    return rows


@pytest.mark.parametrize("buckets", [1, 7])
def test_trailing_counts_match_model(spark, sf001, buckets):
    rows = sorted(_valid_rows(sf001), key=lambda r: (r["kafka_time"], r["p"], r["o"]))
    want = {(r["p"], r["o"]): c for r, c in zip(rows, trailing(rows))}
    topic = read_topic(spark, sf001)
    bounds = bucket_bounds(topic, F.unix_micros("kafka_time"), min_buckets=buckets)
    assert len(bounds) == buckets - 1
    got = {(r.kafka_partition, r.kafka_offset): r.error_count
           for r in topic_error_counts(topic, bounds=bounds).collect()}
    assert got == want
    assert max(want.values()) >= 10


def test_event_clock_counts_match_model(spark, sf001):
    rows = sorted(_valid_rows(sf001), key=lambda r: (r["timestamp"], r["kafka_time"], r["p"], r["o"]))
    want = {(r["p"], r["o"]): c for r, c in zip(rows, trailing(rows, clock="timestamp"))}
    got = {(r.kafka_partition, r.kafka_offset): r.error_count
           for r in event_clock_counts(read_topic(spark, sf001)).collect()}
    assert got == want
