"""Whole jobs with small buckets, so every sweep spans many buckets and carries totals."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from emberlog.plans import records, trailing, windows
from emberlog.sources.tables import table_path

from model import is_error, trailing as model_trailing, validate


@pytest.fixture
def small_buckets(spark):
    """More buckets than a session of the tests has otherwise, with a few hundred rows each."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def topic_rows(sf001):
    return pq.read_table(table_path(sf001, "log_topic")).to_pylist()


@pytest.fixture(scope="module")
def valid_rows(topic_rows):
    out = []
    for r in topic_rows:
        ok, f = validate(r["value"])
        if ok:
            out.append({**f, "p": r["kafka_partition"], "o": r["kafka_offset"], "kafka_time": r["kafka_time"]})
    return sorted(out, key=lambda r: (r["kafka_time"], r["p"], r["o"]))


def test_trailing_counts(spark, sf001, small_buckets, valid_rows):
    want = {(r["p"], r["o"]): c for r, c in zip(valid_rows, model_trailing(valid_rows))}
    got = {(r.kafka_partition, r.kafka_offset): r.error_count
           for r in trailing.trailing_error_counts(spark, sf001).collect()}
    assert got == want


def test_counts_by_type(spark, sf001, small_buckets, valid_rows):
    want = {}
    keys = {r["log_type"].strip().lower() if isinstance(r["log_type"], str) else None for r in valid_rows}
    for k in keys:
        part = [r for r in valid_rows
                if (r["log_type"].strip().lower() if isinstance(r["log_type"], str) else None) == k]
        for r, c in zip(part, model_trailing(part)):
            want[(r["p"], r["o"])] = c
    got = {(r.kafka_partition, r.kafka_offset): r.error_count
           for r in trailing.trailing_counts_by_log_type(spark, sf001).collect()}
    assert got == want


def test_cooldown(spark, sf001, small_buckets, valid_rows):
    counts = model_trailing(valid_rows)
    fired, last = set(), None
    for r, c in zip(valid_rows, counts):
        if c >= 10 and (last is None or r["kafka_time"] - last >= timedelta(seconds=300)):
            fired.add((r["p"], r["o"]))
            last = r["kafka_time"]
    got = {(r.kafka_partition, r.kafka_offset) for r in windows.alert_with_cooldown(spark, sf001).collect()}
    assert got == fired and fired


def test_retries(spark, sf001, small_buckets, topic_rows):
    keep, seen = set(), {}
    for r in sorted(topic_rows, key=lambda r: (r["kafka_time"], r["kafka_partition"], r["kafka_offset"])):
        key = (r["kafka_partition"], r["kafka_offset"])
        if r["value"] is None:
            keep.add(key)
            continue
        prev = seen.get((r["topic"], r["value"]))
        if not (prev is not None and r["kafka_time"] - prev <= timedelta(seconds=60)):
            keep.add(key)
        seen[(r["topic"], r["value"])] = r["kafka_time"]
    got = {(r.kafka_partition, r.kafka_offset) for r in records.dedupe_redelivered_records(spark, sf001).collect()}
    assert got == keep


def test_is_error_model_matches_rule():
    assert is_error("error") and not is_error(" ERROR ") and not is_error(None)
