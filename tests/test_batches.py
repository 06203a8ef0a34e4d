"""Batch assignment and the offset-log audit against brute force on made-up offset logs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from emberlog.operators.batches import assign_batches, batch_plan, offset_log_issues


def test_assign_batches_matches_brute_force(spark):
    rng = random.Random(7)
    entries, records = [], []
    for part in range(3):
        start, bid = 0, 0
        while start < 2000:
            size = rng.choice([0, 1, 5, 40, 300, 700])
            entries.append((bid, "t", part, start, start + size, datetime(2026, 1, 1) + timedelta(seconds=bid)))
            start += size
            bid += 1
        records += [("t", part, off) for off in range(start)]
    offsets = spark.createDataFrame(
        entries + [entries[3][:5] + (entries[3][5] + timedelta(minutes=5),)],
        "batch_id long, topic string, kafka_partition int, start_offset long, end_offset long, committed_at timestamp",
    )
    recs = spark.createDataFrame(records, "topic string, kafka_partition int, kafka_offset long")
    got = {(r.kafka_partition, r.kafka_offset): r.batch_id for r in assign_batches(recs, batch_plan(offsets)).collect()}
    want = {}
    for bid, _t, part, lo, hi, _c in entries:
        for off in range(lo, hi):
            want[(part, off)] = bid
    assert got == want


def test_offset_log_issues(spark):
    t0 = datetime(2026, 1, 1)
    rows = [
        (0, "t", 0, 0, 10, t0),
        (1, "t", 0, 10, 20, t0 + timedelta(seconds=1)),
        (1, "t", 0, 10, 20, t0 + timedelta(minutes=3)),  # re-run after a restart
        (2, "t", 0, 25, 30, t0 + timedelta(seconds=2)),  # gap 20..25
        (3, "t", 0, 28, 40, t0 + timedelta(seconds=3)),  # overlap
        (0, "t", 1, 5, 9, t0),  # first batch does not start at 0
        (4, "t", 1, 9, 12, t0),  # batches 1-3 absent for partition 1: compared with batch 0
    ]
    df = spark.createDataFrame(
        rows, "batch_id long, topic string, kafka_partition int, start_offset long, end_offset long, committed_at timestamp"
    )
    got = sorted(tuple(r) for r in offset_log_issues(df).collect())
    assert got == [(0, "t", 1, "gap"), (1, "t", 0, "rerun"), (2, "t", 0, "gap"), (3, "t", 0, "overlap")]


def test_batch_plan_keeps_the_first_commit(spark):
    t0 = datetime(2026, 1, 1)
    rows = [
        (5, "t", 0, 100, 120, t0 + timedelta(minutes=4)),
        (5, "t", 0, 100, 130, t0),  # the first commit wins even if logged with other offsets later
        (6, "t", 0, 130, 150, t0 + timedelta(minutes=5)),
    ]
    df = spark.createDataFrame(
        rows, "batch_id long, topic string, kafka_partition int, start_offset long, end_offset long, committed_at timestamp"
    )
    got = sorted((r.batch_id, r.start_offset, r.end_offset) for r in batch_plan(df).collect())
    assert got == [(5, 100, 130), (6, 130, 150)]
