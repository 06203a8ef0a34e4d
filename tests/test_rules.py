"""Rule table alerts against the sequential model.  All records are made up for the test."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timedelta, timezone

from emberlog.plans.trailing import evaluate_rules

from model import trailing

RULES = "rule_id long, log_level string, log_type string, pattern string, threshold int, window_seconds int, inclusive boolean, ignore_case boolean, enabled boolean"


def _records():
    rng, at = random.Random(1), datetime(2026, 3, 2, tzinfo=timezone.utc)
    for i in range(150):
        at += timedelta(seconds=rng.randrange(0, 8))
        yield {
            "o": i, "kafka_time": at, "timestamp": at.replace(microsecond=0) - timedelta(seconds=rng.choice([0, 1, 40])),
            "log_level": rng.choice(["ERROR", "error", "INFO", None]), "log_type": rng.choice(["payment", "Payment", "db", None]),
            "message": rng.choice(["card declined", "timed out", "fine", None]),
        }


def _hit(rule, r):
    _, level, kind, pattern, *_, ignore_case, _ = rule
    said = r["log_level"] or ""
    return (
        (said.upper() == level.upper() if ignore_case else said == level)
        and (kind is None or (r["log_type"] or "").upper() == kind.upper())
        and (pattern is None or re.search(pattern, r["message"] or "") is not None)
    )


def test_every_enabled_rule_fires_where_the_model_says(spark):
    """Three hundred rules: many more than one pass over the records takes."""
    records, rng = list(_records()), random.Random(2)
    rules = [
        (i, rng.choice(["ERROR", "INFO"]), rng.choice([None, None, "payment"]), rng.choice([None, None, "declined|out"]),
         rng.randrange(2, 9), rng.choice([30, 60, 300]), rng.random() < 0.5, rng.random() < 0.5, i % 50 != 3)
        for i in range(306)
    ]
    topic = spark.createDataFrame(
        [("t", 0, r["o"], r["kafka_time"], None, json.dumps({k: str(r[k])[:19] if k == "timestamp" else r[k] for k in ("timestamp", "log_level", "log_type", "message")}).encode())
         for r in records],
        "topic string, kafka_partition int, kafka_offset long, kafka_time timestamp, key binary, value binary",
    )
    want = set()
    for rule in rules:
        limit, window, inclusive, enabled = rule[4], rule[5], rule[6], rule[8]
        counts = trailing(records, window, lambda r, rule=rule: _hit(rule, r)) if enabled else []
        want |= {(rule[0], r["o"], n) for r, n in zip(records, counts) if n > limit or inclusive and n == limit}
    got = evaluate_rules(topic, spark.createDataFrame(rules, RULES)).collect()
    assert len(got) == len(want) and {(r.rule_id, r.kafka_offset, r.match_count) for r in got} == want
