"""Every topic job against plain Python on a small made-up topic."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from emberlog.plans import records, store, trailing
from emberlog.session import run_dir

from helpers import bag, norm
from model import is_error, trailing as model_counts, validate

AS_OF = datetime(2026, 3, 9, 12, tzinfo=timezone.utc)
MESSAGES = [
    "Card declined\nreason: no funds ", "Payment failed, reason: Card expired", "request timed out", "fine", None,
    "Customer 7 logged in", "Customer 12 logged in", "Customer 012 left", "customer 7 left",
]


def _topic():
    """Made-up records around one instant: storms, quiet times, late and future stamps, bad payloads."""
    rng, at, offsets = random.Random(5), AS_OF - timedelta(minutes=20), [0, 0]
    for i in range(500):
        at += timedelta(seconds=rng.choice([0, 0, 1, 2, 9]) if i % 125 else 700)
        stamp = at - timedelta(seconds=rng.choice([0, 1, 2, 250, 400, -90]))
        body = {
            "timestamp": stamp.strftime("%Y-%m-%d %H:%M:%S"),
            "log_level": rng.choice(["ERROR", "ERROR", "error", " Error", "INFO", 3, None]),
            "log_type": rng.choice(["payment", " Payment", "user_activity", "db", None]), "message": rng.choice(MESSAGES),
        }
        value = rng.choice([None, b"", b"not json", b"[1]"]) if i % 23 == 0 else json.dumps(body).encode()
        part = rng.randrange(2)
        yield "t", part, offsets[part], at + timedelta(milliseconds=i % 3), None, value
        offsets[part] += 1


@pytest.fixture(scope="module")
def topic():
    return sorted(_topic(), key=lambda r: (r[3], r[1], r[2]))


@pytest.fixture(scope="module")
def valid(topic):
    """Valid records in arrival order, with their trailing count."""
    found = []
    for _, part, offset, at, _, value in topic:
        ok, fields = validate(value)
        if ok:
            found.append({"part": part, "offset": offset, "kafka_time": at, **fields})
    for r, n in zip(found, model_counts(found)):
        r["n"] = n
    return found


def _key(text):
    return None if text is None else text.strip().lower()


def _same(df, want):
    """``df`` has exactly the rows of ``want``, by position."""
    assert want, "the made-up topic must give this job something to find"
    assert bag(df.collect(), df.columns) == Counter(tuple(norm(v) for v in w) for w in want)


def _alert(n, at):
    return f"ALERT! {n} ERROR logs detected in the last 5 minutes. Timestamp: {at:%Y-%m-%d %H:%M:%S}"


def _errors_at(valid, at):
    return sum(
        is_error(r["log_level"]) and r["kafka_time"] <= at and r["timestamp"] >= at - timedelta(seconds=300) for r in valid
    )


def test_published_messages_are_lines_of_a_text_folder(spark):
    path = run_dir(spark, "test-publish")
    rows = [("ERROR", "t", 'two\nlines, "quotes"\r ', datetime(2026, 3, 1, 5)), (None, None, None, None)]
    spark.createDataFrame(rows, "log_level string, log_type string, message string, timestamp timestamp").write.parquet(f"{path}/stored_logs.parquet")
    sent = store.publish_logs_to_topic(spark, path)
    assert len(sent.inputFiles()) > 0
    got = sorted((json.loads(r.value) for r in sent.collect()), key=lambda m: m["message"] is None)
    assert got[0] == {"log_level": "ERROR", "log_type": "t", "message": rows[0][2], "timestamp": "2026-03-01 05:00:00"}
    assert got[1] == dict.fromkeys(["log_level", "log_type", "message", "timestamp"])
