"""Plain-Python models of the rules, used by the tests.

They process records one at a time, exactly as the rules are worded, so the
distributed Spark jobs can be checked against them on small inputs.
"""

from __future__ import annotations

import json
import re
from bisect import insort
from datetime import datetime, timedelta, timezone

EXACT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
LENIENT = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})")


def _no_constants(name):
    raise ValueError(name)


def strict_object(text):
    """The JSON object in ``text`` under strict JSON rules, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def lenient_time(value):
    if not isinstance(value, str):
        return None
    m = LENIENT.fullmatch(value)
    if not m:
        return None
    try:
        return datetime(*map(int, m.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def exact_time(value):
    if not isinstance(value, str) or not EXACT.fullmatch(value):
        return None
    try:
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def field_text(obj, key):
    v = obj.get(key)
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def validate(value: bytes | None):
    """(valid, fields) for one raw payload, as the strict validation defines it."""
    if value is None:
        return False, None
    obj = strict_object(value.decode("utf-8", "replace"))
    if obj is None:
        return False, None
    ts = lenient_time(obj.get("timestamp"))
    if ts is None:
        return False, None
    return True, {
        "log_level": field_text(obj, "log_level"),
        "log_type": field_text(obj, "log_type"),
        "message": field_text(obj, "message"),
        "timestamp": ts,
    }


def is_error(level):
    return isinstance(level, str) and level.upper() == "ERROR"


def trailing(records, window=300, hit=lambda r: is_error(r["log_level"]), clock="kafka_time"):
    """Sequential trailing count: records must be in arrival order.

    Each record is a dict with ``clock`` and ``timestamp``; returns the counts.
    """
    live: list[datetime] = []
    out = []
    w = timedelta(seconds=window)
    for r in records:
        now = r[clock]
        if hit(r) and r["timestamp"] + w >= now:
            insort(live, r["timestamp"])
        while live and live[0] + w < now:
            live.pop(0)
        out.append(len(live))
    return out
