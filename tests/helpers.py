"""Small helpers shared by the tests."""

from __future__ import annotations

import collections
import math
from datetime import date, datetime, timezone

import pandas as pd


def norm(x):
    """Comparable form of one value: UTC-naive timestamps, NaN and NaT as None."""
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT:
        return None
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, datetime):
        if x.tzinfo is not None:
            x = x.astimezone(timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, date):
        return datetime(x.year, x.month, x.day)
    if hasattr(x, "item"):
        return x.item()
    return x


def bag(rows, columns):
    """Multiset of tuples from a pandas DataFrame or a list of Rows."""
    if isinstance(rows, pd.DataFrame):
        it = rows[list(columns)].itertuples(index=False, name=None)
    else:
        it = (tuple(r[c] for c in columns) for r in rows)
    return collections.Counter(tuple(norm(v) for v in t) for t in it)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)
