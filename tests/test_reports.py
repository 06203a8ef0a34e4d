"""Reports against exact pandas answers computed from the same valid records."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from emberlog.operators import records as rec
from emberlog.plans import reports
from emberlog.sources.tables import read_topic


@pytest.fixture(scope="module")
def valid(spark, sf01):
    return rec.valid_records(read_topic(spark, sf01)).toPandas()


def _shapes(valid):
    err = valid[valid.log_level.fillna("").str.upper().eq("ERROR") & valid.message.notna()]
    return err.message.map(lambda m: re.sub("[0-9]+", "#", m.split("\n", 1)[0]))


def test_top_error_messages_exact(spark, sf01, valid):
    counts = _shapes(valid).value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = reports.top_error_messages(spark, sf01).orderBy("rank").collect()
    assert [(r["rank"], r["shape"], r["records"]) for r in got] == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]


def test_heavy_hitters_bounds(spark, sf01, valid):
    counts = _shapes(valid).value_counts()
    n = int(counts.sum())
    got = {r["shape"]: r["estimate"] for r in reports.approx_top_error_messages(spark, sf01).collect()}
    assert len(got) <= 50
    for shape, true in counts.items():
        if true > 0.02 * n:
            assert shape in got
        if shape in got:
            assert true - 0.005 * n <= got[shape] <= true + 0.005 * n
            if true <= 0.005 * n:
                assert got[shape] <= 0.015 * n


def test_distinct_users_within_tolerance(spark, sf01, valid):
    acts = valid[valid.log_type.fillna("").str.strip().str.lower().eq("user_activity")]
    ids = acts.message.str.extract(r"^Customer ([0-9]+)")[0]
    acts = acts.assign(user_id=pd.to_numeric(ids), hour=pd.to_datetime(acts.timestamp).dt.floor("h")).dropna(
        subset=["user_id"]
    )
    truth = acts.groupby("hour").user_id.nunique()
    got = {pd.Timestamp(r["hour"]): (r["records"], r["users"])
           for r in reports.approx_distinct_users_per_hour(spark, sf01).collect()}
    records = acts.groupby("hour").size()
    assert len(got) == len(truth)
    for hour, users in truth.items():
        rec_n, est = got[pd.Timestamp(hour)]
        assert rec_n == records[hour]
        assert abs(est - users) <= (1 if users < 20 else 0.05 * users)


def test_lag_percentiles_rank_tolerance(spark, sf01, valid):
    lag = (pd.to_datetime(valid.kafka_time) - pd.to_datetime(valid.timestamp)).dt.total_seconds()
    hours = pd.to_datetime(valid.kafka_time).dt.floor("h")
    frame = pd.DataFrame({"hour": hours, "lag": lag})
    got = {pd.Timestamp(r["hour"]): r for r in reports.ingest_lag_percentiles(spark, sf01).collect()}
    for hour, grp in frame.groupby("hour"):
        values = sorted(grp.lag)
        n = len(values)
        row = got[pd.Timestamp(hour)]
        assert row["records"] == n
        for q, v in ((0.5, row["p50_lag"]), (0.99, row["p99_lag"])):
            lo, hi = max(0, int(q * n - 0.01 * n) - 1), min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo] - 1e-6 <= v <= values[hi] + 1e-6
