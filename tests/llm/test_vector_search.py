"""Top-k search against a full scan."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlog.llm.vector_search import top_by_inner_product


def _scan(rows, asks, k):
    whole = {}
    for i, v in rows:
        if i is None or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        v = [math.floor(1024 * x) for x in v]
        whole[i] = min(v, whole.get(i, v))
    out = set()
    for q, a in whole.items():
        if asks(q):
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(found[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [1.0, 0.002])
def test_equals_a_full_scan(spark, spread):
    """The narrow spread makes most scores tie."""
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, spread, (700, 12)))]
    rows += [(i + 700, rows[3][1]) for i in range(40)]
    rows += [(900, None), (910, []), (920, [1.0, None]), (930, [math.nan] * 12), (940, [math.inf] * 12), (None, rows[0][1])]
    rows += [rows[20], (30, [0.5] * 12)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, id int")
    got = top_by_inner_product(table, F.col("vec_id") % 10 == 0, shard_rows=200, block_rows=30)
    assert {tuple(r) for r in got.collect()} == _scan(rows, lambda i: i % 10 == 0, 10)


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    none = spark.createDataFrame([], schema)
    assert top_by_inner_product(none, F.col("vec_id") % 10 == 0).count() == 0
    three = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], schema)
    got = top_by_inner_product(three, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2 * 1024**2), (0, 2, 2, -(1024**2))]
