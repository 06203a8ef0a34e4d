"""Hard negatives against a full scan."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlog.llm.hard_negatives import SharedList, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id int, shard string, block string"


def _scan(rows, asks):
    whole = {}
    for i, v, label in rows:
        if i is None or label is None or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        found = [math.floor(256 * x) for x in v], label
        whole[i] = min(found, whole.get(i, found))
    out = set()
    for a, (v, label) in whole.items():
        if not asks(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in whole.items() if i != a)
        for p, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p]
            out |= {(a, positive, r, i, p, s) for r, (i, s) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("spread, labels", [(1.0, 4), (0.01, 3), (1.0, 1)])
def test_equals_a_full_scan(spark, spread, labels):
    """The narrow spread makes most scores tie; with one label there are no negatives."""
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 3 * spread, (6, 10))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(0, spread, 10)], i % labels) for i in range(700)]
    rows += [(i + 700, rows[3][1], i % 2) for i in range(60)]
    rows += [(900, None, 1), (910, [], 1), (920, [1.0, None], 1), (930, [math.nan] * 10, 1), (940, [math.inf] * 10, 1)]
    rows += [(None, rows[0][1], 1), (950, rows[0][1], None), (960, [0.0] * 10, 0), rows[20], (30, [0.5] * 10, 1)]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, shard_rows=200, block_rows=20, clusters=5)
    assert {tuple(r) for r in got.collect()} == _scan(rows, lambda i: i % 10 == 0)


def test_walks_end_early():
    """On clustered vectors most of the list is never scored."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 300, (20, 16))
    vectors = np.rint(np.repeat(centres, 500, axis=0) + rng.normal(0, 10, (10_000, 16))).astype(np.int64)
    labels, ids = np.repeat(np.arange(20), 500), np.arange(10_000)
    members = vectors[:50]
    shared = SharedList(ids, labels, vectors, members)
    for i, query in enumerate(members):
        scores = vectors @ query
        mine = [j for j in np.lexsort((ids, -scores)) if labels[j] == 0 and j != i][:5]
        assert shared.positives(i, 0, query, 5) == [(scores[j], j) for j in mine]
    assert shared.met < 50 * len(ids) / 4


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
