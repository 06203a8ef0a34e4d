"""Manifest and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from emberlog.llm.merkle import build_manifest, leaf_digest, prove


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves):
    """(root, siblings of each leaf) of the tree over ``leaves``."""
    level, groups, met = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        for at, members in enumerate(groups):
            if at ^ 1 < len(level):
                for i in members:
                    met[i].append(level[at ^ 1])
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
        level = [_h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], met


def _expected(rows):
    """{(key, leaf): (subroot, root, siblings)} for rows of (key, group, text)."""
    trees = {}
    for group in sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode())):
        mine = sorted((i is not None, i or 0, _leaf(i, t), i) for i, g, t in rows if g == group)
        trees[group] = mine, *_tree([m[2] for m in mine])
    root, upper = _tree([t[1] for t in trees.values()])
    out = []
    for (mine, subroot, met), more in zip(trees.values(), upper):
        out += [(m[3], m[2], subroot, root, "".join(s + more), root) for m, s in zip(mine, met)]
    return sorted(out, key=str)


def _proved(spark, rows, now=None):
    docs = spark.createDataFrame([(i, g, t, 1, "x") for i, g, t in rows], "doc_id long, lang string, text string, pos int, node string")
    leaves = docs.select("*", leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    if now is not None:
        leaves = leaves.withColumn("now", now)
    return prove(build_manifest(leaves), now_col="leaf" if now is None else "now")


def _texts(df):
    hexed = [F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "proof", "folded")]
    return sorted((tuple(r) for r in df.select("doc_id", *hexed).collect()), key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 512, None: 513, "": 2}, {"é": 1030, "z": 4100, "=": 3}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i * 3 % 5003, g, f"text {i}") for g, n in sizes.items() for i in range(n)]
    assert _texts(_proved(spark, rows)) == _expected(rows)


def test_many_groups(spark):
    rows = [(i, f"g{i % 600}", "same") for i in range(1000)]
    assert _texts(_proved(spark, rows)) == _expected(rows)


def test_nulls_repeats_and_long_texts(spark):
    rows = [(None, None, None), (None, None, "a"), (4, "en", ""), (4, "en", ""), (4, "en", "b"), (2, "en", "ä" * 200_000)]
    assert _texts(_proved(spark, rows)) == _expected(rows)


def test_changed_rows_do_not_verify(spark):
    rows = [(i, "en" if i % 3 else "de", f"text {i}") for i in range(300)]
    now = F.when(F.col("doc_id") % 7 == 0, leaf_digest(F.col("doc_id"), F.lit("changed"))).otherwise(F.col("leaf"))
    got = _proved(spark, rows, now).select("doc_id", (F.col("folded") == F.col("root")).alias("same")).collect()
    assert {r.doc_id for r in got if not r.same} == {i for i in range(300) if i % 7 == 0}
    assert len(got) == 300


def test_empty_table(spark):
    assert _proved(spark, []).count() == 0
