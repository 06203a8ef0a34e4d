"""Compaction keeps every row, leaves few files and can be interrupted."""

from __future__ import annotations

import collections
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from emberlog.functions.payloads import LOG_SCHEMA
from emberlog.session import run_dir
from emberlog.sources import compaction
from emberlog.sources.compaction import compact_table, partitions
from emberlog.sources.store import create_database


@pytest.fixture
def store(spark):
    """A made-up log table filled by many small appends; returns (table, its folder, its rows)."""
    folder, database = run_dir(spark, "test-compact"), f"compact_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, folder)
    rows = [("ERROR", f"t{i % 3}", f"  Message {i // 2}\n", datetime(2026, 3, 1) + timedelta(hours=i % 60)) for i in range(200)]
    rows += [(None, None, None, None)] * 30 + [("info", "É", "", None)]
    for k in range(5):
        part = spark.createDataFrame(rows[k::5], LOG_SCHEMA).withColumn("day", F.to_date("timestamp"))
        part.repartition(3).write.partitionBy("day").mode("append").saveAsTable(f"{database}.logs")
    return f"{database}.logs", folder, collections.Counter(rows)


def _rows(spark, table):
    return collections.Counter(tuple(r) for r in spark.table(table).select(*LOG_SCHEMA.names).collect())


def test_few_files_and_the_same_rows(spark, store):
    table, folder, rows = store
    assert all(len(p.files) > 3 for p in partitions(spark, table)[1])
    assert compact_table(spark, table, folder) == 4
    assert {p.value: len(p.files) for p in partitions(spark, table)[1]} == {"2026-03-01": 1, "2026-03-02": 1, "2026-03-03": 1, None: 1}
    assert _rows(spark, table) == rows
    before = partitions(spark, table)
    assert compact_table(spark, table, folder) == 0
    assert partitions(spark, table) == before


def test_large_partitions_keep_several_files(spark, store):
    table, folder, rows = store
    while compact_table(spark, table, folder, file_bytes=600):
        pass
    found = partitions(spark, table)[1]
    assert all(len(p.files) <= p.allowed(600) for p in found) and max(len(p.files) for p in found) > 1
    assert _rows(spark, table) == rows


def test_interrupted_run_loses_and_doubles_nothing(spark, store, monkeypatch):
    table, folder, rows = store
    spec, switched = compaction._spec, []

    def stops_at_third_switch(column, value):
        """The first eight calls list the partitions twice; each later one switches a partition."""
        switched.append(value)
        if len(switched) == 11:
            raise KeyboardInterrupt
        return spec(column, value)

    monkeypatch.setattr(compaction, "_spec", stops_at_third_switch)
    with pytest.raises(KeyboardInterrupt):
        compact_table(spark, table, folder)
    monkeypatch.setattr(compaction, "_spec", spec)
    assert _rows(spark, table) == rows
    assert compact_table(spark, table, folder) == 2
    assert _rows(spark, table) == rows


def test_appends_during_compaction_are_kept(spark, store, monkeypatch):
    table, folder, rows = store
    listed, more = [], ("WARN", "late", "x", datetime(2026, 3, 2, 5))

    def list_and_append(*args):
        out = partitions(*args)
        if not listed:
            listed.append(out)
            late = spark.createDataFrame([more], LOG_SCHEMA).withColumn("day", F.to_date("timestamp"))
            late.write.partitionBy("day").mode("append").saveAsTable(table)
        return out

    monkeypatch.setattr(compaction, "partitions", list_and_append)
    assert compact_table(spark, table, folder) == 3
    assert _rows(spark, table) == rows + collections.Counter([more])
