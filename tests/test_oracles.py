"""Jobs with an expected-result SQL statement equal that statement run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from emberlog.plans import batches, retention, store, trailing

from helpers import bag

CASES = [
    (store.retention_kept, store.RETENTION_KEPT_SQL),
    (store.retention_expired, store.RETENTION_EXPIRED_SQL),
    (store.store_dedupe, store.STORE_DEDUPE_SQL),
    (store.store_duplicate_rows, store.STORE_DUPLICATE_ROWS_SQL),
    (trailing.stored_table_trailing_alerts, trailing.STORED_TABLE_TRAILING_ALERTS_SQL),
    (batches.batch_offsets_check, batches.BATCH_OFFSETS_CHECK_SQL),
    (retention.retention_purge, retention.RETENTION_PURGE_SQL),
    (retention.retention_purge_day_partitions, retention.RETENTION_PURGE_DAY_PARTITIONS_SQL),
]


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("stored_logs", "batch_offsets"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_equals_expected_sql(spark, data_root, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    got = job(spark, data_dir).toPandas()
    want = _duck(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert bag(got, got.columns) == bag(want, want.columns)
