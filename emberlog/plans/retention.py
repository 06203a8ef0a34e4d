"""Retention of the log store: purge rows older than the retention period.

The store is a day-partitioned catalog table in a database under the shared
work folder.  The purge drops wholly expired days as partitions, rewrites
only the boundary day, keeps the no-timestamp partition, and is idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emberlog.plans.store import RETENTION_AS_OF, RETENTION_DAYS
from emberlog.session import run_dir, use_utc
from emberlog.sources.store import create_database, day_row_counts, purge_day_store, read_day_store
from emberlog.sources.tables import read_stored_logs
from emberlog.streaming.pipeline import load_day_store


def fresh_store(spark: SparkSession, data_dir: str, job: str) -> str:
    """Load the given log store into a new day-partitioned table; returns its name."""
    database = f"emberlog_{job}_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, run_dir(spark, job))
    table = f"{database}.logs"
    load_day_store(spark, read_stored_logs(spark, data_dir), table)
    return table


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log table after deleting rows older than one day before a given time (NULL timestamps kept)."""
    use_utc(spark)
    table = fresh_store(spark, data_dir, "retention")
    purge_day_store(spark, table, RETENTION_AS_OF, RETENTION_DAYS)
    return read_day_store(spark, table)


def retention_purge_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day partition left after purging the day-partitioned store."""
    use_utc(spark)
    table = fresh_store(spark, data_dir, "retention_days")
    purge_day_store(spark, table, RETENTION_AS_OF, RETENTION_DAYS)
    return day_row_counts(spark, table)


# Expected-result SQL (DuckDB dialect) for the purge jobs, over a view named
# stored_logs.  Tests compare each job with its statement.
RETENTION_PURGE_SQL = """
SELECT log_level, log_type, message, "timestamp" FROM stored_logs
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 1 DAY
"""

RETENTION_PURGE_DAY_PARTITIONS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS row_count FROM stored_logs
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 1 DAY
GROUP BY 1
"""
