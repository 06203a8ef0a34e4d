"""Jobs over the log store: retention selection, duplicates, publishing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions.payloads import encode_logs
from emberlog.session import run_dir, use_utc
from emberlog.sources.tables import read_stored_logs

RETENTION_AS_OF = datetime(2026, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
RETENTION_DAYS = 1
LOG_COLUMNS = ("log_level", "log_type", "message", "timestamp")


def retention_cutoff(as_of: datetime, days: int = RETENTION_DAYS) -> Column:
    """``as_of - days``: rows stamped before it are expired."""
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))


def kept_condition(as_of: datetime, days: int = RETENTION_DAYS) -> Column:
    """Rows that survive retention: no timestamp, or stamped at or after the cutoff."""
    ts = F.col("timestamp")
    return ts.isNull() | (ts >= retention_cutoff(as_of, days))


def retained(stored: DataFrame, as_of: datetime, days: int = RETENTION_DAYS) -> DataFrame:
    return stored.where(kept_condition(as_of, days))


def expired(stored: DataFrame, as_of: datetime, days: int = RETENTION_DAYS) -> DataFrame:
    return stored.where(~kept_condition(as_of, days))


def retention_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that survive a one-day retention at a given time."""
    use_utc(spark)
    return retained(read_stored_logs(spark, data_dir), RETENTION_AS_OF)


def retention_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that a one-day retention at a given time removes."""
    use_utc(spark)
    return expired(read_stored_logs(spark, data_dir), RETENTION_AS_OF)


def store_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log store with exact repeated rows collapsed to one copy (NULL equals NULL)."""
    use_utc(spark)
    return read_stored_logs(spark, data_dir).distinct()


def store_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    use_utc(spark)
    g = read_stored_logs(spark, data_dir).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def publish_logs_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows published as one JSON message each, as lines of a new text folder.

    Returns the published messages.  For a broker, pass the encoded rows to
    :func:`emberlog.sources.streams.publish_to_kafka` instead.
    """
    use_utc(spark)
    folder = run_dir(spark, "published")
    encode_logs(read_stored_logs(spark, data_dir)).write.text(folder)
    return spark.read.text(folder)


# Expected-result SQL (DuckDB dialect) stating what the store jobs return, over views
# named after the tables.  Tests compare each job with its statement.
RETENTION_KEPT_SQL = """
SELECT log_level, log_type, message, "timestamp" FROM stored_logs
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 1 DAY
"""

RETENTION_EXPIRED_SQL = """
SELECT log_level, log_type, message, "timestamp" FROM stored_logs
WHERE "timestamp" < TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 1 DAY
"""

STORE_DEDUPE_SQL = """
SELECT DISTINCT log_level, log_type, message, "timestamp" FROM stored_logs
"""

STORE_DUPLICATE_ROWS_SQL = """
SELECT log_level, log_type, message, "timestamp", count(*) AS copies
FROM stored_logs GROUP BY ALL HAVING count(*) > 1
"""
