"""Where parsed logs, alerts and quarantined records are written.

Two layouts of the log table are provided.

**Batch folders** (``<path>/batch_id=<n>/``): each micro-batch writes its own
folder with overwrite, so a batch that is re-run after a failure replaces its
earlier rows instead of adding to them.  The folder reads back as one table.

**Day-partitioned table**: a managed catalog table partitioned by the UTC day
of ``timestamp`` (NULL timestamps in their own partition) and, within a day, by
the micro-batch that wrote the rows, so a re-run batch replaces its own rows.  Retention is a
metadata operation: whole expired days are dropped with
``ALTER TABLE ... DROP PARTITION`` and only the boundary day is rewritten,
through a staging table, so a purge touches one day of data however large the
store is.

A JDBC sink is offered for databases; it appends each micro-batch.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.functions.payloads import LOG_SCHEMA

# ---------------------------------------------------------------- batch folders


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every batch folder of ``path`` with ``schema`` plus ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written, in whatever file system it lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


# ------------------------------------------------------- day-partitioned table

DAY = "day"
BATCH = "batch_id"
# Batch number of rows that no stream wrote.
LOADED = -1


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database whose managed tables live under ``location`` (a shared folder)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_day_store(spark: SparkSession, table: str) -> None:
    """Create the log table partitioned by day, if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} "
        "(log_level STRING, log_type STRING, message STRING, timestamp TIMESTAMP, day DATE, batch_id BIGINT) "
        "USING parquet PARTITIONED BY (day, batch_id)"
    )


def write_to_day_store(logs: DataFrame, table: str, batch_id: int = LOADED) -> None:
    """Write parsed log rows as batch ``batch_id``, replacing what an earlier attempt of that batch wrote."""
    rows = logs.select(*LOG_SCHEMA.fieldNames(), F.to_date("timestamp").alias(DAY), F.lit(int(batch_id)).cast("long").alias(BATCH))
    conf, mode = logs.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)


def read_day_store(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*LOG_SCHEMA.fieldNames())


def _partitions(spark: SparkSession, table: str) -> list[tuple[date | None, int]]:
    """Day and batch of every partition of ``table`` (catalog metadata)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        day, batch = (part.split("=", 1)[1] for part in row[0].split("/"))
        out.append((None if day == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(day), int(batch)))
    return out


def next_backfill(spark: SparkSession, table: str) -> int:
    """A batch number that no rows of the table have, below those of streams and loads."""
    return min([LOADED, *[batch for _, batch in _partitions(spark, table)]]) - 1


def purge_day_store(spark: SparkSession, table: str, as_of: datetime, days: int = 1) -> None:
    """Delete rows stamped before ``as_of - days`` from the day-partitioned table.

    Days wholly before the cutoff are dropped; the cutoff's own day is
    rewritten with its rows at or after the cutoff; later days and the
    no-timestamp partition are untouched.  Running it again with the same
    ``as_of`` changes nothing.
    """
    cutoff_row = spark.range(1).select(
        (F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))).alias("c")
    ).select("c", F.to_date("c").alias("d")).first()
    cutoff, cutoff_day = cutoff_row["c"], cutoff_row["d"]
    present = _partitions(spark, table)
    expired = [(d, b) for d, b in present if d is not None and d < cutoff_day]
    if expired:
        specs = ", ".join(f"PARTITION ({DAY} = DATE'{d.isoformat()}', {BATCH} = {b})" for d, b in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    if cutoff_day in {d for d, _ in present}:
        boundary = f"{DAY} = DATE'{cutoff_day.isoformat()}'"
        stale = spark.table(table).where(boundary).where(F.col("timestamp") < F.lit(cutoff)).limit(1).count()
        if stale:
            staging = f"{table}_purge_{uuid.uuid4().hex[:8]}"
            keep = spark.table(table).where(boundary).where(F.col("timestamp") >= F.lit(cutoff))
            keep.select(*LOG_SCHEMA.fieldNames(), BATCH).write.saveAsTable(staging)
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({boundary}, {BATCH}) "
                f"SELECT log_level, log_type, message, timestamp, {BATCH} FROM {staging}"
            )
            spark.sql(f"DROP TABLE {staging}")


def day_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per day partition that still holds rows (NULL day for no timestamp)."""
    return spark.table(table).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"))


# ------------------------------------------------------------------------ JDBC


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table over JDBC (driver supplied by the caller)."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)
