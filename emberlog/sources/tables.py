"""Readers for the log tables a deployment keeps as Parquet.

A data folder holds one Parquet dataset per table:

* ``log_topic``    - the log topic as read from the broker (Kafka's columns:
  topic, kafka_partition, kafka_offset, kafka_time, key, value);
* ``batch_offsets`` - the micro-batch offset log of the ingest stream;
* ``log_lines``    - JSON-lines files dropped by hosts into a landing folder,
  one row per line;
* ``stored_logs``  - the log store (log_level, log_type, message, timestamp);
* ``alert_rules``  - alert rule settings.

Readers only select and rename; filters and projections written after them
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread a scan that arrives in fewer partitions than the cluster has cores.

    A table stored as one large row group is read by a single task, which
    would then parse every payload alone.  Large tables split into many scan
    partitions and are left as they are; only small, unsplittable inputs pay
    for this shuffle.  Hashing the record key keeps the split deterministic
    when a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *[F.col(k) for k in keys])


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic with its broker time as a session timestamp."""
    df = spread(read_table(spark, data_dir, "log_topic"), "kafka_partition", "kafka_offset")
    return df.withColumn("kafka_time", F.col("kafka_time").cast("timestamp"))


def read_batch_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "batch_offsets")
    return df.withColumn("committed_at", F.col("committed_at").cast("timestamp"))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spread(read_table(spark, data_dir, "log_lines"), "file_name", "line_no")
    return df.withColumn("modified_at", F.col("modified_at").cast("timestamp"))


def read_stored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "stored_logs")
    return df.select(
        "log_level", "log_type", "message", F.col("timestamp").cast("timestamp").alias("timestamp")
    )


def read_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_rules")
