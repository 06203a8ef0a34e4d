"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage: when an executor is lost, later stages read the
files again instead of repeating everything before them.  Parquet keeps such
tables several times smaller than an RDD checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emberlog.session import shared_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing uses yet."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, and read back."""
    return stored_at(df, new_path(df.sparkSession, name), **options)


def stored_at(df: DataFrame, path: str, **options: str) -> DataFrame:
    """The same at a path from :func:`new_path`, for tables that are deleted once they have served."""
    df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
