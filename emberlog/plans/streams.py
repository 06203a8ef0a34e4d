"""Streaming jobs that read the given tables directly as stream sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emberlog.functions.payloads import LOG_SCHEMA
from emberlog.session import run_dir, use_utc
from emberlog.sources.store import read_batches
from emberlog.sources.tables import table_path
from emberlog.streaming.pipeline import publish_and_ingest


def publish_then_ingest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored rows as JSON messages through a folder stream and ingest them back."""
    use_utc(spark)
    work = run_dir(spark, "roundtrip")
    store = publish_and_ingest(spark, data_dir, os.path.basename(table_path(data_dir, "stored_logs")), work)
    return read_batches(spark, store, LOG_SCHEMA).select(*LOG_SCHEMA.fieldNames())
