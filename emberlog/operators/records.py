"""Record-level operators over a log topic: decode, parse, validate, filter.

Inputs are topic DataFrames with Kafka's columns (``kafka_partition``,
``kafka_offset``, ``kafka_time``, ``value``); outputs keep the record's
coordinates so every row can be traced back to the broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error, is_level_exact, is_level_ignore_case
from emberlog.functions.payloads import decode_payload, parse_logs, validate_logs

COORDS = ("kafka_partition", "kafka_offset")


def decode_payloads(topic: DataFrame, keep: tuple[str, ...] = COORDS) -> DataFrame:
    """One row per topic record with ``payload``: the value as UTF-8 text."""
    return topic.select(*keep, decode_payload(F.col("value")).alias("payload"))


def parse_records(topic: DataFrame, keep: tuple[str, ...] = COORDS) -> DataFrame:
    """Permissive parse: one row per record, malformed payloads as all-NULL rows."""
    return parse_logs(decode_payloads(topic, keep), "payload", keep)


def validate_records(topic: DataFrame, keep: tuple[str, ...] = COORDS + ("kafka_time",)) -> DataFrame:
    """Strict validation of every record; see :func:`emberlog.functions.payloads.validate_logs`."""
    return validate_logs(decode_payloads(topic, keep), "payload", keep)


def valid_records(topic: DataFrame, keep: tuple[str, ...] = COORDS + ("kafka_time",)) -> DataFrame:
    """Records the trailing alerter can evaluate, with the lenient timestamp."""
    v = validate_records(topic, keep)
    return v.where("valid").select(*keep, "log_level", "log_type", "message", "timestamp")


def rejected_records(topic: DataFrame, keep: tuple[str, ...] = COORDS) -> DataFrame:
    """Records strict validation sets aside, with payload and reason."""
    v = validate_records(topic, keep)
    return v.where(~F.col("valid")).select(*keep, "payload", F.col("reject_reason").alias("reason"))


def with_error_flag(records: DataFrame, level_col: str = "log_level") -> DataFrame:
    """Add ``is_error``: the upper-cased level equals ERROR (no trimming)."""
    return records.withColumn("is_error", is_error(F.col(level_col)))


def filter_level_exact(records: DataFrame, level: str = "ERROR") -> DataFrame:
    """Rows whose level equals ``level`` exactly (case-sensitive, untrimmed)."""
    return records.where(is_level_exact(F.col("log_level"), level))


def filter_level_ignore_case(records: DataFrame, level: str = "ERROR") -> DataFrame:
    """Rows whose upper-cased level equals ``level`` (untrimmed)."""
    return records.where(is_level_ignore_case(F.col("log_level"), level))
