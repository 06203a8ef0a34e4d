"""Jobs over JSON-lines files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error
from emberlog.operators.landing import parse_landing, validate_landing
from emberlog.operators.trailing import trailing_counts
from emberlog.plans.trailing import THRESHOLD, WINDOW_SECONDS
from emberlog.session import use_utc
from emberlog.sources.tables import read_log_lines


def parse_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-folder lines parsed into log fields, skipping blank lines and repeated deliveries."""
    use_utc(spark)
    parsed = parse_landing(read_log_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", "log_level", "log_type", "message", "timestamp")


def landing_error_counts(lines: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Trailing error counts over landing lines, each file's first modification time as its clock.

    Arrival order is (arrived_at, file_name, line_no); invalid lines give no
    row and count nothing.
    """
    valid = validate_landing(lines).where("valid").select(
        "file_name", "line_no", "arrived_at", "timestamp", "log_level"
    )
    return trailing_counts(
        valid,
        clock="arrived_at",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), window_seconds)},
        order=(F.col("file_name"), F.col("line_no")),
        keep=("file_name", "line_no", "arrived_at"),
    )


def file_trailing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-minute error alerts over landing files, file modification time as arrival clock."""
    use_utc(spark)
    counts = landing_error_counts(read_log_lines(spark, data_dir))
    return counts.where(F.col("error_count") >= THRESHOLD).select("file_name", "line_no", "arrived_at", "error_count")
