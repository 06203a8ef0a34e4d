"""Dashboard reports over the valid topic records.

All reports aggregate with Spark's partial (map-side) aggregation, so a hot
group such as one busy log type is combined before the shuffle.  Top-k
reports sort only the aggregated rows, and the approximate ones use
HyperLogLog++, quantile sketches and a frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error, level_key, type_key
from emberlog.functions.text import customer_id, failure_reason, message_shape
from emberlog.operators import records as rec
from emberlog.session import use_utc
from emberlog.sources.tables import read_topic


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rec.valid_records(read_topic(spark, data_dir))


def error_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and errors per minute of log time."""
    v = _valid(spark, data_dir)
    return v.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("log_level"))).alias("errors")
    )


def level_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per hour and normalised level."""
    v = _valid(spark, data_dir)
    return v.groupBy(
        F.date_trunc("hour", "timestamp").alias("hour"), level_key(F.col("log_level")).alias("level_key")
    ).agg(F.count(F.lit(1)).alias("records"))


def error_rate_by_log_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records, errors and error rate per normalised log type."""
    v = _valid(spark, data_dir)
    g = v.groupBy(
        F.to_date("timestamp").alias("day"), type_key(F.col("log_type")).alias("type_key")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("log_level"))).alias("errors"))
    return g.withColumn("error_rate", F.col("errors").cast("double") / F.col("records"))


def _ranked(counts: DataFrame, n: int, by: list) -> DataFrame:
    """The first ``n`` rows in ``by`` order, numbered from 1 (top-k, then a tiny window)."""
    top = counts.orderBy(*by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*by)).cast("int").alias("rank"), *counts.columns)


def error_shapes(v: DataFrame) -> DataFrame:
    """Error records with a message, reduced to the message shape (digits masked)."""
    errors = v.where(is_error(F.col("log_level")) & F.col("message").isNotNull())
    return errors.select(message_shape(F.col("message")).alias("shape"))


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent error message shapes, numbers masked."""
    counts = error_shapes(_valid(spark, data_dir)).groupBy("shape").agg(F.count(F.lit(1)).alias("records"))
    return _ranked(counts, 20, [F.col("records").desc(), F.col("shape").asc()]).select("rank", "shape", "records")


def user_activity(v: DataFrame) -> DataFrame:
    """User-activity records with the customer number that starts their message."""
    acts = v.where(type_key(F.col("log_type")) == F.lit("user_activity"))
    return acts.select("timestamp", customer_id(F.col("message")).alias("user_id")).where(
        F.col("user_id").isNotNull()
    )


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with most activity records."""
    counts = user_activity(_valid(spark, data_dir)).groupBy("user_id").agg(F.count(F.lit(1)).alias("records"))
    return _ranked(counts, 10, [F.col("records").desc(), F.col("user_id").asc()]).select("rank", "user_id", "records")


def payment_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failed payments per stated failure reason."""
    v = _valid(spark, data_dir)
    fails = v.where(
        is_error(F.col("log_level"))
        & (type_key(F.col("log_type")) == F.lit("payment"))
        & F.col("message").contains("reason: ")
    )
    return fails.groupBy(
        F.to_date("timestamp").alias("day"), failure_reason(F.col("message")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("failures"))


# Quantile sketch accuracy: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of delivery lag (broker time minus log time) per hour."""
    v = _valid(spark, data_dir)
    lag = (F.unix_micros("kafka_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY)
    g = v.groupBy(F.date_trunc("hour", "kafka_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    )
    return g.select("hour", "records", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"))


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per hour (HyperLogLog++, 1% relative error)."""
    acts = user_activity(_valid(spark, data_dir))
    return acts.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("user_id", rsd=0.01).alias("users"),
    )


# Shapes that the frequent-items sketch keeps track of at once; its memory does not grow beyond that.
TRACKED_SHAPES = 10_000


def heavy_hitters(shapes: DataFrame, k: int = 50) -> DataFrame:
    """Approximate ``k`` most frequent shapes in bounded memory."""
    top = shapes.agg(F.expr(f"approx_top_k(shape, {int(k)}, {TRACKED_SHAPES})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("shape"), F.col("count").alias("estimate"))


def approx_top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate heavy hitters among error message shapes over the whole topic."""
    return heavy_hitters(error_shapes(_valid(spark, data_dir)))
