"""Jobs built on the trailing error count: snapshots, series, episodes, incidents.

These answer the questions an on-call engineer asks after an alert: how many
errors were live at a given instant, how the live count moved minute by
minute, when alert episodes started and ended, which errors form one
incident, and which records arrived too late or too early to count.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error, type_key
from emberlog.operators import records as rec
from emberlog.operators.prefix import ordered_totals
from emberlog.operators.spacing import greedy_spaced
from emberlog.operators.trailing import trailing_counts
from emberlog.plans.trailing import THRESHOLD, WINDOW_SECONDS, topic_error_counts
from emberlog.session import shared_dir, use_utc
from emberlog.sources.tables import read_topic

SNAPSHOT_AS_OF = datetime(2026, 3, 9, 12, 0, 0, tzinfo=timezone.utc)


def error_count_at(valid: DataFrame, as_of: datetime, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Errors live at ``as_of``: arrived by then and stamped no earlier than ``as_of - window``.

    There is no upper bound, so future-dated errors count.  Always one row.
    """
    at = F.lit(as_of).cast("timestamp")
    live = (
        (F.col("kafka_time") <= at)
        & is_error(F.col("log_level"))
        & (F.col("timestamp") >= at - F.make_dt_interval(secs=F.lit(window_seconds)))
    )
    return valid.agg(F.count_if(live).alias("error_count")).select(at.alias("as_of"), "error_count")


def error_count_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live five-minute error count at one instant, over the records arrived by then."""
    use_utc(spark)
    return error_count_at(rec.valid_records(read_topic(spark, data_dir)), SNAPSHOT_AS_OF)


def minute_instants(topic: DataFrame) -> DataFrame:
    """Every whole UTC minute from the topic's first to its last broker minute.

    The span's two ends are one aggregate row; the minutes themselves are
    generated in parallel with ``spark.range``, one row per minute.
    """
    spark = topic.sparkSession
    span = topic.agg(
        F.unix_seconds(F.date_trunc("minute", F.min("kafka_time"))).alias("lo"),
        F.unix_seconds(F.date_trunc("minute", F.max("kafka_time"))).alias("hi"),
    ).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "kafka_time timestamp")
    minutes = (span["hi"] - span["lo"]) // 60 + 1
    return spark.range(minutes).select(F.timestamp_seconds(F.lit(span["lo"]) + F.col("id") * 60).alias("kafka_time"))


def error_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live five-minute error count sampled at every minute of the topic's span."""
    use_utc(spark)
    topic = read_topic(spark, data_dir)
    valid = rec.valid_records(topic).select("kafka_partition", "kafka_offset", "kafka_time", "timestamp", "log_level")
    series = trailing_counts(
        valid,
        clock="kafka_time",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), WINDOW_SECONDS)},
        order=(F.col("kafka_partition"), F.col("kafka_offset")),
        probes=minute_instants(topic),
        emit_arrivals=False,
        keep=("kafka_partition", "kafka_offset", "kafka_time"),
    )
    return series.select(
        F.col("kafka_time").alias("at"), "error_count", (F.col("error_count") >= THRESHOLD).alias("alert")
    )


def _ordered(counts: DataFrame, sums: dict) -> DataFrame:
    """Running totals of ``sums`` over arrival order (evaluated_at, partition, offset)."""
    return ordered_totals(counts, time_col="evaluated_at", ties=("kafka_partition", "kafka_offset"), sums=sums)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting records, from the first alert to the last before the count drops."""
    use_utc(spark)
    counts = topic_error_counts(read_topic(spark, data_dir))
    flag = F.col("error_count") >= THRESHOLD
    # Row number minus the running count of alerting rows is constant along a
    # run of consecutive alerting rows and differs between runs.
    ranked = _ordered(counts.withColumn("__alert", flag), {"__pos": F.lit(1), "__alerts": F.col("__alert").cast("long")})
    runs = ranked.where("__alert").withColumn("__run", F.col("__pos") - F.col("__alerts"))
    first = F.min_by(F.struct("kafka_partition", "kafka_offset"),
                     F.struct("evaluated_at", "kafka_partition", "kafka_offset"))
    ep = runs.groupBy("__run").agg(
        first.alias("f"),
        F.min("evaluated_at").alias("started_at"),
        F.max("evaluated_at").alias("ended_at"),
        F.count(F.lit(1)).alias("records"),
        F.max("error_count").alias("peak_count"),
    )
    return ep.select(
        F.col("f.kafka_partition").alias("first_partition"), F.col("f.kafka_offset").alias("first_offset"),
        "started_at", "ended_at", "records", "peak_count",
    )


COOLDOWN_SECONDS = 300


def alert_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing alerts with a five-minute quiet period after each alert that fires.

    An alert candidate fires when no earlier fired alert lies less than five
    minutes before it; suppressed candidates start no cooldown.  The chain of
    fired alerts is computed by :func:`emberlog.operators.spacing.greedy_spaced`
    (ranks, then steps through ever longer blocks of time), not walked in one task.
    """
    use_utc(spark)
    counts = topic_error_counts(read_topic(spark, data_dir))
    cands = counts.where(F.col("error_count") >= THRESHOLD)
    fired = greedy_spaced(
        cands, time_col="evaluated_at", ties=("kafka_partition", "kafka_offset"), quiet_seconds=COOLDOWN_SECONDS
    )
    return fired.select("kafka_partition", "kafka_offset", "evaluated_at", "error_count")


INCIDENT_GAP_SECONDS = 300


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records grouped into incidents separated by at least five quiet minutes (own timestamps).

    Errors are first reduced to one row per (second, type); a second starts an
    incident when no error second lies in the gap before it, and the incident
    number is the running count of starts.
    """
    use_utc(spark)
    errors = rec.valid_records(read_topic(spark, data_dir)).where(is_error(F.col("log_level")))
    shared_dir(spark)
    per_type = errors.groupBy("timestamp", type_key(F.col("log_type")).alias("type_key")).agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint(eager=True)
    seconds = per_type.groupBy("timestamp").agg(F.sum("n").alias("n"))
    near = trailing_counts(
        seconds,
        clock="timestamp",
        event_time="timestamp",
        hits={"__near": (F.lit(True), INCIDENT_GAP_SECONDS)},
    )
    starts = near.withColumn("__start", (F.col("__near") == 1).cast("long"))
    numbered = ordered_totals(starts, time_col="timestamp", sums={"incident": F.col("__start")})
    ids = numbered.select("timestamp", "incident")
    tagged = per_type.join(ids, "timestamp")
    return tagged.groupBy("incident").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.sum("n").cast("bigint").alias("error_count"),
        F.count_distinct("type_key").alias("log_types"),
    ).drop("incident")


def trailing_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of the trailing error count, to choose a threshold."""
    use_utc(spark)
    counts = topic_error_counts(read_topic(spark, data_dir))
    q = F.percentile_approx("error_count", [0.5, 0.9, 0.99], 10_000)
    g = counts.agg(F.count(F.lit(1)).alias("evaluated"), q.alias("q"), F.max("error_count").alias("max_count"))
    return g.select(
        "evaluated",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_count").cast("bigint").alias("max_count"),
    )


def late_and_future_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records already outside the alert window on arrival, or stamped ahead of the broker clock."""
    use_utc(spark)
    v = rec.valid_records(read_topic(spark, data_dir))
    lag = (F.unix_micros("kafka_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    kinds = v.select(
        "kafka_partition", "kafka_offset", lag.alias("lag_seconds")
    ).withColumn(
        "kind",
        F.when(F.col("lag_seconds") > WINDOW_SECONDS, F.lit("late")).when(F.col("lag_seconds") < 0, F.lit("future")),
    )
    return kinds.where(F.col("kind").isNotNull()).select("kafka_partition", "kafka_offset", "kind", "lag_seconds")
