"""Trailing-window alert jobs over the log topic, the log store and landing files.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  The common core is
:func:`emberlog.operators.trailing.trailing_counts`; these functions choose
the clock, the hit test and the output.

Defaults follow the alerter: window 300 seconds, threshold 10, inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error, type_key
from emberlog.functions.render import trailing_alert_line, trailing_status_line, typed_alert_line
from emberlog.operators.records import valid_records
from emberlog.operators.rules import THRESHOLD, rule_firings, rule_hits, threshold
from emberlog.operators.trailing import trailing_counts
from emberlog.session import use_utc
from emberlog.sources.tables import read_alert_rules, read_stored_logs, read_topic

WINDOW_SECONDS = 300


def arrival_ties():
    """Tie-breakers after the broker time: partition, then offset."""
    return (F.col("kafka_partition"), F.col("kafka_offset"))


def topic_error_counts(
    topic: DataFrame,
    *,
    window_seconds: int = WINDOW_SECONDS,
    bounds=None,
) -> DataFrame:
    """Trailing error count after every valid record, on the broker clock.

    Columns: kafka_partition, kafka_offset, evaluated_at, error_count.
    """
    valid = valid_records(topic)
    counted = trailing_counts(
        valid.select("kafka_partition", "kafka_offset", "kafka_time", "timestamp", "log_level"),
        clock="kafka_time",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), window_seconds)},
        order=arrival_ties(),
        bounds=bounds,
        keep=("kafka_partition", "kafka_offset", "kafka_time"),
    )
    return counted.select(
        "kafka_partition", "kafka_offset", F.col("kafka_time").alias("evaluated_at"), "error_count"
    )


def alerts_from_counts(
    counts: DataFrame,
    *,
    limit: int = THRESHOLD,
    inclusive: bool = True,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Every evaluated record whose count meets the threshold, with its alert line."""
    return counts.where(threshold("error_count", limit, inclusive)).withColumn(
        "alert_message", trailing_alert_line(F.col("error_count"), F.col("evaluated_at"), window_seconds)
    )


def trailing_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the trailing five minutes after every arriving record (broker clock)."""
    use_utc(spark)
    return topic_error_counts(read_topic(spark, data_dir))


def trailing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing alert at every record where the five-minute error count reaches ten."""
    use_utc(spark)
    return alerts_from_counts(topic_error_counts(read_topic(spark, data_dir)))


def trailing_alerts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented rule: more than ten errors in five minutes."""
    use_utc(spark)
    return alerts_from_counts(topic_error_counts(read_topic(spark, data_dir)), inclusive=False)


def trailing_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerter's status line after every valid record."""
    use_utc(spark)
    counts = topic_error_counts(read_topic(spark, data_dir))
    return counts.select(
        "kafka_partition", "kafka_offset",
        trailing_status_line(F.col("error_count"), WINDOW_SECONDS).alias("status_line"),
    )


def event_clock_counts(topic: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Trailing error counts on each record's own timestamp.

    Records are ordered by (timestamp, kafka_time, partition, offset): what the
    alerter would have said had every record arrived on time.
    """
    valid = valid_records(topic)
    counted = trailing_counts(
        valid.select("kafka_partition", "kafka_offset", "kafka_time", "timestamp", "log_level"),
        clock="timestamp",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), window_seconds)},
        order=(F.col("kafka_time"), *arrival_ties()),
        keep=("kafka_partition", "kafka_offset", "kafka_time", "timestamp"),
    )
    return counted.select(
        "kafka_partition", "kafka_offset", F.col("timestamp").alias("evaluated_at"), "error_count"
    )


def trailing_error_counts_event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-minute error counts on the records' own timestamps."""
    use_utc(spark)
    return event_clock_counts(read_topic(spark, data_dir))


def event_clock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that would have fired had every record arrived on time."""
    use_utc(spark)
    return alerts_from_counts(event_clock_counts(read_topic(spark, data_dir)))


def counts_by_log_type(topic: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Trailing error counts kept separately per normalised log type."""
    valid = valid_records(topic).withColumn("type_key", type_key(F.col("log_type")))
    counted = trailing_counts(
        valid.select("kafka_partition", "kafka_offset", "kafka_time", "timestamp", "log_level", "type_key"),
        clock="kafka_time",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), window_seconds)},
        order=arrival_ties(),
        group=("type_key",),
        keep=("kafka_partition", "kafka_offset", "kafka_time"),
    )
    return counted.select(
        "kafka_partition", "kafka_offset", "type_key", F.col("kafka_time").alias("evaluated_at"), "error_count"
    )


def trailing_counts_by_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-minute error counts per log type, after every record of that type."""
    use_utc(spark)
    return counts_by_log_type(read_topic(spark, data_dir))


def alerts_by_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing alerts per log type, so one service's storm is neither hidden nor blamed on others."""
    use_utc(spark)
    counts = counts_by_log_type(read_topic(spark, data_dir))
    line = trailing_alert_line(F.col("error_count"), F.col("evaluated_at"), WINDOW_SECONDS)
    return counts.where(threshold("error_count")).withColumn("alert_message", typed_alert_line(line, "type_key"))


PATTERN = "(?i)declined|timed out"


def pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when messages matching a pattern reach ten in five minutes, whatever their level."""
    use_utc(spark)
    topic = read_topic(spark, data_dir)
    valid = valid_records(topic)
    hit = F.col("message").isNotNull() & F.col("message").rlike(PATTERN)
    counted = trailing_counts(
        valid.select("kafka_partition", "kafka_offset", "kafka_time", "timestamp", "message"),
        clock="kafka_time",
        event_time="timestamp",
        hits={"match_count": (hit, WINDOW_SECONDS)},
        order=arrival_ties(),
        keep=("kafka_partition", "kafka_offset", "kafka_time"),
    )
    return counted.where(threshold("match_count")).select(
        "kafka_partition", "kafka_offset", F.col("kafka_time").alias("evaluated_at"), "match_count"
    )


# Rules counted in one pass over the records; more rules take more passes.
RULES_PER_PASS = 64


def evaluate_rules(topic: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Where each enabled trailing rule fires: one row per (rule, record).

    The rule table is configuration, so it is read on the driver.  Each rule
    becomes one running count; ``RULES_PER_PASS`` of them share a sorted pass
    over the records, and rows are emitted only where a rule fires.
    """
    rules = [r.asDict() for r in rules_df.where("enabled AND window_seconds > 0").orderBy("rule_id").collect()]
    schema = "rule_id BIGINT, kafka_partition INT, kafka_offset BIGINT, evaluated_at TIMESTAMP, match_count BIGINT"
    fired = topic.sparkSession.createDataFrame([], schema)
    for i in range(0, len(rules), RULES_PER_PASS):
        fired = fired.unionByName(_fired(topic, rules[i : i + RULES_PER_PASS]))
    return fired


def _fired(topic: DataFrame, rules: list[dict]) -> DataFrame:
    """Where each of ``rules`` fires, found in one pass."""
    valid = valid_records(topic)
    counted = trailing_counts(
        valid.select("kafka_partition", "kafka_offset", "kafka_time", "timestamp", "log_level", "log_type", "message"),
        clock="kafka_time",
        event_time="timestamp",
        hits=rule_hits(rules),
        order=arrival_ties(),
        keep=("kafka_partition", "kafka_offset", "kafka_time"),
    )
    return rule_firings(counted.withColumnRenamed("kafka_time", "evaluated_at"), rules, ("kafka_partition", "kafka_offset", "evaluated_at"))


def rule_table_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every enabled trailing-window rule of the rule table over the topic."""
    use_utc(spark)
    return evaluate_rules(read_topic(spark, data_dir), read_alert_rules(spark, data_dir))


def store_error_counts(stored: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Trailing error counts over a stored log table, ordered by its own timestamp.

    Rows without a timestamp are skipped; ties are broken by level, type and
    message (binary order, NULL first), so identical rows follow each other.
    """
    rows = stored.where(F.col("timestamp").isNotNull())
    return trailing_counts(
        rows,
        clock="timestamp",
        event_time="timestamp",
        hits={"error_count": (is_error(F.col("log_level")), window_seconds)},
        order=(F.col("log_level").asc_nulls_first(), F.col("log_type").asc_nulls_first(),
               F.col("message").asc_nulls_first()),
    )


def stored_table_trailing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-minute error alerts found by reading the log store instead of the topic."""
    use_utc(spark)
    counts = store_error_counts(read_stored_logs(spark, data_dir))
    return counts.where(threshold("error_count")).select(
        "log_level", "log_type", "message", "timestamp", "error_count"
    )


# Expected-result SQL (DuckDB dialect) for the stored-table alerts, over a view named
# stored_logs: a range self-join, fine for small tables and tests.
STORED_TABLE_TRAILING_ALERTS_SQL = """
WITH r AS (
  SELECT log_level, log_type, message, "timestamp",
         row_number() OVER (ORDER BY "timestamp", log_level NULLS FIRST, log_type NULLS FIRST,
                            message NULLS FIRST) AS rn
  FROM stored_logs WHERE "timestamp" IS NOT NULL
)
SELECT a.log_level, a.log_type, a.message, a."timestamp", count(b.rn) AS error_count
FROM r a LEFT JOIN r b
  ON b.rn <= a.rn AND upper(b.log_level) = 'ERROR' AND b."timestamp" >= a."timestamp" - INTERVAL 300 SECOND
GROUP BY a.rn, a.log_level, a.log_type, a.message, a."timestamp"
HAVING count(b.rn) >= 10
"""
