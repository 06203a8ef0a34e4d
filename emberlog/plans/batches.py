"""Per-micro-batch jobs: exact ERROR counts, alerts, status lines, audits.

The per-batch rule counts records whose parsed level is exactly ``ERROR`` in
one micro-batch, reports the count (zeros included) and alerts at ten or
more.  Batches have no memory of each other and time plays no part.  These
jobs recompute the rule for every batch the offset log lists; the streaming
version is :mod:`emberlog.streaming.batch_alerts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions.levels import is_level_exact
from emberlog.functions.render import batch_alert_line, batch_status_line
from emberlog.operators import records as rec
from emberlog.operators.batches import assign_batches, batch_plan, offset_log_issues, per_batch
from emberlog.session import run_dir, use_utc
from emberlog.sources.tables import read_batch_offsets, read_topic

BATCH_THRESHOLD = 10


def batch_counts(topic: DataFrame, offsets: DataFrame) -> DataFrame:
    """``batch_id, error_count`` for every planned batch."""
    plan = batch_plan(offsets)
    parsed = rec.parse_records(topic, keep=("topic", "kafka_partition", "kafka_offset"))
    assigned = assign_batches(parsed.select("topic", "kafka_partition", "kafka_offset", "log_level"), plan)
    counts = per_batch(plan, assigned, [F.count_if(is_level_exact(F.col("log_level"))).alias("error_count")])
    return counts.select("batch_id", F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"))


def batch_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ERROR records in each micro-batch of the topic, zeros included."""
    use_utc(spark)
    return batch_counts(read_topic(spark, data_dir), read_batch_offsets(spark, data_dir))


def batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch alert for micro-batches with ten or more exact ERROR records."""
    use_utc(spark)
    counts = batch_counts(read_topic(spark, data_dir), read_batch_offsets(spark, data_dir))
    return counts.where(F.col("error_count") >= BATCH_THRESHOLD).withColumn(
        "alert_message", batch_alert_line(F.col("error_count"))
    )


def batch_status_lines(spark: SparkSession, data_dir: str, echo=print) -> DataFrame:
    """The per-batch status line for every micro-batch, each also given to ``echo`` in batch order.

    Recomputed from the offset log; the streaming job
    (:func:`emberlog.streaming.batch_alerts.start_batch_alerts`) prints each
    line to the job log as its micro-batch completes.
    """
    use_utc(spark)
    counts = batch_counts(read_topic(spark, data_dir), read_batch_offsets(spark, data_dir))
    lines = counts.select("batch_id", batch_status_line(F.col("batch_id"), F.col("error_count")).alias("status_line"))
    folder = run_dir(spark, "status-lines")
    lines.write.parquet(folder)
    written = spark.read.schema(lines.schema).parquet(folder)
    for row in written.orderBy("batch_id").toLocalIterator():
        echo(row["status_line"])
    return written


def rejection_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, how many records validation keeps and how many it sets aside."""
    use_utc(spark)
    topic = read_topic(spark, data_dir)
    plan = batch_plan(read_batch_offsets(spark, data_dir))
    checked = rec.validate_records(topic, keep=("topic", "kafka_partition", "kafka_offset"))
    assigned = assign_batches(checked.select("topic", "kafka_partition", "kafka_offset", "valid"), plan)
    counts = per_batch(plan, assigned, [
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("rejected"),
    ])
    return counts.select(
        "batch_id",
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


def batch_offsets_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the offset log: re-run batches, gaps and overlaps per partition."""
    use_utc(spark)
    return offset_log_issues(read_batch_offsets(spark, data_dir))


# Expected-result SQL (DuckDB dialect) for the offset-log audit, over a view named
# batch_offsets.  Tests compare the job with it.
BATCH_OFFSETS_CHECK_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, topic, kafka_partition
                               ORDER BY committed_at, start_offset, end_offset) AS n
  FROM batch_offsets
), seq AS (
  SELECT *, lag(end_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY batch_id) AS prev_end
  FROM ranked WHERE n = 1
)
SELECT batch_id, topic, kafka_partition, 'rerun' AS issue FROM ranked WHERE n > 1
UNION ALL
SELECT batch_id, topic, kafka_partition,
       CASE WHEN prev_end IS NULL OR start_offset > prev_end THEN 'gap' ELSE 'overlap' END AS issue
FROM seq
WHERE (prev_end IS NULL AND start_offset > 0) OR start_offset <> prev_end
"""
