"""Every alert rule of the rule table over one topic stream.

Rules with a window keep a trailing count each, all in one pass, in the state
of :mod:`emberlog.streaming.window_state`.  Rules with a window of zero look at
one batch of records at a time and remember nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlog.functions.payloads import decode_payload, parse_logs, validate_logs
from emberlog.operators.rules import rule_firings, rule_hits
from emberlog.sources.store import write_batch
from emberlog.streaming.trailing import write_quarantine
from emberlog.streaming.window_state import COORDS, SNAPSHOT_EVERY, WindowState

ALERTS = "rule_id long, batch_id long, kafka_partition int, kafka_offset long, evaluated_at timestamp, match_count long"


def read_rules(rules: DataFrame) -> tuple[list[dict], list[dict]]:
    """(rules with a trailing window, rules per batch) among the enabled ones; a negative window never fires."""
    found = [r.asDict() for r in rules.where("enabled AND window_seconds >= 0").orderBy("rule_id").collect()]
    return [r for r in found if r["window_seconds"] > 0], [r for r in found if r["window_seconds"] == 0]


def batch_rule_alerts(records: DataFrame, rules: list[dict]) -> DataFrame:
    """Where rules fire for whole batches of ``records``: ``batch_id``, ``present`` and the parsed log columns.

    A batch without records is one row that is not ``present``, so that it is evaluated too.
    """
    hits = rule_hits(rules)
    counted = records.groupBy("batch_id").agg(*[
        F.count_if(F.col("present") & F.coalesce(test, F.lit(False))).alias(name) for name, (test, _) in hits.items()
    ])
    return rule_firings(counted, rules, ("batch_id",))


def _window_state(trailing: list[dict], out: str, checkpoint: str, **settings) -> WindowState:
    def write(counted: DataFrame, number: int) -> None:
        fired = rule_firings(counted, trailing, (*COORDS, "evaluated_at"))
        write_batch(fired, f"{out}/trailing_alerts", number)

    return WindowState(checkpoint, rule_hits(trailing), write, **settings)


def start_rule_alerts(
    raw: DataFrame,
    rules: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    partitions: int | None = None,
    idle_seconds: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Evaluate all enabled ``rules`` on a topic stream.

    The rules are read once, when the stream starts; restart it with the same
    checkpoint only if they are the same.  A rule per batch looks at micro-batches,
    or at the values of ``batch_id`` if ``raw`` has that column, each of which must
    then lie in one micro-batch; a row without an offset stands for an empty one.

    Outputs under ``out_dir``, one folder per micro-batch, which a repeated
    micro-batch replaces: ``trailing_alerts``, ``batch_alerts`` (see
    :func:`read_rule_alerts`) and ``quarantine``.
    """
    out = out_dir.rstrip("/")
    trailing, by_batch = read_rules(rules)
    own = ["batch_id"] if "batch_id" in raw.columns else []
    text = raw.select(*own, *COORDS, "kafka_time", decode_payload(F.col("value")).alias("payload"))
    window = trailing and _window_state(
        trailing, out, checkpoint, partitions=partitions, idle_seconds=idle_seconds, snapshot_every=snapshot_every
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, present = batch.sparkSession, F.col("kafka_offset").isNotNull()
        if by_batch:
            numbered = batch if own else batch.withColumn("batch_id", F.lit(batch_id).cast("long")).union(
                spark.createDataFrame([(None, None, None, None, batch_id)], batch.schema.add("batch_id", "long"))
            )
            parsed = parse_logs(numbered.withColumn("present", present), "payload", ("batch_id", "present"))
            write_batch(batch_rule_alerts(parsed, by_batch).withColumnRenamed("batch_id", "of_batch"), f"{out}/batch_alerts", batch_id)
        checked = validate_logs(batch.where(present), "payload", (*COORDS, "kafka_time")).persist()
        try:
            write_quarantine(checked, f"{out}/quarantine", batch_id)
            if window:
                window.take(checked, batch_id)
        finally:
            checked.unpersist()

    return (
        text.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def finish_rule_alerts(spark: SparkSession, rules: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Evaluate the records that still wait after a bounded run has ended (see ``WindowState.finish``)."""
    trailing, _ = read_rules(rules)
    if trailing:
        _window_state(trailing, out_dir.rstrip("/"), checkpoint).finish(spark)


def read_rule_alerts(spark: SparkSession, rules: DataFrame, out_dir: str) -> DataFrame:
    """All alerts written so far: rule_id, batch_id or the record's coordinates and time, match_count."""
    trailing, by_batch = read_rules(rules)
    out, parts = out_dir.rstrip("/"), [spark.createDataFrame([], ALERTS)]
    if trailing:
        fired = spark.read.schema("rule_id long, kafka_partition int, kafka_offset long, evaluated_at timestamp, match_count long").parquet(f"{out}/trailing_alerts")
        parts.append(fired.drop("batch_id"))
    if by_batch:
        fired = spark.read.schema("rule_id long, of_batch long, match_count long").parquet(f"{out}/batch_alerts")
        parts.append(fired.select("rule_id", F.col("of_batch").alias("batch_id"), "match_count"))
    columns = parts[0].columns
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*columns)
