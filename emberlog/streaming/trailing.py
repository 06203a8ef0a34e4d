"""The trailing-window alert as a streaming query with checkpointed window state.

Spark rejects ordered windows on streams, and a per-key state function would
push an unkeyed stream through one task.  Instead each micro-batch runs the
table operator, which is distributed, over the records whose turn has come; see
:mod:`emberlog.streaming.window_state`.  The results across stops and restarts
equal the table answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emberlog.functions.levels import is_error
from emberlog.functions.payloads import decode_payload, validate_logs
from emberlog.functions.render import trailing_alert_line, typed_alert_line
from emberlog.sources.store import write_batch
from emberlog.sources.streams import delivered
from emberlog.streaming.window_state import COORDS, ROWS_PER_BUCKET, WindowState


def _writer(out: str, keys: tuple[str, ...], window_seconds: int, threshold: int):
    """Write evaluated records: first their alert lines, then their counts."""
    def write(counted: DataFrame, number: int) -> None:
        counts = counted.persist()
        line = trailing_alert_line(F.col("error_count"), F.col("evaluated_at"), window_seconds)
        lines = counts.where(F.col("error_count") >= threshold).select(typed_alert_line(line, *keys).alias("value"))
        write_batch(lines, f"{out}/alert_lines", number, "text")
        write_batch(counts, f"{out}/counts", number)
        counts.unpersist()

    return write


def start_trailing_alerts(
    raw: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    window_seconds: int = 300,
    threshold: int = 10,
    partitions: int | None = None,
    idle_seconds: int | None = None,
    trigger: dict | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    by: dict[str, Column] | None = None,
    hit: Column | None = None,
) -> StreamingQuery:
    """Evaluate the trailing error count after every arriving record of a topic stream.

    ``partitions`` (the topic's number of partitions) and ``idle_seconds`` say how
    long records wait for others that may come before them; see
    :class:`emberlog.streaming.window_state.WindowState`.

    ``by`` optionally keeps separate counts per key, as ``name -> string
    Column`` over the valid record (for example the normalised log type); a
    record is then evaluated against the hits of its own key only.  ``hit``
    replaces the error test (for example a message pattern); it defaults to
    "upper-cased level equals ERROR".

    Outputs, each one folder per micro-batch under ``out_dir``:

    * ``counts``      - kafka_partition, kafka_offset, the ``by`` keys, evaluated_at,
      error_count (alert rows are the counts at or above the threshold, see
      :func:`read_alerts`);
    * ``alert_lines`` - the alert messages as text lines;
    * ``quarantine``  - rejected records with payload and reason.
    """
    text = delivered(raw).select(*COORDS, "kafka_time", decode_payload(F.col("value")).alias("payload"))
    out = out_dir.rstrip("/")
    window = WindowState(
        checkpoint, {"error_count": (hit if hit is not None else is_error(F.col("log_level")), window_seconds)},
        _writer(out, tuple(by or ()), window_seconds, threshold),
        keys=by, partitions=partitions, idle_seconds=idle_seconds, rows_per_bucket=rows_per_bucket,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_logs(batch, "payload", COORDS + ("kafka_time",)).persist()
        try:
            write_quarantine(checked, f"{out}/quarantine", batch_id)
            window.take(checked, batch_id)
        finally:
            checked.unpersist()

    writer = (
        text.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def write_quarantine(checked: DataFrame, path: str, batch_id: int) -> None:
    """Set a micro-batch's rejected records aside, with payload and reason."""
    write_batch(checked.where(~F.col("valid")).select(*COORDS, "payload", F.col("reject_reason").alias("reason")), path, batch_id)


def finish_trailing_alerts(
    spark: SparkSession,
    out_dir: str,
    checkpoint: str,
    *,
    window_seconds: int = 300,
    threshold: int = 10,
    by: tuple[str, ...] = (),
) -> None:
    """Evaluate the records that still wait after a bounded run has ended.

    Call it when nothing more is to come before them, with the settings of the
    run (``by``: the names of its keys).  A later run goes on from there, and
    calling it twice changes nothing.
    """
    WindowState(
        checkpoint, {"error_count": (F.lit(False), window_seconds)},
        _writer(out_dir.rstrip("/"), tuple(by), window_seconds, threshold), keys={k: F.col(k) for k in by},
    ).finish(spark)


COUNTS_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("evaluated_at", T.TimestampType()),
    T.StructField("error_count", T.LongType()),
])


def read_counts(spark, out_dir: str, *, by: tuple[str, ...] = ()) -> DataFrame:
    """Every trailing count the stream wrote, across all runs."""
    keys = [T.StructField(k, T.StringType()) for k in by]
    return spark.read.schema(
        T.StructType([*COUNTS_SCHEMA.fields[:2], *keys, *COUNTS_SCHEMA.fields[2:], T.StructField("batch_id", T.LongType())])
    ).parquet(out_dir.rstrip("/") + "/counts").drop("batch_id")


def read_alerts(spark, out_dir: str, *, threshold: int = 10, window_seconds: int = 300, by: tuple[str, ...] = ()) -> DataFrame:
    """Alert rows of the stream: counts at or above ``threshold`` with their alert line."""
    counts = read_counts(spark, out_dir, by=by)
    line = trailing_alert_line(F.col("error_count"), F.col("evaluated_at"), window_seconds)
    return counts.where(F.col("error_count") >= threshold).withColumn("alert_message", typed_alert_line(line, *by))
