"""Micro-batch bookkeeping: which topic records each micro-batch read.

The ingest stream logs, per micro-batch and partition, the offset range it
read (``batch_offsets``).  These operators rebuild the batches from that log
so per-batch results can be recomputed, audited or backfilled from the
topic.

Assigning records to offset ranges is a range join.  It is made an equi-join
by cutting each partition's offsets into fixed blocks: a range is listed once
per block it touches, and a record meets only the few ranges of its own block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlog.operators.prefix import BUCKET, bucket_bounds, running_totals, with_bucket
from emberlog.session import shared_dir

# Offsets per join block: a record is compared with the ranges of its block only.
OFFSET_BLOCK = 256
PLAN_KEY = ("batch_id", "topic", "kafka_partition")


def batch_plan(offsets: DataFrame) -> DataFrame:
    """One entry per (batch, topic, partition): the first logged one.

    A batch re-run after a restart logs its entry again; the earliest commit
    is the batch as first planned.
    """
    first = F.min_by(F.struct("start_offset", "end_offset"), F.col("committed_at"))
    return offsets.groupBy(*PLAN_KEY).agg(first.alias("r"), F.min("committed_at").alias("committed_at")).select(
        *PLAN_KEY, F.col("r.start_offset").alias("start_offset"), F.col("r.end_offset").alias("end_offset"),
        "committed_at",
    )


def assign_batches(records: DataFrame, plan: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Attach ``batch_id`` to every record covered by an entry of ``plan``.

    ``records`` needs ``topic``, ``kafka_partition`` and ``kafka_offset``.
    """
    ranges = plan.where(F.col("end_offset") > F.col("start_offset")).select(
        "batch_id", "topic", "kafka_partition", "start_offset", "end_offset",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / block),
                F.floor((F.col("end_offset") - 1) / block),
            )
        ).alias("__block"),
    )
    keyed = records.withColumn("__block", F.floor(F.col("kafka_offset") / block))
    joined = keyed.join(
        ranges.withColumnRenamed("topic", "__rt").withColumnRenamed("kafka_partition", "__rp"),
        (keyed["topic"] == F.col("__rt"))
        & (keyed["kafka_partition"] == F.col("__rp"))
        & (keyed["__block"] == ranges["__block"])
        & (keyed["kafka_offset"] >= F.col("start_offset"))
        & (keyed["kafka_offset"] < F.col("end_offset")),
    )
    return joined.select(*[keyed[c] for c in records.columns], F.col("batch_id"))


def per_batch(plan: DataFrame, assigned: DataFrame, aggs: list) -> DataFrame:
    """Aggregate ``assigned`` per batch, listing every planned batch (empty ones with NULLs)."""
    ids = plan.select("batch_id").distinct()
    return ids.join(assigned.groupBy("batch_id").agg(*aggs), "batch_id", "left")


def offset_log_issues(offsets: DataFrame) -> DataFrame:
    """Re-runs, gaps and overlaps in an offset log.

    Per (batch, topic, partition) the earliest commit is the entry; later
    commits are ``rerun``.  Per (topic, partition), each entry is compared with
    the entry of the next smaller batch id: a later start is a ``gap``, an
    earlier one an ``overlap``; the first batch must start at offset 0.

    The predecessor is found without ordering a whole partition's log in one
    task: entries are numbered within their partition by a bucketed running
    count, and each entry meets the one numbered just before it through an
    equi-join on (topic, partition, number).
    """
    by_commit = Window.partitionBy(*PLAN_KEY).orderBy("committed_at", "start_offset", "end_offset")
    ranked = offsets.withColumn("__n", F.row_number().over(by_commit))
    reruns = ranked.where("__n > 1").select(*PLAN_KEY, F.lit("rerun").alias("issue"))
    entries = ranked.where("__n = 1").select(*PLAN_KEY, "start_offset", "end_offset")
    numbered = partition_ranks(entries)
    prev = numbered.select(
        F.col("topic").alias("__pt"), F.col("kafka_partition").alias("__pp"),
        (F.col("__pos") + 1).alias("__next"), F.col("end_offset").alias("prev_end"),
    )
    paired = numbered.join(
        prev,
        (numbered["topic"] == prev["__pt"])
        & (numbered["kafka_partition"] == prev["__pp"])
        & (numbered["__pos"] == prev["__next"]),
        "left",
    )
    prev_end = F.col("prev_end")
    checked = paired.select(
        *PLAN_KEY,
        F.when(prev_end.isNull() & (F.col("start_offset") > 0), F.lit("gap"))
        .when(F.col("start_offset") > prev_end, F.lit("gap"))
        .when(F.col("start_offset") < prev_end, F.lit("overlap"))
        .alias("issue"),
    )
    return reruns.unionByName(checked.where(F.col("issue").isNotNull()))


def partition_ranks(entries: DataFrame) -> DataFrame:
    """Number the entries of each (topic, partition) from 1 in batch order, as ``__pos``.

    The count runs over buckets of batch ids cut at quantiles (see
    :func:`emberlog.operators.prefix.running_totals`), so one busy partition
    is spread over many tasks.
    """
    shared_dir(entries.sparkSession)
    fixed = entries.checkpoint(eager=True)
    bounds = bucket_bounds(fixed, F.col("batch_id"))
    keyed = with_bucket(fixed, "batch_id", bounds)
    out = running_totals(
        keyed,
        order=[F.col("batch_id")],
        sums={"__pos": F.lit(1)},
        group=("topic", "kafka_partition"),
        single_bucket=not bounds,
    )
    return out.drop(BUCKET)
