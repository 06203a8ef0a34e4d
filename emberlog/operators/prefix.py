"""Running totals over one global order, computed in parallel.

Spark evaluates a window without ``partitionBy`` in a single task, which does
not scale.  A running total over a global order is a prefix sum, and a prefix
sum splits cleanly:

1. cut the order into buckets;
2. take the running total inside each bucket with an ordinary window
   ``partitionBy(group, bucket)``, which Spark sorts per partition;
3. add the totals of all earlier buckets, a small table with one row per
   (group, bucket), joined back on the same keys.

Tables are range-partitioned on the full order (:func:`ordered_buckets`), so
even rows that share one clock value spread over several buckets.  Where the
rows are cached already, as in a micro-batch, they can be cut at given clock
values instead (:func:`bucket_bounds`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.session import shared_dir

BUCKET = "__bucket"
GROUP = "__group"
# Rows per bucket: a bucket is sorted by one task (narrow rows, a few hundred
# MB with spilling), and the number of buckets, hence the cut points sent to
# the Spark driver and the carry table, stays small even for trillions of rows.
DEFAULT_ROWS_PER_BUCKET = 8_000_000


def bucket_bounds(
    sample: DataFrame,
    time_col: Column,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int = 1,
) -> list[float]:
    """Approximate quantile cut points of ``time_col`` for balanced buckets.

    ``sample`` should be the cheapest DataFrame carrying the leading order key
    (for example the raw topic's broker time), so that computing the bounds
    reads one column and parses nothing.  Returns a sorted list of distinct
    cut points; bucket ``k`` holds keys in ``[bounds[k-1], bounds[k])``.
    """
    rows = sample.count()
    buckets = max(1, int(min_buckets), math.ceil(rows / max(1, rows_per_bucket)))
    if buckets == 1 or rows == 0:
        return []
    probs = [k / buckets for k in range(1, buckets)]
    keyed = sample.select(time_col.cast("double").alias("__key")).where("__key IS NOT NULL")
    cuts = keyed.approxQuantile("__key", probs, 1.0 / (4 * buckets))
    return sorted(set(c for c in cuts if c is not None and not math.isnan(c)))


def ordered_buckets(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` cut into ``spark.sql.shuffle.partitions`` ranges of ``order``, numbered in ``__bucket``.

    The cut points come from a sample, so the result is checkpointed: every
    later reader then sees the same buckets.
    """
    spark = df.sparkSession
    shared_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(buckets, *order).withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True)


def with_bucket(df: DataFrame, key_col: str, bounds: Sequence[float]) -> DataFrame:
    """Add ``__bucket``: the index of the bound interval holding ``key_col``.

    The assignment is a binary search on the JVM (``Bucketizer``) and is
    monotone in the key, so bucket order agrees with the global order.
    """
    if not bounds:
        return df.withColumn(BUCKET, F.lit(0))
    splits = [-math.inf, *bounds, math.inf]
    staged = df.withColumn("__bkey", F.col(key_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="__bkey", outputCol="__bdouble").transform(staged)
    return out.withColumn(BUCKET, F.col("__bdouble").cast("int")).drop("__bkey", "__bdouble")


def running_totals(
    df: DataFrame,
    *,
    order: Sequence[Column],
    sums: dict[str, Column],
    group: Sequence[str] = (),
    single_bucket: bool = False,
) -> DataFrame:
    """Inclusive running sums of ``sums`` over ``order``, within ``group``.

    ``df`` must carry ``__bucket`` (see :func:`with_bucket`) assigned on the
    leading order key.  Returns ``df`` plus one column per entry of ``sums``.
    Group keys may be NULL; NULL forms its own group.  ``df`` is read twice
    (running sums and bucket totals), so pass a cheap or checkpointed input.
    With ``single_bucket`` there is nothing to carry and the totals are skipped.
    """
    keyed = df
    part: list[Column] = [F.col(BUCKET)]
    join_keys = [BUCKET]
    if group:
        keyed = keyed.withColumn(GROUP, F.struct(*[F.col(g) for g in group]))
        part = [F.col(GROUP), F.col(BUCKET)]
        join_keys = [GROUP, BUCKET]
    names = list(sums)
    deltas = keyed.select("*", *[sums[n].cast("long").alias(f"__s_{n}") for n in names])
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = deltas.select(
        "*", *[F.sum(f"__s_{n}").over(within).alias(f"__l_{n}") for n in names]
    )
    if single_bucket:
        return local.select(*df.columns, *[F.col(f"__l_{n}").alias(n) for n in names])
    totals = local.groupBy(*join_keys).agg(*[F.sum(f"__s_{n}").alias(f"__t_{n}") for n in names])
    earlier = (
        Window.partitionBy(*([F.col(GROUP)] if group else []))
        .orderBy(F.col(BUCKET))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = totals.select(
        *join_keys,
        *[F.coalesce(F.sum(f"__t_{n}").over(earlier), F.lit(0)).alias(f"__c_{n}") for n in names],
    )
    joined = local.join(carries, on=join_keys, how="left")
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__l_{n}") + F.coalesce(F.col(f"__c_{n}"), F.lit(0))).alias(n) for n in names],
    )
    return out


def ordered_totals(
    df: DataFrame,
    *,
    time_col: str,
    ties: Sequence[str] = (),
    sums: dict[str, Column],
) -> DataFrame:
    """Running sums over the global order ``(time_col, *ties)``, in one call."""
    order = [F.col(time_col), *[F.col(c) for c in ties]]
    return running_totals(ordered_buckets(df, order), order=order, sums=sums).drop(BUCKET)
