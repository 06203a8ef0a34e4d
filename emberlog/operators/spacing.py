"""Greedy spacing: keep an event, then skip everything within a quiet period after it.

Given events in a global order with times ``t``, the kept events are

    k0 = the first event,  k(n+1) = the first event with t >= t(kn) + quiet.

This is what an alert cooldown does.  Each choice depends on the previous
one, but the chain can still be computed without walking it in one task:

1. rank the events in order (a running count);
2. ``next(r)`` is the rank of the first event with ``t >= t(r) + quiet``, which
   is simply the number of events with ``t < t(r) + quiet`` - a running count
   over the events merged with the shifted query instants;
3. time is cut into cells of length ``quiet``, so each cell holds one kept event
   at most.  Cells join into blocks of 2, 4, 8, ... cells.  For each event that may be
   the first kept one of its block, the first kept event after the block follows
   from two such steps through its halves.  These events lie in the first cell of
   the block, or are the first of their cell, so their number halves with each level;
4. from the first event, which is kept, the way back down through the levels
   finds the first kept event of every block, and at last that of every cell.

Every step is a join of checkpointed tables; nothing is collected.  Kept events
are at least ``quiet`` apart, so there are at most span / quiet of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.operators.prefix import ordered_totals
from emberlog.session import shared_dir


def greedy_spaced(
    events: DataFrame,
    *,
    time_col: str,
    ties: Sequence[str],
    quiet_seconds: float,
) -> DataFrame:
    """The events kept by a cooldown of ``quiet_seconds``, in the order (time_col, *ties)."""
    spark = events.sparkSession
    shared_dir(spark)
    quiet = F.make_dt_interval(secs=F.lit(float(quiet_seconds)).cast("decimal(18,6)"))
    ranked = ordered_totals(events, time_col=time_col, ties=ties, sums={"__rank": F.lit(1)})
    ranked = ranked.withColumn("__r", F.col("__rank") - 1).drop("__rank").checkpoint(eager=True)

    start, end = ranked.agg(F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))).first()
    if start is None:
        return ranked.drop("__r")
    length = int(round(float(quiet_seconds) * 1_000_000))
    since = F.unix_micros(time_col) - start
    cell = ((since - F.pmod(since, F.lit(length))) / length).cast("long")

    # next(r): events strictly before t(r) + quiet.  Query instants sort before
    # events at the same instant, so an event exactly at t(r) + quiet is next.
    targets = ranked.select(F.col(time_col).alias("__at"), F.lit(1).alias("__ph"), F.lit(1).alias("__d"))
    queries = ranked.select((F.col(time_col) + quiet).alias("__at"), F.lit(0).alias("__ph"),
                            F.lit(0).alias("__d"), F.col("__r").alias("r"), cell.alias("cell"))
    swept = ordered_totals(targets.unionByName(queries, allowMissingColumns=True), time_col="__at", ties=("__ph",),
                           sums={"j": F.col("__d")})
    steps = swept.where("r IS NOT NULL").select("r", "cell", "j")
    opening = ranked.groupBy(cell.alias("cell")).agg(F.min("__r").alias("opening"))
    steps = steps.join(F.broadcast(opening), "cell").select("r", "cell", "j", (F.col("r") == F.col("opening")).alias("opens"))
    levels = [steps.checkpoint(eager=True)]
    for level in range(1, ((end - start) // length).bit_length()):
        levels.append(_through_blocks(levels[-1], level).checkpoint(eager=True))

    kept = levels[0].where("r = 0").select("r", "cell")
    for level, steps in reversed(list(enumerate(levels, 1))):
        after = steps.join(F.broadcast(kept.withColumnRenamed("cell", "from")), "r").select(F.col("j").alias("r"), "from")
        inside = steps.join(F.broadcast(after), "r").where(_block("cell", level) == _block("from", level))
        kept = kept.union(inside.select("r", "cell")).checkpoint(eager=True)
    return ranked.join(F.broadcast(kept.select(F.col("r").alias("__r"))), "__r").drop("__r")


def _block(cell: str, level: int) -> Column:
    """The block of ``2 ** level`` cells that holds ``cell``."""
    return F.shiftright(cell, level)


def _through_blocks(steps: DataFrame, level: int) -> DataFrame:
    """From the first kept event after a half block (``j``) to that after the whole block of ``level``."""
    first = steps.where(F.col("opens") | (F.col("cell") == F.shiftleft(_block("cell", level), level)))
    then = steps.select(F.col("r").alias("j"), F.col("cell").alias("in"), F.col("j").alias("then"))
    further = F.when(_block("in", level) == _block("cell", level), F.col("then")).otherwise(F.col("j"))
    return first.join(then, "j", "left").select("r", "cell", further.alias("j"), "opens")
