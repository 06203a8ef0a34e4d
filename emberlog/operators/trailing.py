"""Trailing-window counts, evaluated after every arriving record.

For records in arrival order with clock ``now(i)``::

    count(i) = #{ j at or before i : hit(j) and time(j) >= now(i) - window }

The edge is inclusive and there is no upper bound: a future-dated hit counts
from its arrival until ``window`` past its own time, and a hit already expired
on arrival never counts.

The count is a sweep: every live hit adds +1 at its arrival and -1 just after
its expiry instant ``time(j) + window``; ``count(i)`` is the running total at
record ``i``.  The sort key is ``(instant, phase, tie-breakers)`` with phase 0
for arrivals, 1 for extra probe instants (which see every arrival at the same
instant) and 2 for expiries (so the edge stays inclusive).  Expiries that
share an instant are pre-aggregated, so a burst of hits in one second becomes
one row.  The running total itself is :func:`emberlog.operators.prefix.running_totals`,
which splits the global order into buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.operators.prefix import ordered_buckets, running_totals, with_bucket
from emberlog.session import shared_dir

_MICROS = 1_000_000
# An instant before all others.
_START = -(2**62)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def _window_micros(window_seconds: float) -> int:
    return int(round(float(window_seconds) * _MICROS))


def _changes(spans: DataFrame, names: list[str], group: Sequence[str], earlier: bool) -> DataFrame:
    """One row per (group, count, expiry instant) with minus the number of hits expiring there.

    All counts are handled in one pass: each live hit becomes a (count index,
    instant) pair, and one grouped sum (combined map-side) turns a burst of
    hits sharing an instant into a single row.  With ``earlier``, the hits of
    rows marked ``__before`` are also added, at an instant before all others.
    """
    pairs = [f"IF(`__h_{n}`, struct({i} AS k, `__x_{n}` AS x, -1L AS d), NULL)" for i, n in enumerate(names)]
    if earlier:
        pairs += [f"IF(__before AND `__h_{n}`, struct({i} AS k, {_START}L AS x, 1L AS d), NULL)" for i, n in enumerate(names)]
    exploded = spans.select(*group, F.expr(f"explode(filter(array({', '.join(pairs)}), e -> e IS NOT NULL)) AS __e"))
    summed = exploded.groupBy(*group, F.expr("__e.k AS __k"), F.expr("__e.x AS __t")).agg(F.expr("sum(__e.d) AS __n"))
    return summed.select(
        *group,
        "__t",
        F.expr("2 AS __ph"),
        F.expr("false AS __probe"),
        *[F.expr(f"IF(__k = {i}, __n, 0L) AS `__d_{n}`") for i, n in enumerate(names)],
    )


def trailing_counts(
    arrivals: DataFrame,
    *,
    clock: str,
    event_time: str,
    hits: dict[str, tuple[Column, int]],
    order: Sequence[Column] = (),
    group: Sequence[str] = (),
    probes: DataFrame | None = None,
    emit_arrivals: bool = True,
    bounds: Sequence[float] | None = None,
    earlier: DataFrame | None = None,
    materialize: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Trailing hit counts for every arrival (and for extra probe instants).

    Parameters
    ----------
    arrivals:
        One row per record.  Every column is carried to the output.
    clock:
        Arrival-time column (the "now" at which a record is evaluated).
    event_time:
        The record's own timestamp, compared with ``now - window``.
    hits:
        ``name -> (predicate, window_seconds)``; one count column per entry.
        Windows may be fractional (microsecond resolution).
    order:
        Sort expressions that break ties in ``clock`` (arrival order).
    group:
        Optional keys; counts are kept separately per group (NULL is a group).
    probes:
        Extra instants to evaluate, with columns ``group + [clock]``; each sees
        every arrival at or before its instant.
    emit_arrivals:
        Whether arrival rows appear in the output (False for probe-only series).
    bounds:
        Bucket cut points on the clock in microseconds (see
        :func:`emberlog.operators.prefix.bucket_bounds`).  When omitted, the
        events are range-partitioned on their full order.
    earlier:
        Records that arrived before all of ``arrivals``, with the columns that
        ``hits`` and ``group`` read.  Their hits count as long as they live, but
        they are not evaluated again.  Used by the streaming jobs to carry
        window state.
    materialize:
        Checkpoint the narrow staged rows (clock, tie-breakers, hit flags and
        payload) to the shared checkpoint folder, so that the sweep, the
        expiry aggregation and the bucket totals read them instead of
        recomputing ``arrivals`` (for topics, re-parsing every payload).  Pass
        False when ``arrivals`` is already cached, as in a micro-batch.
    keep:
        Arrival columns to carry to the output (default: all).  Columns used
        only by the hit predicates or the event time need not be kept, which
        keeps the staged rows narrow.
    """
    names = list(hits)
    now = _micros(F.col(clock))
    payload = list(keep) if keep is not None else list(arrivals.columns)
    carry = payload + [g for g in group if g not in payload]
    stamp = _micros(F.col(event_time))
    ends = {n: stamp + F.lit(_window_micros(win)) for n, (_pred, win) in hits.items()}
    flags = [
        *[(F.coalesce(pred, F.lit(False)) & stamp.isNotNull() & (ends[n] >= now)).alias(f"__h_{n}") for n, (pred, _win) in hits.items()],
        *[end.alias(f"__x_{n}") for n, end in ends.items()],
    ]

    staged = arrivals.select(*carry, now.alias("__t"), *flags)
    if materialize:
        shared_dir(arrivals.sparkSession)
        staged = staged.checkpoint(eager=True)
    rows = staged.select(
        *carry,
        "__t",
        F.lit(0).alias("__ph"),
        F.lit(emit_arrivals).alias("__probe"),
        *[F.expr(f"CAST(`__h_{n}` AS BIGINT) AS `__d_{n}`") for n in names],
    )
    spans = staged.select(*group, *[f"__{kind}_{n}" for kind in "hx" for n in names])
    if earlier is not None:
        before = earlier.select(*group, *flags, F.lit(True).alias("__before"))
        spans = spans.withColumn("__before", F.lit(False)).union(before)
    parts = [rows, _changes(spans, names, group, earlier is not None)]
    if probes is not None:
        parts.append(
            probes.select(
                *group,
                _micros(F.col(clock)).alias("__t"),
                F.lit(1).alias("__ph"),
                F.lit(True).alias("__probe"),
                F.col(clock),
            )
        )
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p, allowMissingColumns=True)
    events = events.fillna(0, subset=[f"__d_{n}" for n in names])
    sweep = [F.col("__t"), F.col("__ph"), *order]
    events = ordered_buckets(events, sweep) if bounds is None else with_bucket(events, "__t", bounds)
    counted = running_totals(
        events,
        order=sweep,
        sums={n: F.col(f"__d_{n}") for n in names},
        group=group,
        single_bucket=bounds is not None and not bounds,
    )
    out = carry + [c for c in (probes.columns if probes is not None else []) if c not in carry]
    return counted.where(F.col("__probe")).select(*out, *names)
