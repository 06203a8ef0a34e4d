"""Tables as bags: rows without a key, told apart only by how often they occur."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that a task writes out at a time.
COPIES_AT_ONCE = 10_000


def missing_copies(have: DataFrame, want: DataFrame) -> DataFrame:
    """The rows to add to ``have`` so that each row of ``want`` occurs in it at least as often.

    Both have the same columns; null equals null, and text is compared exactly.
    Rows are counted before the shuffle, so one that makes up most of a table is
    a few rows there.
    """
    columns = want.columns
    tagged = have.select(*columns, F.lit(-1).alias("__n")).union(want.select(*columns, F.lit(1).alias("__n")))
    counts = tagged.groupBy(*columns).agg((F.count_if(F.col("__n") > 0) - F.count_if(F.col("__n") < 0)).alias("__n"))
    # Copies are numbered in two steps, so that no long list is built for a single row.
    blocks = counts.where(F.col("__n") > 0).select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / COPIES_AT_ONCE))).alias("__block"))
    rest = F.least(F.col("__n") - F.col("__block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    return blocks.select(*columns, F.explode(F.sequence(F.lit(1), rest)).alias("__copy")).drop("__copy")
