"""A filter of fixed size for rows whose key is in another table.

Keys set bits in a bitmap of at most 8 MB, which every task gets.  A row whose
bit is not set has no partner and needs no shuffle; a few others pass by chance,
more of them as the bitmap fills, so a join must still decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together 2^26 bits: 2^11 bitmaps of 2^15 bits, the size that Spark builds.
BITMAPS, BITS = 2**11, 2**15


def with_chance(rows: DataFrame, keys: DataFrame, *columns: str | Column, name: str = "__chance") -> DataFrame:
    """``rows`` with boolean ``name``: whether the first columns of ``keys`` may hold the values of ``columns``."""
    def place(*values: str | Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(*values)
        return hashed.bitwiseAND(F.lit(BITMAPS - 1)).cast("int"), F.shiftright(hashed, 20).bitwiseAND(F.lit(BITS - 1))

    part, bit = place(*keys.columns[: len(columns)])
    bitmaps = keys.select(part.alias("__bitmap"), bit.alias("__bit")).groupBy("__bitmap").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    part, bit = place(*columns)
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = rows.withColumn("__bitmap", part).join(F.broadcast(bitmaps), "__bitmap", "left")
    return met.select(*rows.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias(name))
