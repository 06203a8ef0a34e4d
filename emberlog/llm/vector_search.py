"""Exact top-k search by inner product over an impact-ordered index.

Vectors are dealt into shards.  A shard's index holds, for every dimension,
its vectors grouped by component value, so that a query meets segments of
vectors with (nearly) equal impact.  Segments are processed from the highest
impact down, adding to the scores of their vectors.  The search of a shard
stops only when the impacts left over cannot lift any but a few vectors into
the result; those few are then scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored


class ImpactIndex:
    """Score-at-a-time index over integer vectors."""

    def __init__(self, vectors: np.ndarray, levels: int = 16):
        self.vectors = vectors
        rows, dims = vectors.shape
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.maximum(1, -(-(high - low + 1) // levels))
        level = (vectors - low) // width
        self.members, edges = [], []
        for d in range(dims):
            order = np.argsort(level[:, d], kind="stable")
            cuts = np.flatnonzero(np.diff(level[order, d])) + 1
            for part in np.split(order, cuts):
                values = vectors[part, d]
                self.members.append(part)
                edges.append((d, values.min(), values.max()))
        self.dim, self.low, self.high = np.array(edges, dtype=np.int64).reshape(-1, 3).T

    def top(self, query: np.ndarray, k: int, skip: int | None = None) -> list[tuple[int, int]]:
        """(score, row) of the ``k`` best rows, ties to the smaller row; ``skip`` takes no part."""
        rows, dims = self.vectors.shape
        k = min(k + (skip is not None), rows)
        weight = query[self.dim]
        ends = np.stack([weight * self.low, weight * self.high])
        least, most = ends.min(axis=0), ends.max(axis=0)
        floor = np.full(dims, np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dim, least)
        # Impact: how far a segment lifts its vectors above the lowest contribution of the dimension.
        sure, impact = least - floor[self.dim], most - floor[self.dim]
        order = np.argsort(-impact, kind="stable")
        following = np.zeros(len(order), dtype=np.int64)  # impact of the dimension's next segment
        open_impact = np.zeros(dims, dtype=np.int64)
        for segment in order[::-1]:
            d = self.dim[segment]
            following[segment], open_impact[d] = open_impact[d], impact[segment]
        slack = np.zeros(dims, dtype=np.int64)  # uncertainty left by the segments processed
        scores = np.zeros(rows, dtype=np.int64)
        for step, segment in enumerate(order, 1):
            d = self.dim[segment]
            scores[self.members[segment]] += sure[segment]
            slack[d] = max(slack[d], impact[segment] - sure[segment])
            open_impact[d] = following[segment]
            if step % (4 * dims) == 0 or step == len(order):
                threshold = np.partition(scores, rows - k)[rows - k]
                possible = np.flatnonzero(scores + np.maximum(slack, open_impact).sum() >= threshold)
                if len(possible) <= 8 * k:
                    break
        exact = self.vectors[possible] @ query
        ranked = sorted((-int(v), int(i)) for v, i in zip(exact, possible) if i != skip)
        return [(-v, i) for v, i in ranked]


def top_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 16384,
    block_rows: int = 512,
) -> DataFrame:
    """The ``k`` best rows for each query row, by the inner product of floor(scale * x).

    Returns ``query_id``, ``rank`` from 1, the id of the row found and ``score``;
    ties go to the smaller id, and a row never finds itself.  Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do
    rows without an id.  Of repeated ids the smallest vector counts.  A shorter
    vector has zeros where others have more components.

    Queries meet the index in blocks, so a task holds one shard and one block.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    fine = F.forall(
        F.col(vector_col), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(math.inf)), F.lit(False))
    )
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & fine)
        .select(F.col(id_col).alias("id"), whole.alias("v"), is_query.alias("asks"))
        .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")),
        "vectors",
    )
    found, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(found / shard_rows)), max(1, math.ceil(asking / block_rows))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select("id", "v", dealt(shards).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("asks").select("id", "v", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            shard = shard.sort_values("id", ignore_index=True)
            dims = max(map(len, [*shard.v, *block.v]))
            padded = lambda vs: np.array([np.pad(v, (0, dims - len(v))) for v in vs], dtype=np.int64)
            index, ids = ImpactIndex(padded(shard.v)), shard.id.to_numpy()
            place = {i: at for at, i in enumerate(ids)}
            for i, query in zip(block.id, padded(block.v)):
                out += [(i, ids[at], score) for score, at in index.top(query, k, place.get(i))[:k]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    near = indexed.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInPandas(
        search, f"query_id {kind}, id {kind}, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
