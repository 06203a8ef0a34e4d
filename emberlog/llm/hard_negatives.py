"""Hard negatives for contrastive training, mined over lists that a cluster of anchors shares.

Anchors that point in similar directions form a cluster.  For each cluster the
candidates are sorted once by the highest score that any of its members could
reach with them: the angle to the cluster's centre, less that of its widest
member, bounds the angle to every member.  Each member walks this list from the
top, scores what it meets exactly, and stops when the bound of the next
candidate proves that no better one can follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

# Added to each cosine, so that rounding never puts a bound below a true score.
SLACK = 1e-6


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _matrix(vectors, dims: int) -> np.ndarray:
    """One row per vector; a shorter one has zeros where others have more components."""
    return np.array([np.pad(v, (0, dims - len(v))) for v in vectors], dtype=np.int64).reshape(-1, dims)


class SharedList:
    """Candidates by falling bound on their score with any member of a cluster."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, members: np.ndarray):
        centre = _units(_units(members).mean(axis=0, keepdims=True))[0]
        angles = lambda vs: np.arccos(np.clip(_units(vs) @ centre, -1, 1))
        bounds = np.linalg.norm(vectors, axis=1) * (np.cos(np.maximum(0, angles(vectors) - angles(members).max())) + SLACK)
        order = np.argsort(-bounds, kind="stable")
        self.ids, self.labels, self.bounds = ids[order], labels[order], bounds[order]
        # Sums stay exact in floating point as long as no product of lengths reaches 2^53.
        longest = [np.linalg.norm(vs, axis=1).max(initial=0) for vs in (vectors, members)]
        self.vectors = vectors[order].astype(np.float64 if math.prod(longest) < 2**53 else np.int64)
        self.met = 0

    def walk(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """(scores from the top of the list, the most that all others can reach), in growing steps."""
        length, scores, end = np.linalg.norm(query), np.empty(0, np.int64), 0
        while end < len(self.ids):
            start, end = end, min(len(self.ids), max(256, 2 * end))
            scores = np.concatenate([scores, (self.vectors[start:end] @ query.astype(self.vectors.dtype)).astype(np.int64)])
            self.met += end - start
            yield scores, length * self.bounds[end] if end < len(self.ids) else -math.inf

    def best(self, scores: np.ndarray, fits: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, id) of the ``k`` highest scores that fit, ties to the smaller id."""
        at = np.flatnonzero(fits)
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
        at = at[np.lexsort((self.ids[at], -scores[at]))][:k]
        return [(int(scores[i]), self.ids[i]) for i in at]

    def positives(self, anchor, label, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best other candidates of the anchor's label."""
        found = []
        for scores, rest in self.walk(query):
            n = len(scores)
            found = self.best(scores, (self.labels[:n] == label) & (self.ids[:n] != anchor), k)
            if len(found) == k and found[-1][0] > rest:
                break
        return found

    def negatives(self, label, query: np.ndarray, positive: int, k: int, low: int, high: int) -> list[tuple[int, int]]:
        """The ``k`` best candidates of other labels that score ``low`` to ``high`` percent of ``positive``."""
        found, least, most = [], low * positive, high * positive
        if least > most:
            return found
        for scores, rest in self.walk(query):
            fits = (self.labels[: len(scores)] != label) & (100 * scores >= least) & (100 * scores <= most)
            found = self.best(scores, fits, k)
            if 100 * rest < least or len(found) == k and found[-1][0] > rest:
                break
        return found


def cluster_centres(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Directions that vectors gather around, by spherical k-means from evenly spaced starts."""
    units = _units(vectors.astype(np.float64))
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(rounds):
        near = np.argmax(units @ centres.T, axis=1)
        centres = _units(np.array([units[near == c].sum(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    clusters: int = 32,
    fitted_on: int = 4096,
    shard_rows: int = 16384,
    block_rows: int = 512,
) -> DataFrame:
    """Rows of other labels that score close to, but safely below, an anchor's positives.

    Scores are inner products of floor(scale * x); ties go to the smaller id.
    An anchor's positives are its best ``positives`` other rows of the same label.
    For each of them, the best ``negatives`` rows of other labels are returned
    whose score lies between ``low`` and ``high`` percent of the positive's, as
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label take no part, nor do vectors that are null, empty or
    hold a null or non-finite component.  Of repeated ids the smallest vector counts.
    Cluster centres are fitted on at most ``fitted_on`` anchors; all anchors join a
    cluster and all rows are candidates, so the centres affect only how early walks end.
    A task holds ``shard_rows`` candidates and up to ``block_rows`` anchors, on average.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    fine = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(math.inf)), F.lit(False)))
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & fine)
        .select(F.col(id_col).alias("id"), F.struct(whole.alias("v"), F.col(label_col).alias("label")).alias("x"), is_anchor.alias("asks"))
        .groupBy("id").agg(F.min("x").alias("x"), F.max("asks").alias("asks")).select("id", "x.*", "asks"),
        "labelled-vectors",
    )
    found, dims = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    anchors = rows.where("asks").select("id", "v", "label")
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(fitted_on).toPandas()
    centres = cluster_centres(_matrix(sample.v, dims), clusters) if len(sample) else np.zeros((1, dims))

    def join_cluster(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cluster=np.argmax(_units(_matrix(frame.v, dims)) @ centres.T, axis=1) if len(frame) else [])

    kind = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    anchors = stored(anchors.mapInPandas(join_cluster, f"id {kind['id']}, v array<long>, label {kind['label']}, cluster int"), "anchors")
    largest = anchors.groupBy("cluster").count().agg(F.max("count")).first()[0] or 0
    shards, parts = max(1, math.ceil(found / shard_rows)), max(1, math.ceil(largest / block_rows))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    anchors = anchors.withColumn("block", F.col("cluster") * parts + dealt(parts)).drop("cluster")
    blocks = stored(anchors.select("block").distinct(), "anchor-blocks").agg(F.collect_set("block")).first()[0]
    every = lambda numbers: F.explode(F.array(*map(F.lit, numbers)).cast("array<int>"))
    candidates = rows.select("id", "v", "label", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def over_lists(asking: DataFrame, ask: Callable[[SharedList, object, np.ndarray], list[tuple]], schema: str) -> DataFrame:
        """``ask`` every list on behalf of every anchor of its cluster."""
        def walk(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(shard) and len(block):
                members = _matrix(block.v, dims)
                shared = SharedList(shard.id.to_numpy(), shard.label.to_numpy(), _matrix(shard.v, dims), members)
                out = [row for anchor, query in zip(block.itertuples(), members) for row in ask(shared, anchor, query)]
            return pd.DataFrame(out, columns=[part.split()[0] for part in schema.split(", ")])

        spread = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return candidates.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInPandas(walk, schema)

    def best(rows: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = over_lists(
        anchors,
        lambda shared, a, query: [(a.id, i, score) for score, i in shared.positives(a.id, a.label, query, positives)],
        f"anchor_id {kind['id']}, positive_id {kind['id']}, positive_score long",
    )
    near = stored(best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("goals"))
    hard = over_lists(
        anchors.join(goals, "id"),
        lambda shared, a, query: [
            (a.id, goal, i, score) for goal in a.goals for score, i in shared.negatives(a.label, query, int(goal), negatives, low, high)
        ],
        f"anchor_id {kind['id']}, positive_score long, negative_id {kind['id']}, negative_score long",
    )
    hard = best(hard, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
