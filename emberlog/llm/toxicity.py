"""Toxicity scores from the nearest labelled examples.

Words that occur in toxic examples far more often than chance allows make up
the vocabulary.  Every text becomes a TF-IDF vector over it; labelled texts
with equal vectors are one profile.  A block-max inverted index finds a text's
nearest profiles by exact cosine similarity.  They vote for its score, near
ones with more weight, and are returned as evidence.  How often such votes were
right on the labelled texts turns them into probabilities.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from emberlog.llm.storage import stored

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")

Counts = tuple[tuple[int, int], ...]
"""Ascending term numbers, each with how often the text holds the term."""


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: ASCII letters and digits (A-Z lower-cased) and everything beyond ASCII."""
    return _WORD.findall(text.lower())


@dataclass
class BlockMaxIndex:
    """Nearest profiles by exact cosine similarity of TF-IDF vectors.

    A term's postings list the profiles that hold it, cut at every ``block``
    profiles.  Each piece keeps its largest weight, so the sum over a query's
    terms bounds every score in a block.  Blocks are read from the best bound
    down until none can reach the nearest ones found.
    """

    idf: np.ndarray
    postings: list[dict[int, tuple[float, np.ndarray, np.ndarray]]]  # by term and block: largest weight, places, weights
    size: int
    block: int
    blocks_read: int = 0

    @classmethod
    def build(cls, idf: np.ndarray, profiles: Sequence[Counts], block: int = 64) -> BlockMaxIndex:
        """Index ``profiles``; neighbours in their order should be alike, so that bounds are tight."""
        pieces: list[dict[int, list[tuple[int, float]]]] = [{} for _ in idf]
        for i, counts in enumerate(profiles):
            for term, weight in cls._unit(idf, counts):
                pieces[term].setdefault(i // block, []).append((i % block, weight))
        postings = [
            {b: (max(w for _, w in found), np.array([i for i, _ in found], np.int32), np.array([w for _, w in found])) for b, found in by_block.items()}
            for by_block in pieces
        ]
        return cls(idf, postings, len(profiles), block)

    @staticmethod
    def _unit(idf: np.ndarray, counts: Counts) -> list[tuple[int, float]]:
        weights = [(t, (1 + math.log(n)) * float(idf[t])) for t, n in counts]
        norm = math.sqrt(math.fsum(w * w for _, w in weights))
        return [(t, w / norm) for t, w in weights]

    def nearest(self, counts: Counts, k: int) -> list[tuple[float, int]]:
        """The ``k`` most similar profiles that share a term; ties go to the earlier profile."""
        query = self._unit(self.idf, counts)
        bounds: dict[int, float] = {}
        for term, weight in query:
            for b, (largest, _, _) in self.postings[term].items():
                bounds[b] = bounds.get(b, 0.0) + weight * largest
        best: list[tuple[float, int]] = []  # a heap with the least similar, latest profile first
        for b, bound in sorted(bounds.items(), key=lambda x: (-x[1], x[0])):
            if len(best) == k and bound < best[0][0] - 1e-9:
                break
            self.blocks_read += 1
            scores = np.zeros(self.block)
            for term, weight in query:
                if b in self.postings[term]:
                    _, places, weights = self.postings[term][b]
                    scores[places] += weight * weights
            # Sums of the same products differ in their last digits; rounding lets true ties tie.
            for i in np.flatnonzero(scores):
                found = (round(float(scores[i]), 12), -(b * self.block + int(i)))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def _telling_words(examples: DataFrame, by_chance: float) -> list[str]:
    """Words, in hexadecimal, that toxic ``examples`` (``text``, ``label``) hold more often than chance allows.

    If labels were drawn at random, at most ``by_chance`` words would be expected to pass (Chernoff's bound).
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [list(set(words_of(text.as_py()))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.list_(pa.binary()))], names=["label", "words"])

    texts = stored(examples.select("label", "text").mapInArrow(distinct, "label int, words array<binary>"), "example-words")
    toxic, total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if toxic in (0, total):
        return []
    share = toxic / total
    words = texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held"), F.sum("label").alias("toxic"))
    words = stored(words, "word-labels")
    part = F.col("toxic") / F.col("held")
    clean = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    surprise = F.col("held") * (part * F.log(part / share) + clean)
    chosen = words.where((part > share) & (surprise > math.log(max(words.count(), 1) / by_chance)))
    return [r[0] for r in chosen.select(F.hex("word").alias("word")).orderBy("word").collect()]


def _counted(texts: DataFrame, words: list[str]) -> DataFrame:
    """``texts`` with ``terms`` and ``counts`` (numbers of the known words and how often they occur) in place of ``text``."""
    others = [f for f in texts.schema if f.name != "text"]
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([*others, T.StructField("terms", numbers), T.StructField("counts", numbers)])
    known = {bytes.fromhex(w): i for i, w in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(Counter(known[w] for w in words_of(text.as_py()) if w in known).items()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others],
                 *[pa.array([[x[i] for x in counts] for counts in found], pa.list_(pa.int32())) for i in (0, 1)]], names=schema.names,
            )

    return texts.mapInArrow(run, schema)


def _rising(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: points of the rising curve that best fits ``toxic`` (0 or 1) over ``votes``."""
    pools: list[list[float]] = []  # weight, toxic weight, weighted votes
    for v in np.unique(votes):
        at = votes == v
        weight = float(weights[at].sum())
        pools.append([weight, float(weights[at] @ toxic[at]), weight * float(v)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    weight, held, summed = np.array(pools).T
    return summed / weight, held / weight


@dataclass
class _Voters:
    """Labelled profiles, and what their votes are worth."""

    index: BlockMaxIndex
    keys: list  # by profile: one of its examples
    held: np.ndarray  # by profile: number of clean and of toxic examples
    silent: np.ndarray  # the same for examples without any term
    worth: np.ndarray  # by label: how many labelled texts an example stands for
    own: dict[int, list[int]]  # by digest of a text: labels it has as an example
    place: dict[Counts, int]
    neighbours: int
    prior: float
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def __post_init__(self) -> None:
        self.near = lru_cache(1 << 16)(lambda counts: self.index.nearest(counts, self.neighbours + 1))

    def __reduce__(self):
        return _Voters, tuple(getattr(self, f) for f in self.__dataclass_fields__)

    def vote(self, counts: Counts, own: Sequence[int]) -> tuple[float, list[tuple[int, np.ndarray, float]]]:
        """Toxic share of the votes, and the profiles that voted; the text's ``own`` labels don't count."""
        mine = np.bincount(own, minlength=2)
        place = self.place.get(counts, -1)
        silent = (self.silent - (0 if counts else mine)) * self.worth
        near = [(i, self.held[i] - (mine if i == place else 0), s) for s, i in (self.near(counts) if counts else ())]
        near = [x for x in near if x[1].any()][: self.neighbours]
        votes = sum((s * held * self.worth for _, held, s in near), np.zeros(2))
        share = silent[1] / silent.sum() if silent.any() else 0.0
        return float((votes[1] + self.prior * share) / (votes.sum() + self.prior)), near

    def calibrate(self, examples: list[tuple[Counts, int]]) -> None:
        """Fit the curve from votes to probabilities on ``examples``, each judged without its own label."""
        if examples:
            kinds = Counter(examples)
            votes = np.array([self.vote(counts, [label])[0] for counts, label in kinds]).round(9)
            labels = np.array([label for _, label in kinds])
            self.curve = _rising(votes, labels, self.worth[labels] * np.array(list(kinds.values())))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    neighbours: int = 10,
    examples: int = 4096,
    by_chance: float = 1.0,
    prior: float = 0.1,
) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1 by its nearest labelled examples.

    ``labels`` has two columns: a key of ``docs`` and 1 for toxic or 0 for not;
    rows with other or null values are ignored.  Up to ``examples`` texts of
    each label, chosen by a hash of their key and counted once however often
    they were copied, give the vocabulary and the index.  ``by_chance`` is how
    many words may enter the vocabulary by mere chance.  Inverse document
    frequencies come from all of ``docs``.

    Returns the key, ``score`` and ``evidence``: for each neighbour the key of
    one example, how many ``toxic`` and ``clean`` examples are just like it, and
    its similarity.  A text's own label, and those of its copies, never count
    for its score.  A text without any telling word, an empty or a null one
    included, is scored by the examples that have none either (0 without
    examples); they also steady votes from afar, weighted by ``prior``.  Every
    row is scored by itself, repeated ones too.
    """
    key, label = labels.columns
    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label IN (0, 1) AND key IS NOT NULL")
    sizes = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = [usable.where(F.col("label") == v).orderBy(F.xxhash64("key"), "key").limit(examples) for v in (0, 1)]
    chosen = stored(chosen[0].union(chosen[1]), "chosen-labels")
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    labelled = texts.join(F.broadcast(chosen), "key").dropDuplicates(["label", "digest"])

    words = _telling_words(labelled, by_chance)
    known = stored(_counted(texts, words), "telling-words")
    held = {r.term: r["count"] for r in known.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    total = known.count()
    idf = np.array([math.log((total + 1) / (held.get(i, 0) + 1)) + 1 for i in range(len(words))])

    found = known.join(F.broadcast(chosen), "key").groupBy("label", "digest").agg(F.min_by(F.struct("key", "terms", "counts"), "key").alias("x"))
    rows = [(tuple(zip(r.x.terms, r.x.counts)), r.label, r.x.key, r.digest) for r in found.collect()]
    rows.sort(key=lambda r: (r[0], r[2], r[1]))
    profiles = sorted({counts for counts, *_ in rows if counts})
    place = {counts: i for i, counts in enumerate(profiles)}
    keys, of_profile, silent = [None] * len(profiles), np.zeros((len(profiles), 2), np.int64), np.zeros(2, np.int64)
    own: dict[int, list[int]] = {}
    for counts, mark, example, digest in rows:
        own.setdefault(digest, []).append(mark)
        if counts:
            of_profile[place[counts], mark] += 1
            keys[place[counts]] = example if keys[place[counts]] is None else keys[place[counts]]
        else:
            silent[mark] += 1
    in_all = silent + of_profile.sum(axis=0)
    worth = np.array([sizes.get(v, 0) / max(int(in_all[v]), 1) for v in (0, 1)])
    voters = _Voters(BlockMaxIndex.build(idf, profiles), keys, of_profile, silent, worth, own, place, neighbours, prior)
    voters.calibrate([(counts, mark) for counts, mark, *_ in rows])
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    neighbour = T.StructType([
        T.StructField("key", labels.schema[0].dataType), T.StructField("toxic", T.LongType()),
        T.StructField("clean", T.LongType()), T.StructField("similarity", T.DoubleType()),
    ])
    id_field = T.StructField(id_col, known.schema["key"].dataType)
    schema = T.StructType([id_field, T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(neighbour))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = shared.value
        for batch in batches:
            votes, evidence = [], []
            for digest, terms, counts in zip(*(batch.column(c).to_pylist() for c in ("digest", "terms", "counts"))):
                vote, near = voters.vote(tuple(zip(terms, counts)), voters.own.get(digest, ()))
                votes.append(round(vote, 9))
                evidence.append([{"key": voters.keys[i], "toxic": int(n[1]), "clean": int(n[0]), "similarity": s} for i, n, s in near])
            scores = np.interp(np.array(votes, dtype=np.float64), *voters.curve)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores, pa.float64()), pa.array(evidence, to_arrow_type(schema[2].dataType))], names=schema.names,
            )

    return known.mapInArrow(score, schema)
