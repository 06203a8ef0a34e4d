"""Nearest labelled examples: exact search, and accuracy on texts that were not learnt from."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from emberlog.llm.toxicity import BlockMaxIndex, _rising, score_toxicity


def test_index_equals_a_full_scan_and_skips_blocks():
    rng = random.Random(2)
    idf = np.array([1 + rng.random() for _ in range(60)])
    draw = lambda: Counter(rng.choices(range(60), weights=range(60, 0, -1), k=rng.randrange(1, 12)))
    profiles = sorted({tuple(sorted(draw().items())) for _ in range(2000)})
    index = BlockMaxIndex.build(idf, profiles, block=16)

    def unit(counts):
        v = np.zeros(len(idf))
        for t, n in counts:
            v[t] = (1 + math.log(n)) * idf[t]
        return v / (np.linalg.norm(v) or 1)

    matrix = np.array([unit(t) for t in profiles])
    blocks = -(-len(profiles) // 16)
    for query in [*profiles[::20], *(tuple(sorted(draw().items())) for _ in range(40))]:
        scores = (matrix @ unit(query)).round(12)
        want = [(scores[i], i) for i in np.argsort(-scores, kind="stable")[:7] if scores[i] > 0]
        got = index.nearest(query, 7)
        assert np.allclose([s for s, _ in got], [s for s, _ in want])
        assert np.allclose([scores[i] for _, i in got], [s for s, _ in want])
    asked = len(profiles[::20]) + 40
    assert index.blocks_read < 0.7 * asked * blocks
    assert index.nearest((), 7) == []


def test_calibration_rises_and_fits():
    votes, toxic = np.array([0.1, 0.2, 0.3, 0.6, 0.7, 0.9]), np.array([0, 1, 0, 0, 1, 1])
    at, share = _rising(votes, toxic, np.ones(6))
    assert np.allclose(at, [0.1, 1.1 / 3, 0.8]) and np.allclose(share, [0, 1 / 3, 1])


def _corpus(n):
    """Made-up texts: the toxic ones hold a few invented insults."""
    rng = random.Random(4)
    plain, insults = [f"word{i}" for i in range(300)], [f"insult{i}" for i in range(12)]
    for i in range(n):
        toxic = i % 4 == 0
        yield i, " ".join([*rng.choices(plain, k=40), *rng.choices(insults, k=4 if toxic else 0)]), int(toxic)


def test_accuracy_on_held_out_texts(spark, documents):
    rows = list(_corpus(800))
    odd = [(900, None), (901, ""), (902, "!!"), (None, rows[0][1]), (904, rows[0][1] * 300), rows[4][:2]]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(3, None), (None, 1), (950, 1), (6, 9)], "doc_id long, toxic int")
    got = score_toxicity(documents([r[:2] for r in rows] + odd), labels).collect()
    assert len(got) == 806 and all(0 <= r.score <= 1 for r in got)
    said = {r.doc_id: r.score >= 0.5 for r in got}
    assert np.mean([said[i] == bool(y) for i, _, y in rows if i % 5 == 0]) > 0.98
    assert said[904] and said[None] and not (said[900] or said[901] or said[902])


def test_insults_of_a_small_language(spark, documents):
    """Made-up insults that only five examples hold are found among many examples of another language."""
    rng = random.Random(5)
    rare = lambda i, extra: (i, " ".join([*(f"mot{rng.randrange(60)}" for _ in range(30)), *extra]))
    rows = [r[:2] for r in _corpus(800)] + [rare(i, ["injure1", "injure2", "injure3"] if i % 8 == 0 else []) for i in range(1000, 1040)]
    labels = [(i, y) for i, _, y in _corpus(800)] + [(i, int(i % 8 == 0)) for i in range(1000, 1040)]
    asked = [rare(2000, ["injure1", "injure2"]), rare(2001, [])]
    got = score_toxicity(documents(rows + asked), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {r.doc_id: r.score >= 0.5 for r in got.where("doc_id >= 2000").collect()} == {2000: True, 2001: False}


def test_different_examples_with_a_common_passage_all_count(spark, documents):
    """Only whole copies are one example; made-up texts that share a passage are not."""
    passage = " ".join(f"notice{i}" for i in range(40))
    rows = [(i, f"{passage} fine{i} fine{i + 1}") for i in range(1, 9)] + [(i, f"{passage} insult{i} insult9") for i in range(11, 19)]
    labels = spark.createDataFrame([(i, int(i > 10)) for i, _ in [*rows, (30, "")]], "doc_id long, toxic int")
    got = score_toxicity(documents([*rows, (30, rows[-1][1]), (20, "you insult9")]), labels).where("doc_id = 20").first()
    assert [(e.toxic, e.clean) for e in got.evidence] == [(8, 0)] and got.score > 0.9


def test_own_label_never_counts(spark, documents):
    """Changing the label of one made-up text changes neither its own score nor that of its copy."""
    rows = [r[:2] for r in _corpus(400)]
    marks = {i: y for i, _, y in _corpus(400)}

    def scores(mark):
        labels = spark.createDataFrame([*((i, y) for i, y in marks.items() if i != 8), (8, mark)], "doc_id long, toxic int")
        got = score_toxicity(documents([*rows, (1000, rows[8][1])]), labels).where("doc_id IN (8, 1000)").collect()
        return {r.doc_id: r.score >= 0.5 for r in got}

    assert scores(0) == scores(1) == {8: True, 1000: True}


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(documents([(1, "a")]), none).collect()] == [0.0]
    assert score_toxicity(documents([]), none).count() == 0
