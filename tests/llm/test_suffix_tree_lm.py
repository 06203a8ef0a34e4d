"""Suffix tree scores: exact counts, probabilities that add up, and gain over single words."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberlog.llm.suffix_tree_lm import score_documents
from emberlog.session import shared_dir

SMALL = {"divergence": 3.0}


def _texts(n):
    """Made-up sentences in which each word mostly decides the next."""
    rng = random.Random(6)
    for i in range(n):
        at, words = rng.randrange(20), []
        for _ in range(rng.randrange(3, 40)):
            at = (at * 3 + 1) % 20 if rng.random() < 0.8 else rng.randrange(20)
            words.append(f"W{at}")
        yield i, " ".join([*words, f"rare{i}"] if i % 3 == 0 else words)


def test_counts_base_and_gain(documents):
    rows = [*_texts(400), (500, None), (501, ""), (502, "never seen words"), (503, "W1 " * 5000), (None, "W1 W2")]
    got = score_documents(documents(rows), F.col("doc_id") % 4 != 0, **SMALL).collect()
    tokens = lambda t: [*(t or "").lower().split(), "\n"]
    seen = Counter(w for i, t in rows if i is not None and i % 4 for w in tokens(t))
    total = seen.total()
    by = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for i, text in rows:
        words, r = tokens(text), by[i]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(base)
    held_out = [by[i] for i, _ in rows[:400] if i % 4 == 0]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_next_word_probabilities_add_up_to_one(documents):
    """After any beginning, all next tokens and one unseen word share a probability of at most one."""
    rows = list(_texts(300))
    words = sorted({w.lower() for _, t in rows for w in t.split()})
    asked, beginnings = [], ["", "w1", "w4 w13", "w1 w4 w13"]
    for b, start in enumerate(beginnings):
        # The end follows each text, so a text's score less that of its end is what the words take.
        asked += [(1000 * (b + 1) + n, f"{start} {w}".strip()) for n, w in enumerate([*words, "unheard"])]
    got = {r.doc_id: r.score for r in score_documents(documents(rows + asked), F.col("doc_id") < 1000, **SMALL).collect()}
    short = {t: got[i] for i, t in asked}
    # P(text, end) over all one-word texts is below one, and so it is for each longer beginning.
    for start in beginnings:
        assert sum(10 ** short[f"{start} {w}".strip()] for w in [*words, "unheard"]) <= 1.0


def test_without_training_or_documents(documents):
    got = score_documents(documents([(1, "a b")]), F.lit(False)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (3, 0, 0) and math.isfinite(got.score)
    assert score_documents(documents([]), F.lit(True)).count() == 0


def test_rare_pairs_count_in_a_large_vocabulary(documents):
    """A pair seen only a few times among thousands of words is learnt, and scored by its exact counts."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(30))) for i in range(1, 1000)]
    rows += [(i, "polar bear") for i in range(1001, 1007)] + [(2000, "polar bear")]
    got = {r.doc_id: r for r in score_documents(documents(rows), F.col("doc_id") < 2000).collect()}[2000]
    seen = Counter(w for i, t in rows if i < 2000 for w in [*t.split(), "\n"])
    total, once = seen.total(), sum(n == 1 for n in seen.values())
    alone = lambda w: seen[w] * (1 - max(once, 1) / (total + 1)) / total
    bear, end = (6 + 5 * alone("bear")) / (6 + 5), (6 + 5 * alone("\n")) / (6 + 5)
    # Two words before the end predict no better than one, so they are no state.
    assert got.score == pytest.approx(math.log10(alone("polar") * bear * end))


def test_only_the_last_blocks_stay_on_disk(spark, documents):
    stored = lambda: set(Path(shared_dir(spark).removeprefix("file:")).glob("word-blocks-*"))
    before = stored()
    scores = score_documents(documents(_texts(50)), F.lit(True), **SMALL)
    assert scores.count() == 50 and len(stored() - before) == 1
