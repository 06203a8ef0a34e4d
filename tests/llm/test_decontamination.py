"""Benchmark passages against a lookup of every window in every text."""

from __future__ import annotations

import random
import re

from emberlog.llm.decontamination import find_benchmark_passages


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _search(docs, items, span=10):
    out = []
    for i, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, other in items:
            theirs = _words(other)
            n = min(span, len(theirs))
            windows = {tuple(theirs[a : a + n]) for a in range(len(theirs) - n + 1)} if n else set()
            at = [a for a in range(len(words) - n + 1) if tuple(words[a : a + n]) in windows]
            hit |= {a + j for a in at for j in range(n)}
            found |= {str(item)} if at else set()
        out.append((i, len(words), len(hit), sorted(found)))
    return out


def test_equals_looking_up_every_window(spark, documents):
    rng = random.Random(3)
    letters = "ab"
    text = lambda n: " ".join(rng.choices(letters, k=n))
    items = [(i, text(rng.choice([3, 8, 10, 11, 14, 25]))) for i in range(15)] + [(20, None), (21, "..."), (22, "Ünder the É-line"), (23, "ab " * 30)]
    rows = [(i, text(rng.randrange(60))) for i in range(60)]
    rows += [(i + 100, "lead, " + (items[i][1] or "").upper().replace(" ", "; ") + " tail") for i in range(15)]
    rows += [(200, None), (201, ""), (202, "x Ünder the É line"), (203, "ünder the é line"), (204, "ab " * 200)]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, word string")
    got = find_benchmark_passages(documents(rows), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == _search(rows, items)


def test_nine_words_are_not_a_passage(spark, documents):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    rows = [(1, "a " + " ".join(words[5:14]) + " b"), (2, "a " + " ".join(words[5:15]) + " b")]
    got = {r.doc_id: r.n_hit for r in find_benchmark_passages(documents(rows), benchmark).collect()}
    assert got == {1: 0, 2: 10}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(documents([(1, "a b")]), none).collect()] == [(1, 2, 0, [])]
    assert find_benchmark_passages(documents([]), none).count() == 0
