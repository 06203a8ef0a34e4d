"""Fingerprints and groups against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from emberlog.llm.components import connected_components
from emberlog.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def _slow_fingerprint(text, shingle=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, near):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_of_odd_texts():
    for text in ["", " \t\n", "One", "a B\u00a0c\vd", "É é ß x y", "a b a b a b a b", "w " * 3000 + "end"]:
        assert fingerprint(text.encode(), 3) & (1 << 64) - 1 == _slow_fingerprint(text)


@pytest.mark.parametrize("joined", [2, 24])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_what_all_pairs_connect(spark, distance, joined):
    """With ``joined`` at 2, most groups of blocks take the way for crowded ones."""
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(12)} | {0}
    for p in list(prints):
        for _ in range(14):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(zip(signed, range(len(prints)))), "simhash long, rep long")
    got = {r.node: r.component for r in connected_components(fingerprint_links(table, distance=distance, joined=joined)).collect()}
    want = _groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {n: got.get(n, n) for n in want} == want


def test_groups_of_documents(documents):
    long = " ".join(f"word{i % 97} x{i}" for i in range(3000))
    rows = [(5, long), (3, long + " more"), (9, "something else entirely here"), (7, None), (8, " "), (4, "Something ELSE entirely here"), (4, "Something ELSE entirely here")]
    got = near_duplicates(documents([*rows, (None, "alone with no key")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(3, 3), (4, 4), (4, 4), (5, 3), (7, 7), (8, 7), (9, 4)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_duplicates(documents([])).count() == 0


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(200)] + [(300, 301), (5, 5), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 0), 301: 300}
