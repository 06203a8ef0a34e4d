"""Exact duplicates and the live index against plain dictionaries."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from emberlog.llm.exact_dedup import CuckooShard, exact_duplicates, find_copies, new_index, text_digests, update_index


def _digest(text):
    return hashlib.sha256((text or "").encode()).digest()


def _groups(rows):
    """[(key, digest, newest, copies)]"""
    keys = {}
    for i, text in rows:
        keys.setdefault(_digest(text), []).append(i)
    newest = {d: max((i for i in found if i is not None), default=None) for d, found in keys.items()}
    return sorted(((i, _digest(t), newest[_digest(t)], len(keys[_digest(t)])) for i, t in rows), key=str)


def _rows(df):
    return sorted(((r[0], bytes(r.digest), r.newest, r.copies) for r in df.collect()), key=str)


def test_equals_plain_groups(spark, documents):
    rows = [(i * 7 % 3001, f"text {i % 700}") for i in range(3000)] + [(i + 4000, "hot") for i in range(1500)]
    rows += [(None, "text 1"), (None, "only"), (None, "only"), (9000, None), (9001, ""), (9002, " "), (9003, "Hot"), rows[5]]
    rows += [(9100, "ä" * 300_000), (9101, "ä" * 300_000), (9102, "ä" * 299_999)]
    assert _rows(exact_duplicates(documents(rows))) == _groups(rows)


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_texts_come_and_go(spark, documents):
    first, second = [(i, f"t{i % 50}") for i in range(200)], [(i, f"t{i % 80}") for i in range(200, 300)]
    digests = lambda rows: text_digests(documents(rows))
    index = update_index(new_index(digests(first)), digests(first))
    gone = [(0, "t3"), (0, "t3"), (0, "t60"), (0, "never seen")]
    index = update_index(index, digests(second), deleted=digests(gone))
    kept = [r for r in first if r[1] != "t3"] + second
    assert _rows(find_copies(index, digests(kept))) == _groups(kept)
    index = update_index(index, deleted=digests(second))
    left = {t for _, t in kept} - {t for _, t in second}
    assert {bytes(r.digest) for r in index.select(F.inline("entries")).collect()} == {_digest(t) for t in left}
    assert find_copies(index, digests(second)).where("copies IS NOT NULL").isEmpty()


def test_shard_grows_and_frees_its_slots():
    """Digests that agree in their fingerprint and buckets are told apart by the stored ones."""
    rng, shard, known = random.Random(4), CuckooShard(), {}
    alike = [b"\x07" * 10 + bytes([i]) * 22 for i in range(6)]
    for step in range(20_000):
        digest = rng.choice(alike) if rng.random() < 0.1 else _digest(str(rng.randrange(6000)))
        if rng.random() < 0.4:
            shard.delete(digest)
            known.pop(digest, None)
        else:
            shard.add(digest, step, 1)
            known[digest] = (step, known.get(digest, (0, 0))[1] + 1)
        if step % 5000 == 4999:
            shard = CuckooShard.load(shard.marks.tobytes(), shard.live())
    assert {e["digest"]: (e["newest"], e["copies"]) for e in shard.live()} == known
    assert all(shard.find(d) is not None for d in known)
    assert sum(map(bool, shard.marks)) == len(known)
    assert len(shard.marks) < 4 * len(known)
