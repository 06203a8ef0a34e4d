"""Exact duplicates by a cuckoo-filter index of the live documents' digests.

The index is dealt into shards by digest.  A shard has buckets of four slots.
Each slot holds a 16-bit fingerprint, the filter, and beside it the full digest
with what is known of its documents.  A digest can only lie in two buckets, so
a lookup compares eight fingerprints.  If none agrees the text is new; if one
does, the stored digest decides.  Unlike a Bloom filter, this one can forget:
deleting a digest frees its slot.  A shard that overflows doubles its buckets
and enters its stored digests again.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

SLOTS = 4
MOVES = 200  # evictions in a row before a shard grows


class CuckooShard:
    """Digests with their newest document and their number of copies."""

    def __init__(self, buckets: int = 16):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = array("H", bytes(2 * SLOTS * buckets))  # zero: free
        self.entries: list[dict | None] = [None] * (SLOTS * buckets)
        self.victim = 0

    @classmethod
    def load(cls, marks: bytes, entries: list[dict]) -> CuckooShard:
        """The shard that ``marks`` and ``entries``, in slot order, were saved from."""
        shard = cls(len(marks) // (2 * SLOTS))
        shard.marks = array("H", marks)
        rest = iter(entries)
        shard.entries = [next(rest) if mark else None for mark in shard.marks]
        return shard

    def live(self) -> list[dict]:
        return [e for e in self.entries if e is not None]

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        """(fingerprint, its two buckets)"""
        mark = int.from_bytes(digest[:2], "little") or 1
        bucket = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, bucket, self._other(bucket, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int | None:
        """The slot of a live digest.  Only fingerprints that agree are verified."""
        mark, *buckets = self._place(digest)
        for bucket in buckets:
            for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
                if self.marks[slot] == mark and self.entries[slot]["digest"] == digest:
                    return slot
        return None

    def add(self, digest: bytes, newest, copies: int) -> None:
        """Count ``copies`` more of a text; the largest key is its newest document."""
        slot = self.find(digest)
        if slot is None:
            self._enter({"digest": digest, "newest": newest, "copies": copies})
            return
        entry = self.entries[slot]
        entry["copies"] += copies
        if entry["newest"] is None or newest is not None and newest > entry["newest"]:
            entry["newest"] = newest

    def delete(self, digest: bytes) -> None:
        slot = self.find(digest)
        if slot is not None:
            self.marks[slot], self.entries[slot] = 0, None

    def _enter(self, entry: dict) -> None:
        mark, bucket, other = self._place(entry["digest"])
        for home in (bucket, other):
            for slot in range(SLOTS * home, SLOTS * (home + 1)):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
        for _ in range(MOVES):
            self.victim = (self.victim + 1) % SLOTS
            slot = SLOTS * bucket + self.victim
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, mark)
            for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
        known = [*self.live(), entry]
        self._clear(2 * (self.mask + 1))
        for e in known:
            self._enter(e)


def text_digests(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, ``digest``): the SHA-256 of each whole text, null being an empty one."""
    return docs.select(id_col, F.unhex(F.sha2(F.coalesce(text_col, F.lit("")).cast("binary"), 256)).alias("digest"))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest of a batch, so that a text with very many copies stays small."""
    for batch in batches:
        summed = pa.Table.from_batches([batch]).group_by(["digest", "shard"]).aggregate([("newest", "max"), ("copies", "sum")])
        yield from summed.select(["digest", "shard", "newest_max", "copies_sum"]).rename_columns(batch.schema.names).to_batches()


def new_index(digests: DataFrame, *, shard_rows: int = 100_000) -> DataFrame:
    """An empty index with room for ``digests``: one row for each shard."""
    spark = digests.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(digests.count() / shard_rows))
    kind = digests.schema[0].dataType.simpleString()
    return spark.range(shards).select(
        F.col("id").cast("int").alias("shard"), F.lit(bytes(2 * SLOTS * 16)).alias("marks"),
        F.array().cast(f"array<struct<digest: binary, newest: {kind}, copies: bigint>>").alias("entries"),
    )


def update_index(index: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The index without the digests in ``deleted`` and then with those in ``added``, written anew.

    ``added`` and ``deleted`` have a key and a ``digest`` (see :func:`text_digests`).
    Deleting forgets a text with all its copies; deleting an unknown one changes nothing.
    """
    shards = index.count()
    kind = next(f.dataType for f in index.schema["entries"].dataType.elementType if f.name == "newest").simpleString()
    keyed = lambda df, copies: df.select(
        "digest", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"),
        F.col(df.columns[0]).cast(kind).alias("newest"), F.lit(copies).cast("long").alias("copies"),
    ).mapInArrow(_combined, f"digest binary, shard int, newest {kind}, copies long")
    parts = [keyed(df, copies) for df, copies in ((deleted, 0), (added, 1)) if df is not None]
    changes = parts[0] if len(parts) == 1 else parts[0].union(parts[1])

    def change(state: pa.Table, rows: pa.Table) -> pa.Table:
        old = state.to_pylist()[0]
        shard = CuckooShard.load(old["marks"], old["entries"])
        gone = pc.equal(rows["copies"], 0)
        for digest in rows.filter(gone)["digest"].to_pylist():
            shard.delete(digest)
        new = rows.filter(pc.invert(gone))
        for digest, newest, copies in zip(*(new[c].to_pylist() for c in ("digest", "newest", "copies"))):
            shard.add(digest, newest, copies)
        return pa.Table.from_pylist([{"shard": old["shard"], "marks": shard.marks.tobytes(), "entries": shard.live()}], schema=state.schema)

    changed = index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, index.schema)
    return stored(changed, "digest-index")


def find_copies(index: DataFrame, digests: DataFrame) -> DataFrame:
    """``digests`` with ``newest`` and ``copies`` of each text, null where it is not live."""
    # Written first, so that Spark knows its size and can broadcast it or split the rows of a text with very many copies.
    live = stored(index.select(F.inline("entries")), "live-digests")
    return digests.join(live, "digest", "left").select(*digests.columns, "newest", "copies")


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of equal texts.

    Returns the key, ``digest``, ``newest``, the largest key of the group, and
    ``copies``, its number of rows.  Texts are equal if every character is; null
    counts as empty.  A row without a key counts as a copy but is never the newest,
    unless no row of its group has a key.  Rows with equal keys and texts are
    copies of each other that share a key.  An empty table gives an empty result.
    """
    digests = stored(text_digests(docs, id_col=id_col, text_col=text_col), "text-digests")
    return find_copies(update_index(new_index(digests), digests), digests)
