"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits belong together.  The
fingerprint is cut into blocks; two that differ in at most d bits agree on all
blocks but d, so candidates meet in a join on the agreeing blocks and their
distance is then counted.  A group of blocks shared by very many fingerprints
is not joined with itself: its members look up the fingerprints one bit away,
where any two within two bits of each other meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.llm.components import connected_components
from emberlog.llm.storage import stored


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as a signed number.

    A-Z are lower-cased, words are separated by ASCII white space, and each
    shingle counts as often as it occurs.  A text with fewer words is a single
    shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, ``simhash``) of every row; a null text is an empty one."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("simhash", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema)


def _blocks(distance: int, count: int) -> list[int]:
    """Bit masks, as signed numbers, of every choice of ``count - distance`` blocks."""
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, count - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, *, distance: int, blocks: int = 5, joined: int = 24) -> DataFrame:
    """Links (a, b) between representatives of fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct ``simhash`` values and their ``rep``.  The links
    connect exactly what all pairs would connect; groups of blocks with more
    than ``joined`` members go by their neighbours one bit away instead.
    """
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2 bits")
    masks = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_blocks(distance, blocks))
    ])
    keyed = prints.select("simhash", "rep", F.explode(masks).alias("k")).select("simhash", "rep", "k.i", "k.bits")
    sizes = stored(keyed.groupBy("i", "bits").agg(F.count("*").alias("n")).where("n > 1"), "block-sizes")
    shared = stored(keyed.join(sizes, ["i", "bits"]), "shared-blocks")

    small = shared.where(F.col("n") <= joined)
    other = small.select("i", "bits", F.col("simhash").alias("simhash2"), F.col("rep").alias("rep2"))
    pairs = (
        small.join(other, ["i", "bits"])
        .where("simhash < simhash2").where(F.bit_count(F.expr("simhash ^ simhash2")) <= distance)
        .select(F.col("rep").alias("a"), F.col("rep2").alias("b"))
    )

    # At most 65 fingerprints lie within one bit of any value, so these groups stay small.
    crowded = shared.where(F.col("n") > joined).select("simhash", "rep").distinct()
    ones = [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    near = crowded.select(
        F.struct("simhash", "rep").alias("x"),
        F.explode(F.array(F.col("simhash"), *[F.col("simhash").bitwiseXOR(F.lit(b)) for b in ones])).alias("near"),
    )
    met = near.groupBy("near").agg(F.collect_list("x").alias("xs")).where(F.size("xs") > 1)
    centre = F.element_at(F.filter("xs", lambda x: x["simhash"] == F.col("near")), 1) if distance == 1 else F.array_min("xs")
    met = met.where(F.exists("xs", lambda x: x["simhash"] == F.col("near"))) if distance == 1 else met
    stars = met.select(centre.alias("c"), F.explode("xs").alias("x")).select(
        F.col("c.rep").alias("a"), F.col("x.rep").alias("b")
    )
    return pairs.union(stars).where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, *, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns the key, ``simhash`` and ``component_id``: the smallest key that is
    reachable over fingerprints at most ``distance`` bits apart, the document's
    own included.  Texts without words share fingerprint zero and so a group.
    Rows with a null key keep it out of the choice; repeated rows fall together.
    """
    prints = stored(fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col), "simhash")
    classes = stored(prints.groupBy("simhash").agg(F.min(id_col).alias("rep")), "simhash-classes")
    components = connected_components(fingerprint_links(classes.where("rep IS NOT NULL"), distance=distance))
    groups = stored(
        classes.join(components, classes.rep == components.node, "left")
        .select("simhash", F.coalesce("component", "rep").alias("component_id")),
        "simhash-groups",
    )
    return prints.join(groups, "simhash").select(id_col, "simhash", "component_id")
