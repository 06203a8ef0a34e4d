"""Merkle manifest of a dataset, and proofs that rows are in it unchanged.

Every row is a leaf.  The leaves of a group form a tree in key order, each two
neighbours becoming the digest of their digests, and the groups' roots form one
more tree.  Nine levels are built at a time from pages of up to 512 neighbours.
A stored node names its parent, the top of its page, and holds its sibling at
each level between them, so that a leaf needs one join for every nine levels.

A recursive query proves all leaves at once: it goes from each leaf to the
parent until none is left, adds up the siblings met and folds the digest of the
row as it is now into a root.  That root is the manifest's only if the row is
what it was.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

LEVELS = 9
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
# How an index numbers rows: partition number and place within it.
PLACE_BITS = 33


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return _digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


# The digest at the top of a page, from one below and its siblings on the way.  A node
# at an odd place stands to the right of its sibling; the last of a level may have none.
FOLD = """aggregate({siblings}, struct({digest} AS d, {pos} AS at), (a, s) -> struct(
  unhex(sha2(if(a.at % 2 = 1, concat(lower(hex(s)), lower(hex(a.d))), concat(lower(hex(a.d)), lower(hex(s)))), 256)) AS d,
  a.at div 2 AS at), a -> a.d)"""


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``pos`` from 0 in each tree, and ``n``, the tree's number of leaves.

    Ranges of the whole order are numbered, so a tree may lie in many of them.
    ``place`` is a number that no other leaf has.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    placed = placed.withColumn("range", F.shiftright("place", PLACE_BITS))
    sizes = stored(placed.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("place").alias("first")), "merkle-ranges")
    before = F.expr("coalesce(sum(rows) OVER (PARTITION BY tree ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    starts = sizes.select("tree", "range", (before - F.col("first")).alias("shift"), F.expr("sum(rows) OVER (PARTITION BY tree)").alias("n"))
    return placed.join(starts, ["tree", "range"]).withColumn("pos", F.col("place") + F.col("shift")).drop("range", "shift")


def _pair_of(row: Column) -> Callable[[Column], Column]:
    """For a place above ``row``: the digest of the two nodes there, or of one if it is the last."""
    return lambda i: _digest(_text(F.get(row, 2 * i)), F.coalesce(_text(F.get(row, 2 * i + 1)), F.lit("")))


def _pages(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, n, pos, place, digest) of one level with ``siblings`` up to the top of their page.

    ``top`` is the place of the page's first node.
    """
    found = nodes.groupBy("tree", "n", F.shiftright("pos", LEVELS).alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "place", "digest"))).alias("members")
    ).withColumn("at0", F.col("members.digest"))
    alone = F.col("n") <= 2**LEVELS  # then the page's top is the tree's root, and levels end with a single node
    for k in range(LEVELS):
        below = F.col(f"at{k}")
        above = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int")), _pair_of(below))
        found = found.withColumn(f"at{k + 1}", F.when(~alone | (F.size(below) > 1), above))

    def siblings(pos: Column) -> Column:
        i = pos.bitwiseAND(F.lit(2**LEVELS - 1)).cast("int")
        levels = [
            F.when(F.col(f"at{k + 1}").isNotNull(), F.coalesce(F.get(F.col(f"at{k}"), F.shiftright(i, k).bitwiseXOR(F.lit(1))), F.lit(b"")))
            for k in range(LEVELS)
        ]
        return F.filter(F.array(*levels), lambda x: x.isNotNull())

    each = F.transform("members", lambda m: F.struct(
        m["pos"].alias("pos"), m["place"].alias("place"), m["digest"].alias("digest"), siblings(m["pos"]).alias("siblings"),
    ))
    return found.select("tree", "n", F.get("members.place", F.lit(0)).alias("top"), F.inline(each))


def _node(place: Column, step: int, roots: bool) -> Column:
    """The number of the node that is ``step`` pages up and whose first leaf has this place."""
    number = F.shiftleft(place, 4) + step
    return -1 - number if roots else number


def _tree_nodes(leaves: DataFrame, *, roots: bool = False) -> tuple[list[DataFrame], DataFrame]:
    """(nodes by level, tops as (tree, digest)) of the trees over ``leaves`` (tree, n, pos, place, digest).

    ``roots`` tells the tree over the groups' roots from those of groups.
    """
    levels, tops, rows = [], [], leaves.select("tree", "n", "pos", "place", "digest")
    largest = rows.agg(F.max("n")).first()[0] or 0
    while True:
        step = len(levels)
        nodes = stored(_pages(rows), "merkle-nodes")
        last = F.col("n") <= 2**LEVELS
        above = nodes.where(F.col("pos") % 2**LEVELS == 0).select(
            "tree", "n", F.shiftright("pos", LEVELS).alias("pos"), "place",
            F.expr(FOLD.format(siblings="siblings", digest="digest", pos="pos")).alias("digest"),
        )
        levels.append(nodes.select(
            "tree", "place", _node(F.col("place"), step, roots).alias("node"), "pos", "siblings",
            F.when(~last, _node(F.col("top"), step + 1, roots)).alias("parent"),
        ))
        tops.append(above.where(last).select("tree", "digest"))
        rows = above.where(~last).withColumn("n", F.ceil(F.col("n") / 2**LEVELS))
        largest = math.ceil(largest / 2**LEVELS)
        if largest <= 1:
            return levels, stored(reduce(DataFrame.union, tops), "merkle-roots")


@dataclass(frozen=True)
class Manifest:
    """A manifest's tables in the shared folder.

    * ``leaves``: ``row``, the columns given, ``tree`` (the group) and ``node``, the leaf's number;
    * ``nodes``: ``node``, ``pos`` in its level, ``siblings`` up to the ``parent``, which is null at the root;
    * ``groups``: ``tree``, ``subroot``, the digest of the group's tree, and ``root``, that of the whole.
    """

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame


def build_manifest(leaves: DataFrame, *, id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """The manifest of ``leaves``: rows with a key, a group and ``leaf``, the digest of the row.

    Groups follow each other by the bytes of their names, null first.  In a group,
    rows stand in key order, null first, then by digest; repeated rows are a
    leaf each.  A single leaf is its tree's root.  An empty table gives empty ones.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(id_col).alias("id"), F.col("leaf").alias("digest"), tree.alias("tree"))
    placed = stored(_numbered(stored(rows, "merkle-rows"), ["id", "digest"]), "merkle-numbered")
    levels, subroots = _tree_nodes(placed)
    ranked = stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]), "merkle-groups")
    upper, top = _tree_nodes(ranked, roots=True)
    top = top.first()
    # The last page of a group goes on to the top of the first page over all groups: one join less.
    over = upper[0].select("place", F.col("pos").alias("up"), F.col("siblings").alias("more"), F.col("parent").alias("above"))
    over = ranked.select(F.col("of").alias("tree"), "place").join(over, "place").drop("place")
    lower, columns = reduce(DataFrame.union, levels), ["node", "pos", "siblings", "parent"]
    ends = lower.where("parent IS NULL").join(over, "tree").select(
        "node", F.expr("pos + shiftleft(up, size(siblings))").alias("pos"), F.concat("siblings", "more").alias("siblings"), F.col("above").alias("parent")
    )
    nodes = reduce(DataFrame.union, [part.select(*columns) for part in (lower.where("parent IS NOT NULL"), ends, *upper[1:])])
    return Manifest(
        leaves=placed.select("row", "tree", _node(F.col("place"), 0, False).alias("node")),
        nodes=stored(nodes, "manifest-nodes"),
        groups=ranked.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.lit(top and bytes(top["digest"])).cast("binary").alias("root")),
    )


CLIMB = f"""
WITH RECURSIVE climb (row, tree, node, folded, proof) AS (
  SELECT row, tree, node, now, CAST('' AS BINARY) FROM {{leaves}}
  UNION ALL
  SELECT c.row, c.tree, n.parent, {FOLD.format(siblings="n.siblings", digest="c.folded", pos="n.pos")},
         aggregate(n.siblings, c.proof, (p, s) -> concat(p, s))
  FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT row, tree, folded, proof FROM climb WHERE node IS NULL
"""


def prove(manifest: Manifest, *, now_col: str = "leaf", keep: Sequence[str] = ("doc_id", "leaf")) -> DataFrame:
    """Climb from every leaf of a manifest to its root.

    ``now_col`` holds the digest of each row as it is now.  Returns the leaves'
    ``keep`` columns with ``subroot`` and ``root``, ``proof``, all siblings'
    digests on the way up, and ``folded``, the root that follows from them
    and the row.  It equals ``root`` if the row is what it was.
    """
    spark = manifest.nodes.sparkSession
    start = manifest.leaves.select(F.struct(*[f"row.{c}" for c in keep]).alias("row"), "tree", "node", F.col(f"row.{now_col}").alias("now"))
    # The limit counts rows, and there is one for every leaf and step.
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(CLIMB, leaves=start, nodes=manifest.nodes), "merkle-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, before)
    return climbed.join(manifest.groups, "tree").select("row.*", "subroot", "root", "proof", "folded")
