"""Delete repeated runs of lines, keeping their first copy.

Lines are numbered through the whole corpus and equal lines get equal ranks.
Prefix doubling then ranks every suffix of every document by its first 2, 4,
8, ... lines: the rank of 2n lines is that of a pair of ranks for n lines.
Suffixes with equal ranks form an interval of the suffix array whose common
prefix has at least that many lines.  A rank is the place of the first suffix
in its interval, so a later copy knows itself by a rank below its own place.

A run counts when it has a minimum number of words.  Each such run is covered
by stretches of just enough words that begin or end at one of its lines, and a
stretch of n lines is known by the ranks of its first and its last 2^k lines
with 2^k <= n.  Doubling so ends at that many lines, however long the copies are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.bitmap import with_chance
from emberlog.llm.storage import stored


def _ranks(rows: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """(keys, ``rank``) for all keys that several rows share: the first place that has them."""
    several = rows.dropna(subset=keys).groupBy(*keys).agg(F.min("place").alias(rank), F.count("*").alias("copies")).where("copies > 1")
    return stored(several.drop("copies"), "line-ranks")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All lines with words, in order: document, place in the corpus, words before and up to the end."""
    words = F.regexp_count("line", F.lit(r"\S+"))
    lines = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
        .select("id", "version", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), words.alias("words"))
        .where("words > 0")
    )
    # A document lies in one range, so repeats go, and lines are numbered and summed, without another shuffle.
    ranges = stored(lines, "lines").repartitionByRange("id").dropDuplicates(["id", "version", "at"])
    # Numbers from monotonically_increasing_id have no gaps within a partition.
    placed = ranges.sortWithinPartitions("id", "version", "at").withColumn("place", F.monotonically_increasing_id())
    doc = Window.partitionBy("id", "version")
    upto = F.sum("words").over(doc.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("doc", F.min("place").over(doc)).withColumn("upto", upto).withColumn("before", upto - F.col("words"))


def later_copies(docs: DataFrame, *, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to delete: (``id``, ``version`` of the text, ``deleted`` line numbers from 0, in order)."""
    lines = stored(_lines(docs, id_col, text_col), "numbered-lines")
    repeated = _ranks(lines, ["h1", "h2"], "rank0")
    found = with_chance(lines, repeated, "h1", "h2").where("__chance").join(repeated, ["h1", "h2"]).select("doc", "place", "before", "upto", "rank0")
    # All lines of a repeated run are repeated, so only unbroken stretches of those go on, each like a document.
    found = found.withColumn("doc", F.col("place") - F.row_number().over(Window.partitionBy("doc").orderBy("place")))
    whole = Window.partitionBy("doc")
    found = found.withColumn("words", F.max("upto").over(whole) - F.min("before").over(whole))
    ranked, top = stored(found.where(F.col("words") >= min_words).drop("words"), "ranks"), 0
    order = whole.orderBy("place")
    while 2 ** (top + 1) <= min_words:
        pairs = ranked.withColumn("a", F.col(f"rank{top}")).withColumn("b", F.lead(f"rank{top}", 2**top).over(order))
        ranks = _ranks(pairs, ["a", "b"], f"rank{top + 1}")
        if ranks.isEmpty():
            break
        ranked, top = stored(pairs.join(ranks, ["a", "b"], "left").drop("a", "b"), "ranks"), top + 1

    # By line: ranks of the 2^k lines that begin there, and of those that end there.
    begins = [F.col(f"rank{k}") for k in range(top + 1)]
    both = ranked.select("*", *[F.lag(f"rank{k}", 2**k - 1).over(order).alias(f"ends{k}") for k in range(top + 1)])
    ends = [F.col(f"ends{k}") for k in range(top + 1)]
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("upto").rangeBetween(1 - min_words, 0)
    forward = both.select(
        F.col("place").alias("start"), (F.max("place").over(ahead) - F.col("place") + 1).alias("n"),
        (F.max("upto").over(ahead) - F.col("before")).alias("words"),
        F.array(*begins).alias("first"), F.array(*[F.last(c).over(ahead) for c in ends]).alias("last"),
    )
    backward = both.select(
        F.min("place").over(back).alias("start"), (F.col("place") - F.min("place").over(back) + 1).alias("n"),
        (F.col("upto") - F.min("before").over(back)).alias("words"),
        F.array(*[F.first(c).over(back) for c in begins]).alias("first"), F.array(*ends).alias("last"),
    )
    level = F.floor(F.log2("n")).cast("int")
    stretches = stored(
        forward.union(backward).where(F.col("words") >= min_words).where(level <= top)
        .select("start", "n", F.get("first", level).alias("a"), F.get("last", level).alias("b")).dropna().distinct()
        .withColumnRenamed("start", "place"),
        "stretches",
    )
    copies = stretches.join(_ranks(stretches, ["n", "a", "b"], "original"), ["n", "a", "b"])
    places = copies.where("original < place").select(F.explode(F.expr("sequence(place, place + n - 1)")).alias("place")).distinct()
    return lines.join(stored(places, "later-copies"), "place", "left_semi").groupBy("id", "version").agg(
        F.array_sort(F.collect_list("at")).alias("deleted")
    )


def drop_repeated_runs(docs: DataFrame, *, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the later copies of line runs of at least ``min_words`` words.

    The first copy by key (then by text, for rows that share a key) stays.
    Adds ``deleted_lines`` (or replaces it), how many lines went; all other columns
    are kept, and no row is dropped, so a later copy of a whole text becomes an empty one.
    Lines are equal if every character is; lines without words are never
    deleted and do not part a run.  Null texts stay null.  Rows equal in key and
    text count as one document and are edited alike.
    """
    copies = stored(later_copies(docs, min_words=min_words, id_col=id_col, text_col=text_col), "deleted-lines")
    copies = copies.select(F.struct("id", "version").alias("__of"), F.col("deleted").alias("__deleted"))
    whole = docs.withColumn("__of", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")))
    # Lines and cuts are columns of their own, so Spark computes them once per text and not once per piece.
    # Only texts that may lose lines are shuffled to meet them.
    whole = with_chance(whole, copies, "__of")
    met = whole.where("__chance").join(copies, "__of", "left")
    split = met.unionByName(whole.where("NOT __chance"), allowMissingColumns=True).withColumn("__lines", F.when(F.col("__deleted").isNotNull(), F.split(text_col, "\n")))
    split = split.withColumn("__cuts", F.concat(F.array(F.lit(-1)), "__deleted", F.array(F.size("__lines"))))
    cut = lambda i: F.get("__cuts", i)
    between = F.transform(F.sequence(F.lit(1), F.size("__deleted") + 1), lambda i: F.slice("__lines", cut(i - 1) + 2, cut(i) - cut(i - 1) - 1))
    kept = F.when(F.col("__deleted").isNull(), F.col(text_col)).otherwise(F.array_join(F.flatten(between), "\n"))
    return split.select(
        *[kept.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "deleted_lines"],
        F.coalesce(F.size("__deleted"), F.lit(0)).alias("deleted_lines"),
    )
