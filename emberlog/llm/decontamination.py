"""Find benchmark passages in documents by winnowed fingerprints.

Every text is a sequence of hashes of its k-word grams.  Of each window of w
neighbouring hashes only the smallest is kept, so texts shrink to a fraction,
yet two that share at least w + k - 1 words in a row always share a kept hash.
Documents meet the benchmark on those hashes; each meeting is then extended
word by word, and only spans that really agree count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored
from emberlog.llm.url_rules import ascii_lower


def words_of(text: Column) -> Column:
    """Words in lower case (A-Z only): ASCII letters and digits and everything beyond ASCII; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _upto(last: Column) -> Column:
    """1, 2, ... up to ``last``; nothing if that is below 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.expr("CAST(array() AS array<int>)"))


def _grams(words: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` words, in order."""
    return F.transform(_upto(F.size(words) - (k - 1)), lambda i: F.xxhash64(F.slice(words, i, k)))


def _with_prints(texts: DataFrame, words: str, *, gram: int, window: int, whole: Sequence[int] = ()) -> DataFrame:
    """Add ``prints``: the smallest hash of each window of grams, and every gram of the lengths in ``whole``.

    The grams are a column of their own, so Spark computes them once per row
    and not once per window.
    """
    grams = texts.withColumn("grams", _grams(F.col(words), gram))
    smallest = F.transform(_upto(F.size("grams") - (window - 1)), lambda i: F.array_min(F.slice("grams", i, window)))
    return grams.withColumn("prints", F.array_distinct(F.concat(smallest, *[_grams(F.col(words), n) for n in whole]))).drop("grams")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    span: int = 10,
    gram: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of every document occurs in the benchmark.

    Returns the key, ``n_words``, ``n_hit`` (words within any run of ``span``
    words that an item has too) and ``items``, the sorted distinct ids, as
    strings, of the items found.  An item of fewer words counts where all of it
    occurs; texts without words match nothing.  Rows equal in key and text give
    equal results; items that share an id count as one.
    """
    items = stored(
        benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("item_words"))
        .where(F.size("item_words") > 0), "benchmark-words",
    )
    # Items too short for the guarantee are looked up whole, at each length that occurs.
    short = sorted(r.n for r in items.select(F.size("item_words").alias("n")).where(F.col("n") < span).distinct().collect())
    size = {"gram": gram, "window": span - gram + 1}
    kept = F.when(F.size("item_words") < span, F.array(F.xxhash64("item_words"))).otherwise(F.col("prints"))
    item_prints = stored(_with_prints(items, "item_words", **size).select(F.explode(kept).alias("print")).distinct(), "benchmark-prints")

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), words_of(F.col(text_col)).alias("words"))
    printed = stored(
        _with_prints(rows, "words", whole=short, **size).select("id", "version", F.size("words").cast("long").alias("n_words"), "prints"),
        "document-prints",
    )

    # Documents that share a print: their words once more, and where each print stands.
    met = printed.select("id", "version", F.explode("prints").alias("print")).join(item_prints, "print")
    met = stored(met.groupBy("id", "version").agg(F.collect_set("print").alias("met")), "met-prints").withColumn("of", F.struct("id", "version"))
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")).alias("of"), text_col)
    suspects = stored(
        keyed.join(met.select("of", "met"), "of").dropDuplicates(["of"]).select("of", "met", words_of(F.col(text_col)).alias("words")), "suspects"
    )

    # A print at one place in the document and one in the item fixes how the two texts lie on each other.
    at = lambda words, n: F.transform(_grams(F.col(words), n), lambda h, i: F.struct(h.alias("print"), i.alias("at")))
    places = lambda words: F.explode(F.concat(*[at(words, n) for n in sorted({gram, *short})])).alias("p")
    in_docs = suspects.select("of", "met", places("words")).where(F.array_contains("met", F.col("p.print")))
    in_items = items.select("item", F.hash("item_words").alias("text"), places("item_words"))
    laid = stored(
        in_docs.select("of", "p.print", F.col("p.at").alias("doc_at"))
        .join(in_items.select("item", "text", "p.print", F.col("p.at").alias("item_at")).join(item_prints, "print", "left_semi"), "print")
        .select("of", "item", "text", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(),
        "laid-over",
    )
    sized = items.select("item", F.hash("item_words").alias("text"), "item_words")
    from_word, skipped = F.greatest(F.col("shift"), F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    pieces = (
        suspects.join(laid.join(sized, ["item", "text"]), "of")
        .select("of", "item", from_word.alias("from"), F.least(F.size("item_words"), F.lit(span)).alias("n"),
                F.slice("item_words", skipped + 1, F.size("item_words")).alias("theirs"),
                F.slice("words", from_word + 1, F.size("item_words")).alias("ours"))
    )
    same = lambda i: F.slice("ours", i, F.col("n")) == F.slice("theirs", i, F.col("n"))
    starts = F.filter(_upto(F.least(F.size("ours"), F.size("theirs")) - F.col("n") + 1), same)
    hit = F.flatten(F.transform(starts, lambda i: F.sequence(F.col("from") + i, F.col("from") + i + F.col("n") - 1)))
    found = stored(
        pieces.select("of", "item", F.array_distinct(hit).alias("hit")).where(F.size("hit") > 0)
        .groupBy("of").agg(F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")),
        "benchmark-hits",
    )
    none = F.expr("CAST(array() AS array<string>)")
    return printed.select(F.struct("id", "version").alias("of"), "n_words").join(found, "of", "left").select(
        F.col("of.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )
