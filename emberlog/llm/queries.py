"""One job for each corpus operator over the tables of a data folder.

Each takes (spark, data_dir) and reads ``documents``, ``embeddings``,
``pages``, ``benchmark`` or ``labels`` there.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.llm.decontamination import find_benchmark_passages
from emberlog.llm.exact_dedup import exact_duplicates
from emberlog.llm.line_dedup import drop_repeated_runs
from emberlog.llm.packing import pack_documents
from emberlog.llm.personal_data import KINDS, find_personal_data
from emberlog.llm.simhash import near_duplicates
from emberlog.llm.storage import new_path
from emberlog.llm.suffix_tree_lm import score_documents
from emberlog.llm.tokens import ids_crc32, read_token_table, write_token_table
from emberlog.llm.toxicity import score_toxicity
from emberlog.llm.url_rules import judge_urls
from emberlog.llm.vector_search import top_by_inner_product
from emberlog.sources.tables import read_table

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(key: str, divisor: int) -> Column:
    """A key's fixed fold: crc32 of its digits modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches for every hundredth vector, among all others."""
    return top_by_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without later copies of repeated line runs, and how many lines went."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0).select("doc_id", "toxic")
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address.

    A page stands for the document whose number its path ends with, and that
    document's labels say whether it was worth keeping.
    """
    pages = read_table(spark, data_dir, "pages")
    poor = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    labels = read_table(spark, data_dir, "labels").select("doc_id", poor.alias("blocked"))
    number = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?([0-9]+)[^0-9/?#]*/?(?:[?#]|$)", 1).try_cast("long")
    known = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "blocked")
    judged = judge_urls(pages, URL_RULES, known)
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, read the files back and digest them."""
    path = new_path(spark, "token-table")
    write_token_table(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base, more = KINDS[:4], KINDS[4:]

    def joined(kinds) -> Column:
        ranked = [
            F.transform(k.name, lambda s, i=i: F.struct(s["start"].alias("start"), F.lit(i).alias("i"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
            for i, k in enumerate(kinds)
        ]
        return F.array_join(F.transform(F.array_sort(F.concat(*ranked)), lambda s: s["text"]), ",")

    return found.select(
        "doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in base],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined([*base, *more]).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under models of the documents outside the held-out fold."""
    held_out = _remainder("doc_id", 7) == 2
    scored = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document lies where in sequences of 1,024 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=0, length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, of which the newest document stays."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.col("newest").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("newest")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
