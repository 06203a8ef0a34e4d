"""Clean a document corpus and pack it into training sequences.

Each stage takes (spark, docs, data_dir), works on everything the stage before
it kept, and returns what it keeps.  All but the last return the columns of
``documents``.  :func:`run` writes each result to the shared folder and reads
it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.llm.decontamination import find_benchmark_passages
from emberlog.llm.line_dedup import drop_repeated_runs
from emberlog.llm.packing import pack_documents
from emberlog.llm.queries import tokenizer_file
from emberlog.llm.simhash import near_duplicates
from emberlog.llm.storage import stored
from emberlog.llm.toxicity import score_toxicity
from emberlog.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the keys in ``rejected``; rows without a key stay."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels").select("doc_id", "toxic"))
    return _without(docs, scored.where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without later copies of passages of fifty words or more."""
    kept = drop_repeated_runs(docs).drop("deleted_lines")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    return _without(docs, near_duplicates(docs, shingle=3, distance=2).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with their ids."""
    return pack_documents(docs, tokenizer_file(), end_id=0, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
