from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of (doc_id, text) with extra columns whose names the operators use themselves."""

    def build(rows):
        schema = "doc_id long, text string, id long, words string, n int, part int, label int, prints string"
        return spark.createDataFrame([(i, t, 7, "x", 1, 2, 1, "y") for i, t in rows], schema)

    return build
