"""Token tables and packed sequences: exact round trips."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberlog.llm import tokens
from emberlog.llm.packing import pack_documents
from emberlog.llm.tokens import ids_crc32, read_token_table, write_token_table

TEXTS = [
    "Hello, world", "", None, "  two  spaces \n\n\tand tabs\u00a0\u2003here ", "<|endoftext|> spelt out", "naïve Zürich 東京 🙂",
    "I'll we've 12,345.67 --- ...", "\x85a\x1cb\u200bc \u3000d", "word " * 3000, "Hello, world", " ", "\n", "a\r\n b",
]


@pytest.fixture(scope="module")
def ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_table_round_trip(spark, documents, tokenizer_file, ids, tmp_path):
    rows = [(i * 7 % 13, t) for i, t in enumerate(TEXTS)]
    path = str(tmp_path / "tokens")
    write_token_table(documents(rows).repartition(5), path, tokenizer_file, end_id=2)
    got = read_token_table(spark, path).withColumn("crc", ids_crc32("tokens")).orderBy("start").collect()
    start = 0
    for row, (i, text) in zip(got, sorted(rows), strict=True):
        want = [*ids(text), 2]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (i, start, len(want), want)
        assert row.crc == spark.range(1).select(F.crc32(F.lit(np.array(want, "<u4").tobytes()))).first()[0]
        start += len(want)


def test_packed_pieces_rebuild_every_document(documents, tokenizer_file, ids):
    rows = [*enumerate(TEXTS), (3, "same key"), (None, "no key")]
    got = pack_documents(documents(rows).repartition(4), tokenizer_file, end_id=0, length=64).orderBy("sequence_id", "offset").collect()
    for sequence, pieces in itertools.groupby(got, lambda r: r.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end == 64 or sequence == got[-1].sequence_id
    rebuilt, open_ = [], {}
    for piece in got:
        open_ = {"key": piece.doc_id, "ids": b""} if piece.start == 0 else open_
        assert (open_["key"], len(open_["ids"])) == (piece.doc_id, 4 * piece.start)
        open_["ids"] += piece.ids
        if len(open_["ids"]) == 4 * piece.doc_tokens:
            rebuilt.append((piece.doc_id, tuple(np.frombuffer(open_["ids"], "<u4").tolist())))
    order = lambda pairs: sorted(pairs, key=lambda p: (p[0] is None, p[0] or 0, p[1]))
    assert order(rebuilt) == order((i, (*ids(t), 0)) for i, t in rows)


def test_remembered_stretches_give_the_tokenizers_ids(tokenizer_file, ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 500)
    draw = random.Random(5)
    signs = [*" \t\n\x85\u00a0\u3000\x1c.,;:!?'-_()stdmB19é\u0301²一🙂\u200b", "'s", "'ll", "  ", "word", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(5000)]
    for text, found in zip(texts, tokens.Encoder(tokenizer_file).encode(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == ids(text), text


def test_no_documents(spark, documents, tokenizer_file, tmp_path):
    assert pack_documents(documents([]), tokenizer_file, end_id=0).count() == 0
    write_token_table(documents([]), str(tmp_path / "none"), tokenizer_file, end_id=2)
    assert read_token_table(spark, str(tmp_path / "none")).count() == 0
