"""Token ids of documents, and a Parquet format that keeps them.

One row per document: its key, the ids as a list column, their number, and
where they begin among all ids of the table.  Keys and positions rise slowly
and are delta encoded; ids repeat and are dictionary encoded.  Row groups and
pages have set sizes and page indexes, so a reader that wants a range of keys
or only the counts leaves the rest of the file alone.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as the tokenizer's split pattern sees it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A stretch of text that the split pattern never joins with its neighbours: a plain
# word before white space or a common mark, or whatever stands between white space.
_STRETCH = re.compile(
    f" ?[A-Za-z]++(?=[{_SPACE}.,;:!?])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# A stretch that is a single word to the split pattern, in letters that stand for themselves.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
# One Python worker remembers the stretches of its current and its previous period;
# a period ends once it has seen this many.
_REMEMBERED = 250_000

_encoders: dict[str, Encoder] = {}


class Encoder:
    """Byte-level BPE ids of texts, 4 little-endian bytes an id.

    Byte-level BPE splits a text at white space, and between letters and marks,
    before it merges anything, so the ids of a text are those of its stretches,
    one after another.  Common stretches stay remembered, which makes text
    several times cheaper.  Strings that spell a special token are ordinary text.
    Plain words need no splitting and go straight to the merge rules; the file
    must not add whole words of its own beside them.
    The tokenizer's own threads are off: a task has one core, and on short
    stretches they cost as much as the encoding.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.previous: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if len(self.known) > _REMEMBERED:
                self.known, self.previous = {}, self.known
            parts = _STRETCH.findall(text)
            missing = {part for part in parts if part not in self.known}
            new = [part for part in missing if part not in self.previous]
            self.known.update((part, self.previous[part]) for part in missing.difference(new))
            other = []
            for part in new:
                if _PLAIN_WORD.fullmatch(part):
                    self._remember(part, [token.id for token in self.merge(part.replace(" ", "Ġ"))])
                else:
                    other.append(part)
            for part, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
                self._remember(part, found.ids)
            yield b"".join(map(self.known.__getitem__, parts))

    def _remember(self, part: str, ids: list[int]) -> None:
        self.known[part] = struct.pack(f"<{len(ids)}I", *ids)


def encoder(tokenizer_file: str) -> Encoder:
    """This worker's encoder for ``tokenizer_file``."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text", as_list: bool
) -> DataFrame:
    """Ids of every text with ``end_id`` after each, in the order of ``docs``.

    Columns: the key, ``part`` (the task that encoded the row), ``part_start``
    (ids before it in that part), ``n_tokens`` and ``tokens``, a list of ints
    or, without ``as_list``, 4 little-endian bytes an id.  A null text counts
    as empty.  Only the key and the text are read.  The order of rows within a
    part must survive until the result is written.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = rows.schema[0]
    schema = T.StructType([
        key, T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.IntegerType(), False) if as_list else T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little")
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [found + end for found in encode(batch.column(1).to_pylist())]
            counts = [len(x) // 4 for x in ids]
            starts = []
            for n in counts:
                starts.append(start)
                start += n
            if as_list:
                ends = [0]
                for n in counts:
                    ends.append(ends[-1] + n)
                flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            else:
                tokens = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int64()), tokens],
                names=schema.names,
            )

    return rows.mapInArrow(run, schema)


def with_start(encoded: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all rows before this one, parts in order.

    The second pass of a prefix sum: each part's total is one small row, so the
    table that is broadcast has as many rows as the encoding had tasks.
    """
    totals = encoded.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return encoded.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("part_start")).drop("base")


def write_token_table(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = 64 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Write the token ids of ``docs`` to ``path`` in ascending key order.

    Null keys come first, repeated keys stay side by side, an empty table gives
    files without rows.  Other columns of ``docs`` are not read.
    """
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    encoded = encode_documents(ordered, tokenizer_file, end_id, id_col=id_col, text_col=text_col, as_list=True)
    (encoded.write
        .option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option(f"parquet.enable.dictionary#{id_col}", "false")
        .option("parquet.enable.dictionary#part_start", "false")
        .parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token table with ``start``; columns not used are not read."""
    return with_start(spark.read.parquet(path))


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of each list of ids, taken as unsigned 32-bit little-endian numbers."""

    def digest(lists: pa.Array) -> pa.Array:
        flat, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return F.arrow_udf(digest, T.LongType())(ids)
