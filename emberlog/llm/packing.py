"""Pack documents into training sequences of a fixed length: concatenate and cut.

All ids form one long run.  Totals of the parts that encoded them give every
document its place in that run (two-pass prefix sums), and the run is cut at
each multiple of the sequence length.  Only the very last sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.llm.storage import stored
from emberlog.llm.tokens import encode_documents, with_start


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` ids.

    Columns: the document's key, ``start`` (its ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (4 little-endian bytes an id).  A null text is an empty one and
    still has its end id.  Rows with equal or null keys are packed one by one.
    """
    encoded = stored(
        encode_documents(docs, tokenizer_file, end_id, id_col=id_col, text_col=text_col, as_list=False), "packing"
    )
    placed = with_start(encoded).select(id_col, F.col("start").alias("place"), "tokens")
    longs = [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = T.StructType([placed.schema[0], *longs, T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pieces = [], []
            for i, (place, tokens) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                total, start = len(tokens) // 4, 0
                while start < total:
                    sequence, offset = divmod(place + start, length)
                    n = min(length - offset, total - start)
                    row.append(i)
                    pieces.append((start, n, total, sequence, offset, tokens[4 * start : 4 * (start + n)]))
                    start += n
            columns = list(zip(*pieces)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *[pa.array(c, pa.int64()) for c in columns[:5]],
                 pa.array(columns[5], pa.binary())],
                names=schema.names,
            )

    return placed.mapInArrow(cut, schema)
