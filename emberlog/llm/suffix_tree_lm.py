"""Score texts with a probabilistic suffix tree over words.

The tree predicts each word from the words before it.  A run of words becomes
a state if the words that follow it differ measurably from what its shorter
endings predict; a word is predicted by the longest state that the text before
it ends with, smoothed with the shorter ones.  Below all states lie the counts
of all training words; words that training never held are one symbol, as
likely as words seen once were.

The tree grows with the corpus, so no machine holds it.  Texts are kept in
blocks of word numbers.  For each further word of context, every block sends
the distinct runs it holds, with its own counts, to the tasks that add them up
over all blocks, and gets the totals back.  Runs and words go by 64-bit hashes.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from emberlog.llm.storage import new_path, stored_at
from emberlog.sources.store import delete_folder

# The end of a text is a token of its own; white space cannot be a word.
END = b"\n"
_BLOCK_TOKENS = 2**21
# Gains are added up as whole numbers of this fraction of a nat, so their order does not matter.
_NAT = 2**20


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, and the end."""
    return [*text.lower().split(), END]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)
    width = next((i for i in range(8, 0, -1) if planes[:, i - 1].any()), 0)
    return struct.pack("<BQ", width, len(numbers)) + pa.compress(planes[:, :width].T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    width, n = struct.unpack_from("<BQ", data)
    out = np.zeros((n, 8), dtype=np.uint8)
    if n and width:
        planes = pa.decompress(data[9:], decompressed_size=n * width, codec="zstd")
        out[:, :width] = np.frombuffer(planes, dtype=np.uint8).reshape(width, n).T
    return out.reshape(-1).view(np.int64)


def _mixed(before: np.ndarray, last: np.ndarray | int) -> np.ndarray:
    """A hash of each pair of hashes."""
    x = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (last.view(np.uint64) if isinstance(last, np.ndarray) else np.uint64(last))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ x >> np.uint64(31)).view(np.int64)


def _shifted(x: np.ndarray) -> np.ndarray:
    """What stands one word earlier."""
    return np.concatenate([x[:1], x[:-1]])


class Block:
    """Some texts as word numbers, with what is known so far about the runs that end at each word.

    ``arrays`` are the texts' sizes, whether each is for training, the hashes
    of the distinct words and the word numbers; then the words' counts; then by
    length of context how often each run of it and the next word occurs in
    training, and whether the context is a state.
    """

    def __init__(self, arrays: list[bytes], total: int, unseen: float, smoothing: float, divergence: float, least: int):
        self.sizes, training, self.words, self.codes, *self.known = map(unpacked, arrays)
        self.total, self.unseen, self.smoothing, self.divergence, self.least = total, unseen, smoothing, divergence, least
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.training = np.repeat(training, self.sizes)
        self.place = np.arange(len(self.codes)) - np.repeat(self.starts, self.sizes)

    def run_counts(self, length: int) -> np.ndarray:
        """Training count of the run of ``length`` words that ends at each word; 0 where its context is too rare."""
        return self.known[0][self.codes] if length == 1 else self.known[2 * length - 3]

    def followed(self, length: int) -> np.ndarray:
        """Which words have a context of ``length`` words that is frequent enough for a state."""
        return (self.place >= length) & (_shifted(self.run_counts(length)) >= self.least)

    def hashes(self, length: int) -> np.ndarray:
        words = self.words[self.codes]
        out = words
        for _ in range(length - 1):
            out = _mixed(_shifted(out), words)
        return out

    def chances(self, depth: int) -> np.ndarray:
        """Each word's probability after its longest state of at most ``depth`` words."""
        n = self.run_counts(1)
        out = np.where(n > 0, n * (max(1 - self.unseen, 1e-3) / max(self.total, 1)), self.unseen)
        for length in range(1, depth + 1):
            at = np.flatnonzero(self.known[2 * length])
            before = self.run_counts(length)[at - 1]
            out[at] = (self.run_counts(length + 1)[at] + self.smoothing * out[at]) / (before + self.smoothing)
        return out

    def _questions(self, step: int, depth: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(positions, hashes, own share of the total) of what to add up over all blocks.

        First the words and all pairs, then for each step the gain of contexts
        and the counts of runs that are one word longer.
        """
        out = []
        if step == 1:
            own = np.bincount(self.codes, self.training, len(self.words)).astype(np.int64)
            out.append((np.arange(len(self.words)), self.words, own))
            at = np.flatnonzero(self.place >= 1)
        else:
            length = step - 1
            at = np.flatnonzero(self.followed(length))
            n, before = self.run_counts(step)[at], self.run_counts(length)[at - 1]
            gain = np.log(np.maximum(n, 1) / before) - np.log(self.chances(length - 1)[at])
            out.append((at, _mixed(self.hashes(length)[at - 1], step), np.rint(gain * _NAT).astype(np.int64) * self.training[at]))
            # A run whose ending occurs nowhere else in training cannot either.
            at = np.flatnonzero(self.followed(step) & (self.run_counts(step) > self.training)) if step <= depth else at[:0]
        if step <= depth:
            out.append((at, self.hashes(step + 1)[at], self.training[at]))
        return out

    def asked(self, step: int, depth: int, places: bool = True) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Distinct hashes in order, this block's sum for each, and by question its positions and their ``places`` in that order."""
        questions = self._questions(step, depth)
        keys, own = np.concatenate([k for _, k, _ in questions]), np.concatenate([n for _, _, n in questions])
        positions = [at for at, _, _ in questions] if places else []
        # These arrays are as long as the block, so none is kept longer than it is needed.
        del questions
        order = np.argsort(keys)
        keys, own = keys[order], own[order]
        new = np.ones(len(keys), dtype=bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        first = np.flatnonzero(new)
        keys, sums = keys[first], np.add.reduceat(own, first) if len(first) else own
        del own, first
        if not places:
            return keys, sums, []
        place = np.empty(len(new), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        ends = np.cumsum([len(at) for at in positions])
        return keys, sums, [(at, place[e - len(at) : e]) for at, e in zip(positions, ends)]

    def learn(self, step: int, depth: int, totals: np.ndarray) -> list[np.ndarray]:
        """What the totals of a step add to ``arrays``."""
        (at, place), *longer = self.asked(step, depth)[2]
        if step == 1:
            out = [totals[place]]
        else:
            state = np.zeros(len(self.codes), dtype=np.int64)
            state[at] = totals[place] >= self.divergence * _NAT
            out = [state]
        for at, place in longer:
            runs = self.training * (self.followed(step) if step > 1 else 0)
            runs[at] = totals[place]
            out.append(runs)
        return out


def _blocks(docs: DataFrame, training: Column, id_col: str, text_col: str) -> DataFrame:
    """(block, ids, arrays): texts gathered within tasks, see :class:`Block`."""
    rows = docs.select(
        F.col(id_col), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(rows.schema[0].dataType)), T.StructField("arrays", T.ArrayType(T.BinaryType()))
    ])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, marks, codes, held, known = [], [], [], 0, defaultdict()
        known.default_factory = known.__len__

        def block() -> pa.RecordBatch:
            words = np.array([xxh64_intdigest(w) for w in known], dtype=np.uint64)
            arrays = [np.array([len(c) for c in codes]), np.array(marks), words, np.concatenate(codes).astype(np.int64)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], to_arrow_type(schema[1].dataType)),
                 pa.array([[packed(a) for a in arrays]], pa.list_(pa.binary()))], names=schema.names,
            )

        for batch in batches:
            for key, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                tokens = tokens_of(text.as_py())
                ids.append(key)
                marks.append(int(mark))
                codes.append(np.fromiter(map(known.__getitem__, tokens), dtype=np.uint32, count=len(tokens)))
                held += len(tokens)
                if held >= _BLOCK_TOKENS:
                    yield block()
                    number, held = number + 1, 0
                    for gathered in (ids, marks, codes, known):
                        gathered.clear()
        if ids:
            yield block()

    return rows.mapInArrow(gather, schema)


def _word_counts(blocks: DataFrame) -> DataFrame:
    """(word, n, tokens): training count of each word by its hash, and how often all texts hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in batch.column(0).to_pylist():
                sizes, training, words, codes = map(unpacked, arrays[:4])
                n = np.bincount(codes, np.repeat(training, sizes), len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(np.bincount(codes, minlength=len(words)))], names=["word", "n", "tokens"])

    found = blocks.select("arrays").mapInArrow(count, "word long, n long, tokens long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))


def _learnt(blocks: DataFrame, step: int, depth: int, parts: int, known: tuple) -> DataFrame:
    """``blocks`` with what one more exchange of totals tells them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // parts - (1 << 63) for i in range(1, parts)], dtype=np.int64)
        for batch in batches:
            for block, arrays in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, own, _ = Block(arrays, *known).asked(step, depth, places=False)
                cut = np.searchsorted(keys, edges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.array([block] * parts, pa.int64()), pa.array([packed(x) for x in np.split(keys, cut)], pa.binary()),
                     pa.array([packed(x) for x in np.split(own, cut)], pa.binary())], names=["part", "block", "keys", "own"],
                )

    def add(asked: pa.Table) -> pa.Table:
        keys = [unpacked(x.as_py()) for x in asked.column("keys")]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        keys, own = np.concatenate(keys), np.concatenate([unpacked(x.as_py()) for x in asked.column("own")])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        if len(keys):
            own[order] = np.repeat(np.add.reduceat(own[order], first), np.diff(first, append=len(keys)))
        return pa.table({"block": asked.column("block"), "part": asked.column("part"), "totals": pa.array([packed(x) for x in np.split(own, ends)], pa.binary())})

    def learn(block: pa.Table, answers: pa.Table) -> pa.Table:
        arrays = block.column("arrays")[0].as_py()
        totals = np.concatenate([unpacked(x.as_py()) for x in answers.sort_by("part").column("totals")])
        more = [packed(a) for a in Block(arrays, *known).learn(step, depth, totals)]
        return block.set_column(2, "arrays", pa.array([[*arrays, *more]], pa.list_(pa.binary())))

    answers = (
        blocks.select("block", "arrays").mapInArrow(ask, "part long, block long, keys binary, own binary")
        .groupBy("part").applyInArrow(add, "block long, part long, totals binary")
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(learn, blocks.schema)


def score_documents(
    docs: DataFrame,
    training: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = 3,
    smoothing: float = 5.0,
    divergence: float = 20.0,
    least: int = 2,
) -> DataFrame:
    """log10 probability of every text under a suffix tree learnt from the ``training`` rows.

    Returns the key, ``n_tokens`` (the end included), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (add-one unigram) and
    ``score`` (the tree).  A null text is an empty one; every row is scored by
    itself, repeated and null keys too.  Without training rows all words are new.

    Contexts have up to ``depth`` words, occur ``least`` times in training and
    gain ``divergence`` nats over shorter ones.  All words that follow them
    count, however rare.
    """
    spark = docs.sparkSession
    path = new_path(spark, "word-blocks")
    blocks = stored_at(_blocks(docs, training, id_col, text_col), path)
    none = F.lit(0)
    total, distinct, once, tokens = _word_counts(blocks).agg(
        F.coalesce(F.sum("n"), none), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.coalesce(F.sum("tokens"), none)
    ).first()
    known = (total, max(once, 1) / (total + 1), smoothing, divergence, least)
    for step in range(1, depth + 2):
        blocks = _learnt(blocks, step, depth, -(-tokens // _BLOCK_TOKENS) or 1, known)
        if step <= depth:
            # The new blocks hold all that the ones before did.
            before, path = path, new_path(spark, "word-blocks")
            blocks = stored_at(blocks, path)
            delete_folder(spark, before)

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), *[T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")],
        *[T.StructField(n, T.DoubleType()) for n in ("base_score", "score")],
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, arrays in zip(batch.column(0), batch.column(1).to_pylist()):
                block = Block(arrays, *known)
                n, sizes = block.run_counts(1), block.sizes
                total_of = lambda x: pa.array(np.add.reduceat(x, block.starts))
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(sizes), total_of((n > 0).astype(np.int64)), pa.array(np.full(len(sizes), total)),
                     total_of(np.log10(n + 1) - math.log10(total + distinct + 1)), total_of(np.log10(block.chances(depth)))], names=schema.names,
                )

    return blocks.select("ids", "arrays").mapInArrow(score, schema)
