"""Packing of tokenized documents into fixed-length training sequences.

Each task packs its documents online by the sum-of-squares rule: a document joins the window
whose fill level makes the sum of squared counts of partly filled windows smallest, where the
count of a level is the number of open windows filled that far. This keeps windows of many
different levels open, so most documents find one that they complete. The counts live in one
array with an entry per level.

Only a document longer than a window is cut while packing: its full windows stand alone and the
rest is placed like any document. When a task's input ends, or more than ``MAX_OPEN`` windows
are open, the emptiest windows are cut up to fill the fullest, so at most one window stays
partly filled.

Packing reads the input in place, without a shuffle: a repeated task sees the same rows in the
same order and builds the same sequences. Null text counts as empty and packs its end id alone.
Rows with null or repeated ids are packed like any other. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import word_bpe
from lumenfold.llm.batches import text_slices, tokenizer_file
from lumenfold.tables import read_table

SEQUENCE_TOKENS = 2048
MAX_OPEN = 4096
_SEQUENCE_BITS = 33  # lower bits of a sequence id number the sequences of one task
_OUT = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)

# A piece of a document: (doc_id, tokens before it, tokens of the document, serialized ids).
Piece = tuple[int | None, int, int, bytes]


def _length(piece: Piece) -> int:
    return len(piece[3]) // word_bpe.ID_BYTES


def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc_id, start, total, ids = piece
    at = tokens * word_bpe.ID_BYTES
    return (doc_id, start, total, ids[:at]), (doc_id, start + tokens, total, ids[at:])


class WindowPacker:
    """Online packer; :meth:`add` and :meth:`finish` return the windows that became complete."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, max_open: int = MAX_OPEN):
        self.capacity, self.max_open, self.n_open = capacity, max_open, 0
        self.open: dict[int, list[list[Piece]]] = {}
        # What taking a window from a level, and adding one to it, does to the sum of squares.
        self._take = np.full(capacity + 1, np.inf)
        self._take[0] = 0
        self._put = np.ones(capacity + 1)
        self._put[capacity] = 0

    def _count(self, level: int) -> None:
        n = len(self.open[level])
        self._take[level] = 1 - 2 * n if n else np.inf
        self._put[level] = 2 * n + 1

    def add(self, piece: Piece) -> list[list[Piece]]:
        done = []
        while _length(piece) > self.capacity:
            head, piece = _cut(piece, self.capacity)
            done.append([head])
        size = _length(piece)
        change = self._take[: self.capacity - size + 1] + self._put[size:]
        level = self.capacity - size - int(change[::-1].argmin())  # of equal levels the fullest
        window = []
        if level:
            window = self.open[level].pop()
            self._count(level)
            self.n_open -= 1
        window.append(piece)
        if level + size == self.capacity:
            return [*done, window]
        self.open.setdefault(level + size, []).append(window)
        self._count(level + size)
        self.n_open += 1
        return done + (self.finish() if self.n_open > self.max_open else [])

    def finish(self) -> list[list[Piece]]:
        """Close all open windows, cutting the emptiest to fill the fullest."""
        left = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        for level in self.open:
            self._take[level], self._put[level] = np.inf, 1
        self.open, self.n_open = {}, 0
        done, spare = [], []
        while left or spare:
            window = left.pop(0) if left else []
            room = self.capacity - sum(map(_length, window))
            while room and (spare or left):
                spare = spare or left.pop()
                piece = spare.pop()
                if _length(piece) > room:
                    piece, rest = _cut(piece, room)
                    spare.append(rest)
                window.append(piece)
                room -= _length(piece)
            done.append(window)
        return done


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    ``start`` is the place in the document and ``offset`` the place in the sequence; ``ids`` are
    serialized little-endian unsigned 32-bit integers. An end id closes each document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_bpe.load(vocabulary).encode, word_bpe.end_mark()
        packer = WindowPacker(capacity)
        sequence = TaskContext.get().partitionId() << _SEQUENCE_BITS

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for piece in window:
                    out.append((piece[0], piece[1], _length(piece), piece[2], sequence, offset, piece[3]))
                    offset += _length(piece)
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _OUT)], schema=_OUT)

        for batch in text_slices(batches):
            done = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = encode(text) + end
                done += packer.add((doc_id, 0, len(ids) // word_bpe.ID_BYTES, ids))
            if done:
                yield rows(done)
        if done := packer.finish():
            yield rows(done)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )


def sequences_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file(word_bpe.VOCABULARY, tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
