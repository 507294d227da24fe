"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded by halves: short pieces directly, longer ones by encoding both halves and
joining the results. Joining is associative. Only tokens near the seam can differ from those of
the whole text, so a window around it grows on both sides until it ends at a *stable cut*, and
only that window is encoded again.

A stable cut lies between a character that is not white space and a white-space character.
The split pattern never matches across such a place, and what it matches on one side does not
depend on the other, so tokens outside the window are final. A text without any white space has
no such cut; its window is then the whole piece, which is still right.

Decoding concatenates the bytes of the tokens up the same kind of tree. The bytes need not be
valid UTF-8 when ids are cut anywhere, so decoding returns binary values.

Null texts encode like empty ones: no ids. Only the id and text columns are read; any other
columns of the input are ignored. Rows are independent, so repeated rows and ids repeat.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.batches import text_slices, tokenizer_file
from lumenfold.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# The pattern that splits a text into pieces before merges are applied, published with the ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_IDS = 4096
_CUT = re.compile(r"\S(?=[ \n\t])")


class ByteBPE:
    """Encoder and decoder over a file of token ranks."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf_chars = leaf_chars
        self._direct = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self._direct.encode_ordinary(text)
        seam = len(text) // 2
        return self._join(text, seam, self.encode(text[:seam]), self.encode(text[seam:]))

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text`` from those of ``text[:seam]`` and ``text[seam:]``."""
        start, end = _cut_before(text, seam), _cut_after(text, seam)
        if start == end:
            return left + right
        direct = self._direct.encode_ordinary
        stale_left, stale_right = len(direct(text[start:seam])), len(direct(text[seam:end]))
        return left[: len(left) - stale_left] + direct(text[start:end]) + right[stale_right:]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return self._direct.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _cut_before(text: str, at: int) -> int:
    """The last stable cut at or before ``at``, in a window that doubles until it holds one."""
    width = 64
    while True:
        low = max(0, at - width)
        cuts = [m.end() for m in _CUT.finditer(text, low, at + 1)]
        if cuts or low == 0:
            return cuts[-1] if cuts else 0
        width *= 2


def _cut_after(text: str, at: int) -> int:
    """The first stable cut at or after ``at``."""
    found = _CUT.search(text, max(at - 1, 0))
    return found.end() if found else len(text)


@lru_cache(maxsize=4)
def load(path: str) -> ByteBPE:
    """The encoder of ``path``, loaded once per Python process."""
    return ByteBPE(path)


def encode(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the token ids of each whole text as ``ids`` (array of int)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in text_slices(batches, text_column):
            ids = [np.asarray(bpe.encode(x or ""), np.int32) for x in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_column, "ids"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: str, id_column: str = "doc_id") -> DataFrame:
    """The rows of :func:`encode` with the decoded bytes of each as ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in text_slices(batches, "ids"):
            lists = batch.column(1)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [bpe.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(texts, pa.binary())], [id_column, "ids", "decoded"]
            )

    rows = encoded.select(id_column, "ids")
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, decoded binary")


def round_trip_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: its token count and the digests of its ids and decoded bytes.

    ``ids_sha256`` covers the decimal ids joined by single spaces. Comparing ``decoded_sha256``
    with the digest of the stored text proves that nothing was lost.
    """
    ranks = tokenizer_file(RANKS, tokenizer_dir)
    decoded = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    joined = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
