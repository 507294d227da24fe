"""Passages that repeat anywhere in a corpus: a radix sort of all suffixes that stops at ``WINDOW`` bytes.

Two suffixes are equal through their first ``WINDOW`` bytes exactly when those bytes are a string
that starts at both places, so the groups such a sort ends with are the repeated strings. It runs
from the most significant digit on. A pass groups suffixes by a longer digit than the one before
and is done with every suffix that is alone in its group, which are most of them at once. Passes
move *runs* of neighbouring suffixes instead of single ones:

1. All suffixes of a run share their *lightest* gram of ``GRAM`` bytes, the one with the smallest
   hash. It depends on nothing but the bytes compared, so equal suffixes have the same one.
2. Suffixes that start within ``STEP`` bytes share the bytes that all of them cover.
3. Single suffixes are compared through all ``WINDOW`` bytes.

A run whose shared bytes occur nowhere else holds no repeated string. A run that occurs again as a
whole holds nothing else. Only the others, at the edges of copied passages, go on to the next pass;
of runs that are alike one goes with them. Groups are only ever counted, so a passage that many
documents share is never gathered in one task.

Digits are compared by two 64-bit hashes. Texts are taken as UTF-8 bytes, null ones as empty. Rows
that repeat an id or have none are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.batches import text_slices
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

WINDOW = 200
GRAM = 64
STEP = 16
CHUNK = 1 << 16

_BASE = 0xD1342543DE82EF95
_MIX = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(1).integers(1, 2**63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS, _INVERSES = (
    np.multiply.accumulate(np.full(CHUNK + WINDOW, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64))
)
_PLACE = ["doc", "text_hash", "run", "start", "count", "lead"]
_PLACES = "doc bigint, text_hash bigint, run bigint, start bigint, count int, lead int"
_RUNS = f"core bigint, whole bigint, {_PLACES}"


class Digests:
    """Hashes of any part of ``codes``, up to ``CHUNK`` + ``WINDOW`` bytes, from their running sums."""

    def __init__(self, codes: np.ndarray, which: int = 0):
        terms = _VALUES[which][codes] * _POWERS[: len(codes)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed(self._sums[end] - self._sums[start], _INVERSES[start])

    def of_all(self, length: int) -> np.ndarray:
        """The hashes of all parts of ``length`` bytes."""
        sums = self._sums[length:] - self._sums[:-length]
        return self._mixed(sums, _INVERSES[: len(sums)])

    @staticmethod
    def _mixed(found: np.ndarray, inverses: np.ndarray) -> np.ndarray:
        found *= inverses
        found ^= found >> np.uint64(32)
        found *= _MIX
        found ^= found >> np.uint64(29)
        return found


def _lightest(digests: Digests, suffixes: int) -> np.ndarray:
    """For each of the first ``suffixes`` places, where the lightest gram of the window there starts."""
    inside = WINDOW - GRAM + 1
    weights = digests.of_all(GRAM)
    weights &= ~np.uint64(2 * CHUNK - 1)
    weights |= np.arange(len(weights), dtype=np.uint64)  # so the first of equal grams is the lightest
    blocks = np.concatenate([weights, np.full(-len(weights) % inside, 2**64 - 1, np.uint64)]).reshape(-1, inside)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lightest = np.minimum(after[:suffixes], before[inside - 1 : inside - 1 + suffixes])
    return (lightest & np.uint64(2 * CHUNK - 1)).astype(np.int64)


def _runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(core, whole, document, start, count, lead) of all runs in texts that lie side by side in ``codes``.

    ``lead`` is the distance from the run's start to its lightest gram.
    """
    for first in range(0, len(codes) - WINDOW + 1, CHUNK):
        part = codes[first : first + CHUNK + WINDOW - 1]
        suffixes = len(part) - WINDOW + 1
        digests = Digests(part)
        gram = _lightest(digests, suffixes)
        cuts = np.concatenate([[0], np.flatnonzero(gram[1:] != gram[:-1]) + 1, starts - first, ends - WINDOW + 1 - first])
        cuts = np.unique(cuts[(cuts >= 0) & (cuts < suffixes)])
        count = np.diff(np.append(cuts, suffixes))
        document = np.searchsorted(starts, cuts + first, "right") - 1
        inside = cuts + first + WINDOW <= ends[document]
        cuts, count, document = cuts[inside], count[inside], document[inside]
        gram = gram[cuts]
        whole = digests.of(cuts, cuts + count + WINDOW - 1)
        yield digests.of(gram, gram + GRAM), whole, document, cuts + first - starts[document], count, gram - cuts


def _names(doc_ids: list[int | None], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Columns doc and text_hash, which tell all documents apart that differ in id or text."""
    salts = (b"" if doc_id is not None else b"no id" for doc_id in doc_ids)
    digests = b"".join(hashlib.blake2b(text, digest_size=8, salt=salt).digest() for text, salt in zip(texts, salts))
    return np.array([doc_id or 0 for doc_id in doc_ids], np.int64), np.frombuffer(digests, np.int64)


def _run_batch(core, whole, doc, text_hash, run, start, count, lead) -> pa.RecordBatch:
    columns = [core.view(np.int64), whole.view(np.int64), doc, text_hash, run, start]
    columns = [*map(pa.array, columns), pa.array(count, pa.int32()), pa.array(lead, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["core", "whole", *_PLACE])


def _first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = [(doc_id, (text or "").encode()) for doc_id, text in zip(*(column.to_pylist() for column in batch.columns))]
        rows = [row for row in rows if len(row[1]) >= WINDOW]
        if not rows:
            continue
        doc_ids, texts = zip(*rows)
        doc, text_hash = _names(doc_ids, texts)
        ends = np.cumsum([len(text) for text in texts])
        starts = np.concatenate([[0], ends[:-1]])
        codes = np.frombuffer(b"".join(texts), np.uint8)
        for core, whole, row, start, count, lead in _runs(codes, starts, ends):
            yield _run_batch(core, whole, doc[row], text_hash[row], start, start, count, lead)


def _split(width: int):
    """Cuts runs, given with their bytes as ``piece``, into runs of up to ``width`` suffixes.

    Cuts lie at fixed distances from the lightest gram, so equal suffixes fall in runs with equal cores.
    """
    together = CHUNK // (2 * WINDOW)  # pieces are shorter than two windows

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, text_hash, run, start, count, lead = (column.to_numpy() for column in batch.columns[:-1])
        pieces = batch.column(6).to_pylist()
        codes = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.cumsum([0, *map(len, pieces[:-1])])
        row = np.repeat(np.arange(len(pieces)), count)
        at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        step = (lead[row] - at) // width
        cuts = np.flatnonzero(np.concatenate([[True], (step[1:] != step[:-1]) | (row[1:] != row[:-1])]))
        counts = np.diff(np.append(cuts, len(row)))
        row, at, step = row[cuts], at[cuts], step[cuts]
        first = begin[row] + lead[row] - width * step - width + 1  # of a full run; this one may begin later
        core = Digests(codes).of(first + width - 1, first + WINDOW)
        whole = Digests(codes, 1).of(begin[row] + at, begin[row] + at + counts + WINDOW - 1)
        return _run_batch(core, whole, doc[row], text_hash[row], run[row], start[row] + at, counts, lead[row] - at)

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [cut(batch.slice(i, together)) for i in range(0, batch.num_rows, together)]
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches() if parts else []

    return cut_all


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _sift(runs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The runs that occur again as a whole, and those to split further: of each different run that
    shares its core with others, one."""
    # Stored, both are plain sides of a join, whose other side Spark can split where a core is frequent.
    cores = runs.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
    cores = _stored(cores.where("n > 1").select("core", "differ"), f"{path}-cores")
    shared = _stored(runs.join(cores, "core"), path)
    mixed = shared.where("differ")
    kinds = mixed.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_PLACE)).alias("one"))
    kinds = _stored(kinds, f"{path}-kinds")
    again = mixed.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    return shared.where("not differ").unionByName(again).select(_PLACE), kinds.select("one.*")


def _packed(docs: DataFrame) -> DataFrame:
    """Each document's names, id and compressed text, to be moved between tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in text_slices(batches):
            doc_ids, texts = batch.column(0).to_pylist(), [(text or "").encode() for text in batch.column(1).to_pylist()]
            names = map(pa.array, _names(doc_ids, texts))
            packed = pa.array([packer.compress(text) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*names, batch.column(0), packed], ["doc", "text_hash", "doc_id", "packed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc bigint, text_hash bigint, doc_id bigint, packed binary"
    )


def _listed(runs: DataFrame) -> DataFrame:
    """The runs of each document as one list, which the document's length bounds."""
    return runs.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "count", "lead")).alias("runs"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each listed run with its bytes."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in text_slices(batches, "packed"):
        row, start, count, lead = _places(batch.column(3))
        texts = [unpacker.decompress(packed) for packed in batch.column(2).to_pylist()]
        ends = start + count + WINDOW - 1
        pieces = [texts[i][a:b] for i, a, b in zip(row.tolist(), start.tolist(), ends.tolist())]
        names = [batch.column(i).take(pa.array(row)) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [*names, *map(pa.array, (start, start, count, lead)), pa.array(pieces, pa.binary())], [*_PLACE, "piece"]
        )


def _places(runs: pa.ListArray) -> tuple[np.ndarray, ...]:
    """(row, start, count, lead) of all runs in a column of lists."""
    row = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    return row, *(field.to_numpy(zero_copy_only=False) for field in runs.flatten().flatten())


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins what lies between the removed stretches of each text."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in text_slices(batches, "packed"):
        row, start, count, _ = _places(batch.column(2))
        order = np.lexsort((start, row))
        covered = iter(zip(row[order].tolist(), start[order].tolist(), (start + count)[order].tolist()))
        run = next(covered, None)
        found = []
        for i, packed in enumerate(batch.column(1).to_pylist()):
            text = unpacker.decompress(packed)
            parts, spans, at = [], 0, 0
            while run and run[0] == i:
                if run[1] > at or not spans:
                    parts.append(text[at : run[1]])
                    spans += 1
                at = max(at, run[2] + WINDOW - 1)
                run = next(covered, None)
            kept = b"".join([*parts, text[at:]])
            found.append((len(text), len(text) - len(kept), spans, kept))
        columns = [pa.array(x, t) for x, t in zip(zip(*found), [*[pa.int64()] * 3, pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (all other bytes).

    Bytes of a character may be removed in part, so ``kept`` is binary.
    """
    folder = scratch_path(docs.sparkSession, "repeated-passages")
    texts = _packed(docs)
    repeated, edges = _sift(docs.select("doc_id", "text").mapInArrow(_first_runs, _RUNS), f"{folder}/shared-grams")
    listed = texts.join(_listed(edges), ["doc", "text_hash"]).select("doc", "text_hash", "packed", "runs")
    pieces = _stored(listed.mapInArrow(_cut_out, f"{_PLACES}, piece binary"), f"{folder}/pieces")
    steps = _stored(pieces.mapInArrow(_split(STEP), _RUNS), f"{folder}/steps")
    more, edges = _sift(steps, f"{folder}/shared-steps")
    within = F.substring("piece", F.col("start") - F.col("run") + 1, F.col("count") + WINDOW - 1)
    parts = edges.join(pieces.select("doc", "text_hash", "run", "piece"), ["doc", "text_hash", "run"])
    windows = _stored(parts.select(*_PLACE, within.alias("piece")).mapInArrow(_split(1), _RUNS), f"{folder}/windows")
    single, _ = _sift(windows, f"{folder}/shared-windows")
    found = _listed(repeated.union(more).union(single))
    return texts.join(found, ["doc", "text_hash"], "left").select("doc_id", "packed", "runs").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that occur anywhere else, told by length and digest."""
    found = remove_repeated(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
