"""Helpers shared by the operators that run Python on Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa

SLICE_BYTES = 4_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: the folder ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``column`` or one row, so that what a
    task builds from a batch stays small however long the texts are."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch.column(batch.schema.get_field_index(column))
        rows = max(1, int(batch.num_rows * SLICE_BYTES / max(values.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class Memo(dict):
    """Remembers ``fn`` of the first ``limit`` keys asked for, the frequent ones among them.

    A process keeps only the memo that it is filling: Spark hands its Python processes from one
    operator to the next, and what earlier ones remembered would add up.
    """

    _filled: Memo | None = None

    def __init__(self, fn: Callable[[str], bytes], limit: int = 1_000_000):
        super().__init__()
        self._fn, self._limit = fn, limit

    def __missing__(self, key: str) -> bytes:
        value = self._fn(key)
        self.remember(key, value)
        return value

    def remember(self, key: str, value: bytes) -> None:
        if Memo._filled is not self:
            if Memo._filled is not None:
                Memo._filled.clear()
            Memo._filled = self
        if len(self) < self._limit:
            self[key] = value
