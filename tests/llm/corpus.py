"""Small document tables for the tests. All texts are invented."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def odd_rows() -> list[tuple]:
    """Nulls in any column, empty and very long texts, repeated rows, ties and other scripts."""
    words = [f"w{i}" for i in range(3000)]
    rng = random.Random(7)
    base = [rng.choice(words) for _ in range(200)]
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        None, "", " \n\t ", "one", "One", " ".join(base), " ".join(near), " ".join(base).upper(), "a" * 30_000,
        "long text " * 20_000, "日本語のテキスト。 été\x1cx 'll don't\n\n", "shared line of text\nown line number one",
        "Shared line of TEXT \nown line number two\nshort", "one",
    ]
    rows = [(i, text, "en", "a", 1) for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, "shared line of text", None, None, None), (50, "one", None, "b", None)]


def texts_by_id(rows: list[tuple]) -> dict:
    return {row[0]: row[1] or "" for row in rows}
