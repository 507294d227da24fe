"""Duplicate removal against brute force: equal texts, repeated lines, similar texts and vectors."""

from __future__ import annotations

import hashlib
import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from lumenfold.llm import exact_dedup, fuse_filter, jaccard, line_dedup, near_vectors

from .corpus import SCHEMA, odd_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(5)
    for count in (0, 1, 2, 50, 20_000):
        keys = rng.integers(0, 2**63, count).astype(np.uint64)
        built = fuse_filter.build(keys)
        assert fuse_filter.contains(keys, *built).all()
        assert fuse_filter.contains(rng.integers(0, 2**63, 20_000).astype(np.uint64), *built).mean() < 0.01


def test_equal_texts(spark):
    rows = odd_rows()
    groups = {}
    for row in rows:
        groups.setdefault((row[1] or "").translate(LOWER), []).append(row[0])
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    found = exact_dedup.duplicates(spark.createDataFrame(rows, SCHEMA), batches=3).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((*r[:4], bytes(r[4])) for r in found), key=key) == sorted(expected, key=key)


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = [
        (1, "A shared line here\nshort\nonly in one"), (2, "  a SHARED line here\t\nshort\nown words of two"),
        (3, "a shared line here\na shared line here"), (None, "own words of two"), (4, None), (5, ""), (6, "twice in six\ntwice in six"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, n_lines string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.remove_seen_lines(docs, batches=5).collect()}
    assert found == {
        1: ("A shared line here\nshort\nonly in one", 3, 0), 2: ("short\nown words of two", 3, 1), 3: ("", 2, 2),
        None: ("", 1, 1), 4: ("", 1, 0), 5: ("", 1, 0), 6: ("twice in six\ntwice in six", 2, 0),
    }


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(ids: list, linked) -> dict:
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("edits, block_grams", [(6, 2_000_000), (16, 400)])
def test_similar_texts_match_brute_force(spark, monkeypatch, edits, block_grams):
    monkeypatch.setattr(jaccard, "BLOCK_GRAMS", block_grams)
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(500)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = {0: None, 1: "", 2: "two words", 3: "Two  WORDS"}
    for group in range(6):
        base = [*passage, *(rng.choice(vocabulary) for _ in range(40 + 20 * group))]
        for _ in range(edits):
            copy = list(base)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(len(copy))] = "edit"
            texts[len(texts)] = " ".join(copy)
    sets = {i: shingles(text) for i, text in texts.items()}
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    expected = components(list(texts), linked)
    assert len(set(expected.values())) < len(texts) - 10
    docs = spark.createDataFrame([*texts.items(), (None, texts[5])], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_grams, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found.pop(None)[1] is None
    assert found == {i: (len(sets[i]), expected[i]) for i in texts}


def test_links_to_texts_of_a_size_in_between_are_found(spark, monkeypatch):
    """In each family a text's only partner has near copies that are shorter and longer, and a larger
    group quotes the words they share, so that most pairs meet in the last comparison only."""
    monkeypatch.setattr(jaccard, "FREQUENT", 1000)
    texts, expected = [], {}
    for family in range(300):
        word = [f"f{family}w{i}" for i in range(80)]
        partner = word[1:16]
        members = [word[:14], partner, partner[1:], [*partner, word[16]]]
        quoting = [[*word[1:14], *word[20:60], word[60 + i]] for i in range(5)]
        first = len(texts)
        texts += [" ".join(text) for text in members + quoting]
        sets = {i: shingles(texts[i]) for i in range(first, len(texts))}
        expected |= components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
        assert [expected[i] - first for i in sets] == [0] * 4 + [4] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()} == expected


def test_ngrams_are_counted_however_thinly_they_are_spread(spark):
    quoted = " ".join(f"quoted{i}" for i in range(8))
    texts = [(f"{quoted} {' '.join(f'own{i}x{n}' for n in range(20))}",) for i in range(12)]
    hashes, counts = jaccard.frequent_grams(spark.createDataFrame(texts, "text string").repartition(12))
    assert list(hashes) == sorted(jaccard._short(jaccard.grams(quoted)))
    assert list(counts) == [12] * 4


def test_ngrams_shared_by_chance_are_dropped_and_equal_columns_merged():
    # Rows (gram, node, size, held): the edges of the batch, then a pair that shares enough twice and one that doesn't.
    rows = [(1, 10, 100, 1), (2, 11, 100, 30), (2, 12, 100, 30), (3, 11, 100, 30), (3, 12, 100, 30)]
    rows += [(4, 11, 100, 30), (4, 13, 100, 2), (5, 14, 76, 2), (5, 15, 100, 2), (6, 16, 100, 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["gram", "node", "size", "held"])
    (kept,) = jaccard._comparable(iter([batch]))
    names, nodes = kept["gram"].to_pylist(), kept["node"].to_pylist()
    assert nodes == [10, 11, 12, 11, 12, 14, 15, 16]
    assert names[1] == names[2] == names[3] == names[4] != names[5] == names[6]


def test_a_copy_without_id_hides_no_links(spark):
    words = [f"word{i}" for i in range(40)]
    rows = [(None, " ".join(words)), (1, " ".join(words)), (2, " ".join([*words, "more"]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert found == {None: None, 1: 1, 2: 1}


def test_nearest_cells_hold_most_links(spark):
    """Each vector has a partner at exactly the least cosine that counts, the hardest to find."""
    rng = np.random.default_rng(3)
    vectors = near_vectors._unit(rng.normal(size=(10_000, 64)))
    aside = rng.normal(size=vectors.shape)
    aside = near_vectors._unit(aside - (aside * vectors).sum(axis=1, keepdims=True) * vectors)
    partners = 0.9501 * vectors + math.sqrt(1 - 0.9501**2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([vectors, partners]))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = near_vectors.near_duplicates(table).collect()
    assert sum(r.n_links for r in found) >= 0.95 * len(rows)
    assert all(r.component_id in (r.vec_id, r.vec_id - 10_000) and r.n_links <= 1 for r in found)


@pytest.mark.parametrize("visits", [None, 100])
def test_similar_vectors_match_brute_force(spark, monkeypatch, visits):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(near_vectors, "BLOCK", 15)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6))
    vectors = {i: (centres[i % 8] + rng.normal(scale=0.2, size=6)).tolist() for i in range(100)}
    vectors |= {100: vectors[3], 101: None, 102: [0.0] * 6, 103: [math.nan] * 6, 104: [None] * 6, 105: [1.0, 2.0]}
    usable = {i: np.array(v) for i, v in vectors.items() if i < 101 or i == 105}

    def linked(a: int, b: int) -> bool:
        if a not in usable or b not in usable or len(usable[a]) != len(usable[b]):
            return False
        return usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.95

    expected = components(list(vectors), linked)
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(rows, visits=visits).collect()}
    assert found == {i: (sum(linked(i, j) for j in vectors if j != i), expected[i]) for i in vectors}


def test_groups_that_share_ngrams_are_compared_after_one_shuffle_by_ngram(spark):
    group = "group struct<total: bigint, group: bigint>"
    rows = [(7, 1, 10, (2, 1)), (7, 2, 12, (2, 1)), (7, 3, 11, (1, 3)), (7, 4, 90, (1, 4)), (8, 4, 90, (1, 4))]
    members = spark.createDataFrame(rows, f"gram bigint, node bigint, size bigint, {group}")
    visits = jaccard._visits(members, everyone=False)
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by n-gram, then by visitor
    assert [tuple(r) for r in visits.collect()] == [(3, 11, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicates(docs).count() == 0
    assert line_dedup.remove_seen_lines(docs).count() == 0
    assert jaccard.near_duplicates(docs).count() == 0
    assert near_vectors.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
