"""Repeated passages, shared conversation starts and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lumenfold.llm import prefix_trie, repeated_passages, spelling_variants

from .corpus import SCHEMA, odd_rows

WINDOW = repeated_passages.WINDOW


def without_repeats(texts: list[str | None]) -> list[tuple]:
    """(bytes, removed bytes, removed stretches, kept bytes) of each text."""
    raw = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + WINDOW] for text in raw for i in range(len(text) - WINDOW + 1))
    found = []
    for text in raw:
        covered = bytearray(len(text))
        for i in range(len(text) - WINDOW + 1):
            if seen[text[i : i + WINDOW]] > 1:
                covered[i : i + WINDOW] = b"\1" * WINDOW
        spans = sum(now and not before for now, before in zip(covered, b"\0" + covered))
        found.append((len(text), sum(covered), spans, bytes(x for x, gone in zip(text, covered) if not gone)))
    return found


def passages() -> list[tuple]:
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    one = " ".join(rng.choice(words) for _ in range(150))
    texts = [
        None, "", one[:210], one[5:230], f"x{one[100:310]}", "é" * 300, "a" * 500, "b" + "a" * 450, "abc" * 200,
        "zabc" * 3 + "abcab" * 100 + "abc" * 90, "q" * 199, "r" * 200, f"{one[:400]}E{one[401:]}", one[:300] * 2, None,
    ]
    for _ in range(30):  # copies with changed letters, some of them close together
        copy = list(one)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy)[rng.randrange(200) :])
    rows = list(enumerate(texts))
    return [*rows, (None, one), (None, "no copy " + one[:150]), rows[3], (3, "another text under a repeated id")]


@pytest.mark.parametrize("chunk", [repeated_passages.CHUNK, 512])
def test_repeated_passages_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    rows = passages()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, start string")
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    found = sorted(((*r[:4], bytes(r.kept)) for r in repeated_passages.remove_repeated(docs).collect()), key=key)
    expected = [(row[0], *rest) for row, rest in zip(rows, without_repeats([text for _, text in rows]))]
    assert found == sorted(expected, key=key)


def test_long_texts_keep_what_occurs_once(spark):
    """A single text of 30,000 equal letters repeats itself; the numbered one does not."""
    numbered = " ".join(map(str, range(20_000)))
    docs = spark.createDataFrame([(1, numbered), (2, "a" * 30_000)], "doc_id bigint, text string")
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_passages.remove_repeated(docs).collect()} == {
        1: (0, 0), 2: (30_000, 1)
    }


def trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(i) for i in ids if conversations[i] == node) for node, ids in members.items()}
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(ends[node].encode()).hexdigest())
        for node, ids in members.items()
    }


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 3])
def test_trie_matches_brute_force(spark, monkeypatch, block):
    """The chat turns are made up."""
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rng = random.Random(5)
    rows = [(i, turn, "user", f"é{rng.randrange(2)}", "x") for i in range(60) for turn in range(rng.randrange(1, 12))]
    rows += [(70, None, None, None, None), (70, 1, "user", None, None), (71, 5, "b", "tie", None), (71, 5, "a", "tie", None)]
    rows += [(None, 1, "user", "nobody's", None), (2**40, 0, "user", "é0", None), rows[0]]
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    expected = trie({i: tuple(turn[2:] for turn in sorted(turns)) for i, turns in conversations.items()})
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")
    found = prefix_trie.nodes(table, prefix_trie.placed(table)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_conversations_without_turns_end_at_the_root(spark):
    ids = spark.createDataFrame([(1,), (2,)], "conv_id bigint")
    turns = spark.createDataFrame([], "conv_id bigint, place bigint, role string, text string")
    assert {tuple(r) for r in prefix_trie.nodes(ids, turns).collect()} == trie({1: (), 2: ()})


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


def test_variants_match_brute_force(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))): rng.randrange(3, 40) for _ in range(400)}
    counts |= {"x" * 3000: 5, "x" * 2999: 20, "x" * 2998 + "y": 20, "lonely": 3}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b)) for a in counts if near[a]}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling_variants.variants(table).collect()} == expected


def test_trie_is_built_without_sorting_prefixes_to_aggregate_them(spark):
    spellings = spark.createDataFrame([(b"i", ">abc")], "id binary, spelled string")
    prefixes = spark.createDataFrame(
        [(b"i", 1, b"k", "ab", 97), (b"i", 4, b"i", "", 0)], "id binary, place int, key binary, next string, code int"
    )
    edges = spelling_variants._edges(spellings, prefixes)
    assert [(bytes(r.node), r.label, bytes(r.child)) for r in edges.collect()] == [(b"k", "abc", b"i")]
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_edges_have_the_level_of_the_node_they_leave(spark):
    spellings = spark.createDataFrame([(b"ab", ">ab"), (b"abcd", ">abcd")], "id binary, spelled string")
    prefixes = spark.createDataFrame(
        [(b"ab", 1, b"root", "ab", 97), (b"ab", 3, b"ab", "", 0),
         (b"abcd", 1, b"root", "ab", 97), (b"abcd", 3, b"ab", "cd", 99), (b"abcd", 5, b"abcd", "", 0)],
        "id binary, place int, key binary, next string, code int",
    )
    edges = spelling_variants._edges(spellings, prefixes).collect()
    assert sorted((r.level, bytes(r.node), r.label) for r in edges) == [(0, b"root", "ab"), (1, b"ab", "cd")]


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Hello, hello HELLO! four Éclair", "éclair Éclair Éclair", None, "", "naïve-naïve naïve", "日本語日本語"]
    table = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    assert {tuple(r) for r in spelling_variants.words(table).collect()} == {("hello", 3), ("Éclair", 3), ("naïve", 3)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.remove_repeated(docs).count() == 0
    assert spelling_variants.variants(spelling_variants.words(docs)).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.nodes(turns, prefix_trie.placed(turns)).count() == 0


def test_odd_documents(spark):
    rows = odd_rows()
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)
