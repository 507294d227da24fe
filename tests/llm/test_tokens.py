"""Token ids: encoding, decoding, storing, counting and packing, against the plain libraries."""

from __future__ import annotations

import random

import numpy as np

from lumenfold.llm import byte_bpe, packing, token_counts, token_files, word_bpe
from lumenfold.llm.batches import tokenizer_file

from .corpus import SCHEMA, odd_rows

RANKS = tokenizer_file(byte_bpe.RANKS)
WORDS = tokenizer_file(word_bpe.VOCABULARY)


def random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(" \n\t'sréll.1,ab中S") for _ in range(rng.randrange(150))) for _ in range(count)]


def test_tree_encoding_equals_direct_encoding():
    bpe = byte_bpe.ByteBPE(RANKS, leaf_chars=5)
    for text in [*random_texts(500), *(row[1] or "" for row in odd_rows())]:
        ids = bpe.encode(text)
        assert ids == bpe._direct.encode_ordinary(text)
        assert bpe.decode(np.array(ids, np.int32)) == text.encode()


def test_remembered_chunks_equal_whole_encoding():
    memo = word_bpe.WordBPE(WORDS)
    for text in [*random_texts(500), "Ends. With, marks.. <|endoftext|>"]:
        assert np.frombuffer(memo.encode(text), "<u4").tolist() == memo._whole.encode(text, add_special_tokens=False).ids


def test_other_forms_of_a_word_are_remembered_once_they_repeat():
    memo = word_bpe.WordBPE(WORDS)
    memo.encode("Invented, invented")
    assert "invented" in memo and "Invented" not in memo and "Invented," not in memo
    memo.encode("invented, invented")
    assert "invented," in memo


def expected_ids(rows: list[tuple]) -> list[tuple]:
    memo = word_bpe.WordBPE(WORDS)
    return [(row[0], memo.encode(row[1]) + word_bpe.end_mark()) for row in rows]


def test_token_store_returns_every_document_and_single_ones(spark, scratch):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    token_files.write(docs, f"{scratch}/store", WORDS)
    stored = token_files.read(spark, f"{scratch}/store").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in stored), key=key) == sorted(expected_ids(rows), key=key)
    some = token_files.read(spark, f"{scratch}/store", [3, 50]).collect()
    assert sorted(r.doc_id for r in some) == [3, 50]


def test_packing_covers_every_id_once_without_gaps(spark):
    rows = odd_rows()
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), WORDS, capacity=64).collect()
    whole = {(i, len(ids) // 4): ids for i, ids in expected_ids(rows)}
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 for _, ids in expected_ids(rows))
    for p in pieces:
        assert whole[p.doc_id, p.doc_tokens][4 * p.start : 4 * (p.start + p.length)] == bytes(p.ids)
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert sorted(fill.values())[1:] == [64] * (len(fill) - 1)


def test_packer_bounds_open_windows():
    packer = packing.WindowPacker(capacity=10, max_open=3)
    done = [w for i in range(50) for w in packer.add((i, 0, 6, b"\0" * 24))] + packer.finish()
    assert sum(packing._length(p) for w in done for p in w) == 300
    assert packer.n_open == 0 and all(sum(map(packing._length, w)) <= 10 for w in done)


def test_totals_follow_inserts_revisions_deletes_and_replays(spark, scratch):
    ledger = f"{scratch}/ledger"
    schema = "source string, lang string, tokenizer string, before bigint, after bigint"
    commit = lambda rows, batch: token_counts.commit(spark.createDataFrame(rows, schema), ledger, batch)
    commit([("a", "en", "t", None, 10), ("a", "en", "t", None, 5), ("b", None, "t", None, 7)], "1")
    commit([("a", "en", "t", 10, 12), ("b", None, "t", 7, None)], "2")
    commit([("a", "en", "t", 10, 12), ("b", None, "t", 7, None)], "2")
    assert [tuple(r) for r in token_counts.totals(spark, ledger).collect()] == [("a", "en", "t", 2, 17)]


def test_corpus_totals_cover_every_document(spark, scratch):
    rows = odd_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(3, 0), (5, 0), (6, 1), (50, 0), (None, 0), (7, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    bpe, expected = byte_bpe.load(RANKS), {}
    for _, text, lang, source, _ in rows:
        docs, tokens = expected.get((source, lang), (0, 0))
        expected[source, lang] = docs + 1, tokens + len(bpe.encode(text or ""))
    found = token_counts.corpus_totals_job(spark, scratch).collect()
    assert {(r.source, r.lang): (r.docs, r.tokens) for r in found} == expected


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    token_files.write(empty, f"{scratch}/empty", WORDS)
    assert token_files.read(spark, f"{scratch}/empty").count() == 0
    assert packing.pack(empty, WORDS).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(empty, RANKS), RANKS).count() == 0
