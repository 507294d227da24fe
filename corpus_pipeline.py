"""Turns a table of documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps, with the
columns of ``documents``; the last one returns packed sequences. :func:`run` writes every
stage's result below the session's checkpoint folder and reads it back for the next one, so a
lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import jaccard, line_dedup, packing, secrets, toxicity, word_bpe
from lumenfold.llm.batches import tokenizer_file
from lumenfold.session import scratch_path
from lumenfold.tables import read_table


def _held(docs: DataFrame) -> DataFrame:
    """doc_id, text and everything else as one column, so that no operator's columns clash with the table's."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _released(held: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The ``columns`` of what :func:`_held` packed, with a new ``text`` and its length if given."""
    changed = {"text": F.col("text") if text is None else text}
    if text is not None:
        changed["n_chars"] = F.char_length(text).cast("bigint")
    return held.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; learns from the table ``labels``."""
    labels = read_table(spark, folder, "labels").where(~toxicity.is_held_out())
    scored = toxicity.score(_held(docs), toxicity.train(docs, labels))
    return _released(scored.where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds."""
    return _released(line_dedup.remove_seen_lines(_held(docs)), docs.columns, F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates only what has the smallest id.

    Rows that repeat an id with another text are judged each by its own text.
    """
    others = jaccard.near_duplicates(docs).where("component_id <> doc_id").select("doc_id", "text_hash")
    hashed = _held(docs).withColumn("text_hash", jaccard.text_hash())
    return _released(hashed.join(others, ["doc_id", "text_hash"], "left_anti"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    found = secrets.find(_held(docs))
    return _released(found, docs.columns, secrets.redacted(F.col("text"), secrets.ordered(*secrets.KINDS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids as pieces of training sequences."""
    return packing.pack(docs, tokenizer_file(word_bpe.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
