"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Totals are never recounted. Each batch of changes is reduced to signed additions per group and
appended to a ledger; the totals are the sum of the ledger. A change holds the document's token
count before and after: no count before is an insert, none after a delete, both a revision.

Commits are idempotent. A batch is named by its caller and may be committed again after a
failure or a replay; of several committed attempts at a batch exactly one counts, and output of
an attempt that failed is never visible. A null source or language is a group of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import byte_bpe
from lumenfold.llm.batches import text_slices, tokenizer_file
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

GROUP = ["source", "lang", "tokenizer"]
TOKEN_CHARS = 4


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, source, lang and the number of tokens of each whole text (null: 0), also as
    estimated from its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.load(ranks)
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column(3).to_pylist()]
            counts = pa.array([len(bpe.encode(text)) for text in texts], pa.int64())
            estimates = pa.array([len(text) // TOKEN_CHARS for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], counts, estimates], ["doc_id", "source", "lang", "n_tokens", "estimate"]
            )

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, "doc_id bigint, source string, lang string, n_tokens bigint, estimate bigint"
    )


def commit(changes: DataFrame, ledger: str, batch: str) -> None:
    """Add a batch of changes (source, lang, tokenizer, before, after) to the ledger folder."""
    sign = F.col("after").isNotNull().cast("bigint") - F.col("before").isNotNull().cast("bigint")
    tokens = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    changes.groupBy(*GROUP).agg(F.sum(sign).alias("docs"), F.sum(tokens).alias("tokens")).withColumns(
        {"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}
    ).coalesce(1).write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens per group, from one attempt at each batch; emptied groups are left out."""
    rows = spark.read.parquet(ledger)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        rows.join(counted, ["batch", "attempt"], "left_semi")
        .groupBy(*GROUP)
        .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .where("docs <> 0 or tokens <> 0")
    )


def corpus_totals_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents, reached by inserts, deletes and revisions.

    Every document enters with an estimate. Those with label ``quality`` 0 are taken out while the
    estimates of the others are revised to their counts, and then return with their own counts.
    """
    counts, ledger = scratch_path(spark, "document-tokens"), scratch_path(spark, "token-totals")
    count_tokens(read_table(spark, folder, "documents"), tokenizer_file(byte_bpe.RANKS, tokenizer_dir)).write.parquet(
        counts
    )
    documents = spark.read.parquet(counts).withColumn("tokenizer", F.lit(byte_bpe.RANKS.partition(".")[0]))
    poor = read_table(spark, folder, "labels").where("quality = 0").select("doc_id")
    held, others = (documents.join(poor, "doc_id", how) for how in ("left_semi", "left_anti"))
    nothing, estimate, counted = F.lit(None).cast("bigint"), F.col("estimate"), F.col("n_tokens")
    for batch, changed, before, after in (
        ("load", documents, nothing, estimate),
        ("low-quality", held, estimate, nothing),
        ("counted", others, estimate, counted),
        ("returned", held, nothing, counted),
    ):
        commit(changed.select(*GROUP, before.alias("before"), after.alias("after")), ledger, batch)
    return totals(spark, ledger)
