"""Exact duplicates, found batch by batch against immutable snapshots of earlier batches.

A batch first groups its own equal texts. Its distinct digests are then screened against every
earlier snapshot: a static binary fuse filter per bucket of digests tells at a cost of nine bits
a text which digests a snapshot can't hold. Only positives are joined with the snapshot's exact
buckets, where all bytes of the SHA-256 digest and the text's length must agree. The batch then
becomes a snapshot with filters of its own. Buckets are ranges of the digest, so they fill
evenly and hold each text once, however many copies it has.

Texts are equal when they are the same after A-Z are put in lower case. Null counts as the empty
text. Of equal texts the row with the largest doc_id stays; a null id stays only in a group
without any other. Rows that repeat the staying id all stay. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import fuse_filter
from lumenfold.llm.text import ascii_lower
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

BATCHES = 2
BUCKET_TEXTS = 200_000
_TEXT = ["digest", "n_bytes"]


def _keys(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), ">u8").astype(np.uint64)


def _build_filter(snapshot: pd.DataFrame) -> pd.DataFrame:
    seed, segment, table = fuse_filter.build(_keys(snapshot["digest"]))
    return pd.DataFrame({"bucket": [snapshot["bucket"].iloc[0]], "seed": [seed], "segment": [segment], "marks": [table]})


def _screen(batch: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if batch.empty or filters.empty:
        return batch[:0]
    _, seed, segment, table = filters.iloc[0]
    return batch[fuse_filter.contains(_keys(batch["digest"]), int(seed), int(segment), table)]


class Snapshots:
    """Texts of the batches seen so far, each batch an immutable snapshot below ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets, self.count = spark, path, buckets, 0

    def texts(self, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{number}/texts")

    def add(self, digests: DataFrame) -> DataFrame:
        """Store a batch of (doc_id, digest, n_bytes); return the matches in earlier snapshots."""
        number, at = self.count, f"{self.path}/{self.count}"
        bucket = (F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint") % self.buckets).cast("int")
        digests.groupBy(*_TEXT).agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("copies")).withColumn(
            "bucket", bucket
        ).write.parquet(f"{at}/texts")
        batch = self.texts(number)
        batch.select("bucket", "digest").groupBy("bucket").applyInPandas(
            _build_filter, "bucket int, seed int, segment int, marks binary"
        ).write.parquet(f"{at}/filters")
        self.count += 1
        matches = [batch.limit(0)]
        for earlier in range(number):
            filters = self.spark.read.parquet(f"{self.path}/{earlier}/filters")
            positives = batch.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(_screen, batch.schema)
            matches.append(self.texts(earlier).join(positives.select(*_TEXT), _TEXT, "left_semi").select(batch.columns))
        return reduce(DataFrame.union, matches)


def duplicates(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Every row's doc_id, keep_id, group_size, kept and digest (binary SHA-256)."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup")
    text = ascii_lower(F.coalesce("text", F.lit("")))
    docs.select(
        "doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), F.octet_length(text).alias("n_bytes")
    ).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    snapshots = Snapshots(spark, f"{folder}/snapshots", 1 + digests.count() // BUCKET_TEXTS)
    matches = [snapshots.add(digests.where(batch == number)) for number in range(batches)]

    # A text that several batches hold is in the matches of each later one, once per earlier batch.
    every = reduce(DataFrame.union, map(snapshots.texts, range(batches)))
    repeated = reduce(DataFrame.union, matches).select(*_TEXT).distinct()
    across = every.join(repeated, _TEXT, "left_semi").groupBy(*_TEXT).agg(
        F.max("last_id").alias("last_id"), F.sum("copies").alias("copies")
    )
    within = every.join(repeated, _TEXT, "left_anti").select(*_TEXT, "last_id", "copies")
    return digests.join(within.union(across), _TEXT).select(
        "doc_id",
        F.col("last_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("last_id")).alias("kept"),
        "digest",
    )


def duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which of its equals stays, how many there are, and the normalised text's digest."""
    found = duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
