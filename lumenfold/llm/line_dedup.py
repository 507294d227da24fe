"""Removal of lines that earlier documents already hold, against levelled sorted runs.

Seen lines are kept as 128-bit hashes in *runs*: tables bucketed and sorted by hash, each hash
with the smallest document id that holds the line. Documents come in batches of ascending id. A
batch's distinct hashes are merge-anti-joined with each run, and those that no run has become a
run of their own. When a level holds ``FANOUT`` runs they are merged into one run of the next
level, so there are few runs however many batches came. Runs share one bucketing, so the joins
shuffle the new batch once and read the runs in place.

A line's key is the line without surrounding white space (space and U+0009 to U+000D), A-Z in
lower case. Lines with shorter keys than ``MIN_KEY_CHARS`` always stay. Every other line stays
only in the document with the smallest id that holds its key, however often it occurs there.

Null text counts as empty, which is one empty line. Rows with a null id count as one last
document, after all others. Rows that repeat an id are parts of one document. Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.text import ascii_lower
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

BATCHES = 4
FANOUT = 3
MIN_KEY_CHARS = 10
_BLANKS = " \t\n\x0b\x0c\r"
_LAST_ID = (1 << 63) - 1
_HASH = ["hash_a", "hash_b"]


def _hashes(line: Column) -> list[Column]:
    """Two 64-bit hashes with different seeds; null for a line too short to be removed."""
    key = ascii_lower(F.btrim(line, F.lit(_BLANKS)))
    long_enough = F.char_length(key) >= MIN_KEY_CHARS
    return [F.when(long_enough, h) for h in (F.xxhash64(key), F.xxhash64(F.lit(1), key))]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The runs of line hashes below a folder, by level."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _store(self, hashes: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            hashes.repartition(self.buckets, *_HASH)
            .write.bucketBy(self.buckets, *_HASH)
            .sortBy(*_HASH)
            .option("path", f"{self.path}/{name}")
            .saveAsTable(name)
        )
        self.levels[level].append(name)

    def add(self, lines: DataFrame) -> None:
        """Add the hashes of a batch that no run holds, each with its smallest document id."""
        fresh = lines.groupBy(*_HASH).agg(F.min("doc").alias("holder"))
        for run in self._tables():
            fresh = fresh.join(run.hint("merge"), _HASH, "left_anti")
        self._store(fresh, 0)
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self._store(reduce(DataFrame.union, map(self.spark.table, runs)), level + 1)
                self.levels[level] = []

    def holders(self) -> DataFrame:
        """Every hash seen so far with the document that may keep its lines."""
        return reduce(DataFrame.union, self._tables())

    def close(self) -> None:
        """Forget the runs' names in the session catalog; their files stay."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def remove_seen_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that earlier documents hold, with ``n_lines`` and ``n_dropped``.

    Both counts replace columns of those names.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "line-dedup")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    texts = docs.select(F.struct(*names).alias("row"), "text", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"))
    # Bounds between batches; they only spread the work, so approximate ones will do.
    shares = [i / batches for i in range(1, batches)]
    bounds = texts.agg(F.percentile_approx("doc", shares)).first()[0] or []
    batch = sum(((F.col("doc") > b).cast("int") for b in bounds), F.lit(0))
    lines = texts.select("doc", batch.alias("batch"), F.explode(_lines(F.col("text"))).alias("line"))
    hash_a, hash_b = _hashes(F.col("line"))
    lines.select("doc", "batch", hash_a.alias("hash_a"), hash_b.alias("hash_b")).where(
        "hash_a is not null"
    ).distinct().write.partitionBy("batch").parquet(f"{folder}/lines")
    stored = spark.read.schema("doc bigint, hash_a bigint, hash_b bigint, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs")
    for number in range(batches):
        runs.add(stored.where(F.col("batch") == number))
    repeated = (
        stored.join(runs.holders(), _HASH)
        .where("holder < doc")
        .groupBy("doc")
        .agg(F.collect_list("hash_a").alias("repeated"))
    )
    every = _lines(F.col("text"))
    kept = F.filter(every, lambda x: ~F.coalesce(F.array_contains("repeated", _hashes(x)[0]), F.lit(False)))
    return (
        texts.join(repeated, "doc", "left")
        .select("row", every.alias("all"), F.when(F.col("repeated").isNull(), every).otherwise(kept).alias("kept"))
        .select(
            *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
            F.size("all").cast("bigint").alias("n_lines"),
            (F.size("all") - F.size("kept")).cast("bigint").alias("n_dropped"),
        )
    )


def kept_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and the digest of what stays."""
    return remove_seen_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
