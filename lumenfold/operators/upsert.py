"""Keyed tables that keep the latest version of each key: pick-latest, merge, and upsert.

A keyed table is a Parquet folder partitioned by a *slice* column derived from the key (by
default a range of a numeric key, ``key div width``). An upsert reads only the slices the
incoming rows touch (partition pruning), merges them with the incoming rows, and rewrites just
those slices with dynamic partition overwrite; slices the batch does not touch are neither
read nor rewritten. Keys that arrive in roughly increasing order (new trips, recent hours)
therefore touch few slices per batch.

The merge rule: an incoming row replaces the stored row only when its version is strictly
greater; unknown keys are inserted. Re-applying the same rows changes nothing, which makes
the upsert safe to repeat after a failure or a replayed micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_COLUMN = "key_slice"
DEFAULT_RANGE_WIDTH = 1_000_000
MAX_NAMED_SLICES = 10_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    version: str,
    packed: bool = False,
    returned: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    ``max_by`` over the whole row is a mergeable aggregate, so each task reduces its rows per
    key before the shuffle and a key with many versions never gathers them in one place. If only
    some columns are wanted, name them in ``returned``; the others are not shuffled.

    ``packed=True`` returns the keys and the whole row as the struct ``_row``, which is NULL for a
    key without any version. Spark knows that these rows are still partitioned and sorted by key, so
    a join on the keys neither shuffles nor sorts them again.
    """
    cols = returned or df.columns
    latest = df.groupBy(*_keys(keys)).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return latest if packed else latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_newer(
    current: DataFrame, incoming: DataFrame, keys: str | Sequence[str], version: str, incoming_unique: bool = False
) -> DataFrame:
    """Stored rows updated by strictly newer incoming versions, plus incoming rows for new keys.

    ``incoming_unique=True`` skips reducing the incoming rows to one per key, for inputs that
    already hold at most one row per key (such as an aggregation's output).
    """
    cols = current.columns
    ks = _keys(keys)
    if incoming_unique:
        inc, row = incoming.select(*cols), F.struct(*[F.col(f"i.{c}") for c in cols])
    else:
        inc, row = latest_per_key(incoming.select(*cols), ks, version, packed=True), F.col("i._row")
    # A key that arrives without any version has no row to match a stored one with.
    on = [*[F.col(f"c.{k}") == F.col(f"i.{k}") for k in ks], row.isNotNull()]
    joined = current.alias("c").join(inc.alias("i"), on, "full")
    missing = F.col(f"c.{ks[0]}").isNull()
    arrived = F.col(f"i.{ks[0]}").isNotNull()
    newer = missing | (arrived & (row[version] > F.col(f"c.{version}")))
    return joined.select(*[F.when(newer, row[c]).otherwise(F.col(f"c.{c}")).alias(c) for c in cols])


def key_range(key: str, width: int = DEFAULT_RANGE_WIDTH) -> Column:
    """Slice of a numeric key: ``floor(key / width)``."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a committed write has left at least one slice folder at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    prefix = f"{SLICE_COLUMN}="
    return any(s.isDirectory() and s.getPath().getName().startswith(prefix) for s in fs.listStatus(hadoop_path))


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, without the slice column."""
    return spark.read.parquet(path).drop(SLICE_COLUMN)


def _touched(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the slices that ``batch`` has rows for.

    Slice numbers named in a filter let the scan skip the other folders. A batch that touches more
    than ``MAX_NAMED_SLICES`` is joined instead, which reads the whole table.
    """
    # Spark infers the type of stored slice numbers from the folder names.
    slices = batch.select(F.col(SLICE_COLUMN).cast(stored.schema[SLICE_COLUMN].dataType)).distinct()
    named = [row[0] for row in slices.limit(MAX_NAMED_SLICES + 1).collect()]
    if len(named) > MAX_NAMED_SLICES:
        return stored.join(slices, SLICE_COLUMN, "left_semi")
    return stored.where(F.col(SLICE_COLUMN).isin([number for number in named if number is not None]))


def upsert(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: str | Sequence[str],
    version: str,
    slice_of: Column | None = None,
    incoming_unique: bool = False,
) -> None:
    """Merge ``incoming`` into the keyed table at ``path``, creating it on first use.

    ``slice_of`` must be a function of the key columns only (default: :func:`key_range` of the
    single key), so a key always lives in one slice. ``incoming_unique`` declares that
    ``incoming`` holds at most one row per key (see :func:`merge_newer`).
    """
    ks = _keys(keys)
    cols = incoming.columns
    if slice_of is None:
        if len(ks) != 1:
            raise ValueError("composite keys need an explicit slice_of expression")
        slice_of = key_range(ks[0])
    sliced = slice_of.alias(SLICE_COLUMN)

    def writer(df: DataFrame):
        # Rebalancing on the slice lets adaptive execution give each slice its own tasks (split
        # when large, merged when small), so a write makes a few files per slice, not one per task.
        return (
            df.hint("rebalance", SLICE_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SLICE_COLUMN)
        )

    if not table_exists(spark, path):
        fresh = incoming if incoming_unique else latest_per_key(incoming, ks, version)
        writer(fresh.select(*cols, sliced)).parquet(path)
        return
    batch = incoming.select(*cols, sliced)
    current = _touched(spark.read.parquet(path), batch).select(*cols)
    merged = merge_newer(current, batch.select(*cols), ks, version, incoming_unique).select(*cols, sliced)
    # Dynamic overwrite stages new files and replaces the touched slice folders when the whole job
    # commits, after every task has finished reading them, so a lost executor re-reads intact files.
    # The folders are then deleted and renamed one by one: only a driver that dies in that moment
    # can leave a slice missing.
    writer(merged).parquet(path)
