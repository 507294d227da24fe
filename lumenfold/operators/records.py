"""Record-style operations on DataFrames: binding to a declared record type, grouping by a key
function, whole-record pairs from a join, mapping records with arbitrary Python, and moving
records between a DataFrame and an RDD.

Prefer the expression forms; :func:`map_records` runs Python on Arrow batches and is the
escape hatch for logic that no built-in expression covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a record type by field name: reorder, drop extras and up-cast safely.

    Fails (at analysis time) when a field is missing or a value cannot be cast without loss.
    """
    return df.to(schema)


def group_count(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Rows per value of a key computed from each record (a key function as an expression)."""
    return df.groupBy(key.alias(name)).count()


def pairs(left: DataFrame, right: DataFrame, on: Column, how: str = "inner",
          left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Join keeping each side as one whole struct column; a missing side is a NULL struct."""
    l_cols = [F.col(f"_l.{c}") for c in left.columns]
    r_cols = [F.col(f"_r.{c}") for c in right.columns]
    joined = left.alias("_l").join(right.alias("_r"), on, how)
    l_present = F.lit(True) if how in ("inner", "left", "left_outer") else _any_not_null(l_cols)
    r_present = F.lit(True) if how in ("inner", "right", "right_outer") else _any_not_null(r_cols)
    return joined.select(
        F.when(l_present, F.struct(*l_cols)).alias(left_name),
        F.when(r_present, F.struct(*r_cols)).alias(right_name),
    )


def _any_not_null(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c.isNotNull()
    return out


def map_records(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Transform records with arbitrary pandas code, one Arrow batch at a time per task."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(per_batch, schema)


def to_rdd(df: DataFrame) -> RDD:
    """The records as an RDD of Rows, for code that needs per-partition imperative logic."""
    return df.rdd


def from_rdd(spark: SparkSession, rdd: RDD, schema: T.StructType | str) -> DataFrame:
    """Records of an RDD back into a DataFrame with a declared schema."""
    return spark.createDataFrame(rdd, schema)
