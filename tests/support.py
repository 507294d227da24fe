"""Test helpers: a local session, DuckDB over a Parquet folder, and order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession


def local_session() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lumenfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-warehouse-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-checkpoints-", dir="/tmp"))
    return session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm_value(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm_value(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows, check_nonempty: bool = True):
    got = normalise(tuple(r) for r in df.collect())
    exp = normalise(expected_rows)
    if check_nonempty:
        assert exp, "reference result is empty; the comparison would pass vacuously"
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if got != exp:
        g, e = set(got), set(exp)
        raise AssertionError(
            f"only in Spark: {sorted(g - e, key=repr)[:5]}\nonly in reference: {sorted(e - g, key=repr)[:5]}"
        )
