"""File sources and sinks: JSON lines, CSV, Parquet and text, with save modes and layouts.

The CSV options here make a write/read round trip lossless for text. Spark reads both an
unquoted empty field and a quoted ``""`` as NULL when the NULL marker is empty, so NULL is
written as ``\\N`` instead and an empty string stays ``""``. A text that starts with a backslash gets
a second one, which reading takes off again, so no text is taken for NULL. With a
``nullValue`` of the caller's, texts stay as they are. Leading and trailing blanks are never
trimmed (Spark trims them on write by default), quotes are doubled, and reads accept values
that span lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")

CSV_NULL_MARKER = "\\N"
CSV_ROUND_TRIP_OPTIONS: Mapping[str, str] = {
    "header": "true",
    "nullValue": CSV_NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_ONLY_OPTIONS: Mapping[str, str] = {"multiLine": "true"}


def _map_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns that start with a backslash."""
    columns = []
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, T.StringType):
            column = F.when(column.startswith("\\"), change(column)).otherwise(column).alias(field.name)
        columns.append(column)
    return df.select(*columns)


def write(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` to ``path`` in ``fmt`` under a save mode.

    ``errorifexists`` (the default) fails when the target exists, ``overwrite`` replaces it,
    ``append`` adds files, ``ignore`` leaves an existing target untouched.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    if fmt == "csv" and "nullValue" not in options:
        df = _map_texts(df, lambda text: F.concat(F.lit("\\"), text))
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**{**CSV_ROUND_TRIP_OPTIONS, **options})
    elif fmt == "parquet":
        writer = writer.option("compression", options.pop("compression", "snappy")).options(**options)
    else:
        writer = writer.options(**options)
    writer.save(path)


def read(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None, **options: str) -> DataFrame:
    """Read ``path`` in ``fmt``; JSON infers a schema when none is declared, CSV needs one or ``inferSchema``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**{**CSV_ROUND_TRIP_OPTIONS, **CSV_READ_ONLY_OPTIONS, **options})
    else:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    found = reader.load(path)
    if fmt == "csv" and "nullValue" not in options:
        found = _map_texts(found, lambda text: F.substr(text, F.lit(2)))
    return found


def read_json(spark: SparkSession, path: str, schema: str | None = None, **options: str) -> DataFrame:
    """JSON lines, inferring the schema when ``schema`` is None (whole numbers become BIGINT)."""
    return read(spark, path, "json", schema, **options)


def read_csv_inferred(
    spark: SparkSession, path: str, null_marker: str | None = None, **options: str
) -> DataFrame:
    """A headed, quoted CSV with column types inferred from the data.

    ``null_marker`` is the text that stands for NULL: this module's marker by default; pass
    ``""`` for files whose writer leaves NULL fields empty.
    """
    if null_marker is not None:
        options["nullValue"] = null_marker
    return read(spark, path, "csv", None, inferSchema="true", **options)


def write_layout(df: DataFrame, path: str, files: int, shuffle: bool = True, mode: str = "errorifexists") -> None:
    """Write Parquet as exactly ``files`` data files.

    ``shuffle=True`` repartitions round-robin into even parts; ``shuffle=False`` merges existing
    partitions without a shuffle (``coalesce``) and falls back to a repartition only when there
    are fewer input partitions than requested files, which ``coalesce`` cannot raise.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if shuffle or df.rdd.getNumPartitions() < files:
        laid_out = df.repartition(files)
    else:
        laid_out = df.coalesce(files)
    write(laid_out, path, "parquet", mode)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files (not markers or checksums) Spark wrote below ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)
