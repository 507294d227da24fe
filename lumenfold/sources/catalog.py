"""Session catalog: databases, managed tables, external file tables and SQL-populated tables.

Every statement is repeatable: databases are created only if absent, tables are replaced,
and the session's current database is restored afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lumenfold.sources import files


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def using_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Create ``database`` if absent, make it current, and restore the previous one on exit."""
    previous = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def save_managed(df: DataFrame, database: str, table: str) -> str:
    """Save ``df`` as a managed table ``database.table``, replacing an older one; returns the name."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    name = f"{_quote(database)}.{_quote(table)}"
    df.write.mode("overwrite").saveAsTable(name)
    return name


def create_external_csv(df: DataFrame, database: str, table: str, path: str, replace: bool = False) -> str:
    """Write ``df`` as headed CSV at ``path`` and register an external table over those files.

    Dropping an external table removes only its catalog entry; the files at ``path`` remain.
    Existing files at ``path`` make this fail unless ``replace`` is set.
    """
    spark = df.sparkSession
    # SQL reads the files as they are, so texts must not be escaped.
    files.write(df, path, "csv", "overwrite" if replace else "errorifexists", nullValue=files.CSV_NULL_MARKER)
    name = f"{_quote(database)}.{_quote(table)}"
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    read_options = {**files.CSV_ROUND_TRIP_OPTIONS, **files.CSV_READ_ONLY_OPTIONS}
    options = ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in read_options.items())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options}) LOCATION {_literal(path)}")
    return name


def _literal(text: str) -> str:
    """A SQL string literal for ``text``, with backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def insert_rows(spark: SparkSession, database: str, table: str, ddl: str, query: DataFrame) -> str:
    """Create (or replace) a Parquet table with ``ddl`` columns and load it with ``INSERT INTO``."""
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet")
    query.createOrReplaceTempView("_lumenfold_insert_source")
    spark.sql(f"INSERT INTO {name} SELECT * FROM _lumenfold_insert_source")
    spark.catalog.dropTempView("_lumenfold_insert_source")
    return name


def create_partitioned(
    spark: SparkSession, database: str, table: str, ddl: str, partition: str, path: str | None = None
) -> str:
    """Create a Parquet table partitioned by ``partition`` if it is absent, over the files at ``path`` if given."""
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    location = f" LOCATION {_literal(path)}" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({_quote(partition)}){location}")
    return name


def insert_into(name: str, rows: DataFrame) -> None:
    """Append ``rows`` to the table ``name``, matching columns by name."""
    rows.sparkSession.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=rows)
