"""Film records in files: JSON/CSV/Parquet round trips, JSON loads with an inferred or borrowed
schema, and the command-line export of well-rated comedies.

Run the export as ``python -m lumenfold.plans.film_files <movies.json> <output-folder>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.session import scratch_path
from lumenfold.sources import files
from lumenfold.tables import MOVIES_DDL, read_table

FORMATS = ("json", "csv", "parquet")


def write_formats(movies: DataFrame, folder: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write ``movies`` as JSON lines, headed CSV and Snappy Parquet below ``folder``; returns the paths."""
    paths = {fmt: f"{folder.rstrip('/')}/{fmt}" for fmt in FORMATS}
    for fmt, path in paths.items():
        files.write(movies, path, fmt, mode)
    return paths


def read_format(spark: SparkSession, path: str, fmt: str, ddl: str = MOVIES_DDL) -> DataFrame:
    """Read one copy back with the table's own schema."""
    return files.read(spark, path, fmt, ddl)


def format_roundtrip(spark: SparkSession, movies: DataFrame, folder: str) -> DataFrame:
    """Write all three formats and return the Parquet copy as read back."""
    paths = write_formats(movies, folder)
    return read_format(spark, paths["parquet"], "parquet")


def format_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the folder's movies through a fresh output folder below the checkpoint root."""
    return format_roundtrip(spark, read_table(spark, folder, "movies"), scratch_path(spark, "movies-formats"))


MOVIES_FORMAT_ROUNDTRIP_SQL = "SELECT * FROM movies"


def load_json(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Film records from JSON lines: inferred types, or the schema of an existing table ``like``."""
    if like is None:
        return files.read_json(spark, path)
    return spark.read.schema(like.schema).json(path)


def good_comedies(movies: DataFrame, genre: str = "Comedy", min_rating: float = 6.5) -> DataFrame:
    """Films of exactly ``genre`` rated above ``min_rating``, best first."""
    return (
        movies.where((F.col("major_genre") == genre) & (F.col("imdb_rating") > min_rating))
        .select("title", F.col("imdb_rating").alias("rating"), F.col("release_date").alias("release"))
        .orderBy(F.desc_nulls_last("rating"))
    )


def export_good_comedies(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read film JSON with inferred types, keep good comedies, overwrite ``target`` as sorted JSON.

    Returns the written rows as read back, as (title, rating, release).
    """
    movies = files.read_json(spark, source)
    files.write(good_comedies(movies), target, "json", "overwrite")
    return files.read_json(spark, target, "title STRING, rating DOUBLE, release STRING")


USAGE = "usage: film_files <movies-json-path> <output-folder>"


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    session = spark or SparkSession.builder.appName("good-comedies-export").getOrCreate()
    export_good_comedies(session, args[0], args[1])
    return 0


if __name__ == "__main__":
    sys.exit(main())
