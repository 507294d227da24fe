"""Trip feed maintenance: validated ingestion with a quarantine, keyed latest-version tables,
an audit of corrected trips, and file compaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.functions.dates import ntz_literal
from lumenfold.operators import upsert as U
from lumenfold.session import scratch_path
from lumenfold.sources import files
from lumenfold.tables import TRIPS_DDL, read_table, schema_of

TRIP_KEY = "trip_id"
TRIP_VERSION = "ingested_at"
MONTH_START = dt.datetime(2025, 1, 1)
MONTH_END = dt.datetime(2025, 2, 1)

# Validation rules in the order they are checked; the first one a row fails is its reason.
RULES = (
    "pickup_outside_month",
    "dropoff_before_pickup",
    "negative_distance",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
)


class SchemaMismatch(ValueError):
    """Input files whose columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, ddl: str = TRIPS_DDL) -> None:
    """Raise :class:`SchemaMismatch` unless the files at ``path`` have exactly the declared columns."""
    declared = _shape(schema_of(ddl))
    found = _shape(spark.read.parquet(path).schema)
    if found != declared:
        missing = sorted(set(declared) - set(found))
        extra = sorted(set(found) - set(declared))
        raise SchemaMismatch(f"schema of {path} differs from the declared one; missing {missing}, unexpected {extra}")


def classify(
    trips: DataFrame, zones: DataFrame, month_start: dt.datetime = MONTH_START, month_end: dt.datetime = MONTH_END
) -> DataFrame:
    """Distinct trip rows with ``reason``: the first validation rule they fail, NULL when valid.

    Exact re-sends are removed; corrections (later ``ingested_at``) stay as rows of their own.
    Since (trip_id, ingested_at) fixes the whole row, a whole-row ``distinct`` removes the same
    rows as de-duplicating on that pair, and it plans as a hash aggregate, where de-duplicating
    on a subset of columns needs a sort-based ``first()`` over every other column.
    """
    ids = zones.select(F.col("location_id"))
    pu = ids.select(F.col("location_id").alias("pu_location_id"), F.lit(True).alias("_pu"))
    do = ids.select(F.col("location_id").alias("do_location_id"), F.lit(True).alias("_do"))
    distinct = trips.distinct()
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    start, end = ntz_literal(month_start), ntz_literal(month_end)
    reason = (
        F.when((pickup < start) | (pickup >= end), RULES[0])
        .when(dropoff < pickup, RULES[1])
        .when(F.col("trip_distance") < 0, RULES[2])
        .when(F.col("_pu").isNull(), RULES[3])
        .when(F.col("_do").isNull(), RULES[4])
    )
    return (
        distinct.join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .select(*trips.columns, reason.alias("reason"))
    )


def ingest_validated(
    spark: SparkSession,
    trips_path: str,
    zones: DataFrame,
    valid_path: str,
    quarantine_path: str,
    ddl: str = TRIPS_DDL,
    replace: bool = False,
) -> DataFrame:
    """Check the schema, de-duplicate, validate, and write valid rows partitioned by pickup date.

    Invalid rows go to ``quarantine_path`` with their reason. The classified rows are persisted
    (memory, spilling to disk) so both writes share one scan and one de-duplication shuffle; a
    lost executor recomputes its part from the lineage. Existing output folders make the job
    fail unless ``replace`` is set. Returns the valid table read back.
    """
    check_schema(spark, trips_path, ddl)
    trips = spark.read.schema(ddl).parquet(trips_path)
    mode = "overwrite" if replace else "errorifexists"
    classified = classify(trips, zones).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = classified.where(F.col("reason").isNull()).drop("reason")
        dated = valid.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
        # Rebalance by date: adaptive execution sizes the tasks per date (splitting a busy day,
        # merging quiet ones), so each date folder gets a few files rather than one per task.
        dated.hint("rebalance", "pickup_date").write.mode(mode).partitionBy("pickup_date").parquet(valid_path)
        classified.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    finally:
        classified.unpersist()
    # Without any valid row there is no file to take a schema from.
    return spark.read.schema(f"{ddl}, pickup_date DATE").parquet(valid_path)


def ingest_validated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's trips into a fresh valid table and quarantine below the checkpoint root."""
    out = scratch_path(spark, "trips-ingest")
    return ingest_validated(
        spark, f"{folder.rstrip('/')}/trips.parquet", read_table(spark, folder, "taxi_zones"), f"{out}/valid",
        f"{out}/quarantine",
    )


def upsert_latest(spark: SparkSession, table_path: str, incoming: DataFrame) -> DataFrame:
    """Merge trip rows into the keyed table at ``table_path``; returns the table's rows."""
    U.upsert(spark, table_path, incoming, TRIP_KEY, TRIP_VERSION)
    return U.read_keyed_table(spark, table_path)


def upsert_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole feed into a fresh keyed table and return it: one row per trip, its newest version."""
    return upsert_latest(spark, scratch_path(spark, "trips-latest"), read_table(spark, folder, "trips"))


TRIPS_UPSERT_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) AS rn FROM trips) WHERE rn = 1
"""


def compact(spark: SparkSession, trips: DataFrame, path: str, files_out: int = 8, shuffle: bool = True) -> DataFrame:
    """Rewrite ``trips`` as exactly ``files_out`` Parquet files and return the rows read back."""
    files.write_layout(trips, path, files_out, shuffle=shuffle)
    return spark.read.parquet(path)


def compact_job(spark: SparkSession, folder: str) -> DataFrame:
    return compact(spark, read_table(spark, folder, "trips"), scratch_path(spark, "trips-compact"))


TRIPS_COMPACT_FILES_SQL = "SELECT * FROM trips"
TRIPS_INGEST_VALIDATED_SQL = """
SELECT DISTINCT t.*, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date FROM trips t
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND t.tpep_pickup_datetime < TIMESTAMP '2025-02-01'
  AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime AND t.trip_distance >= 0
  AND t.pu_location_id IN (SELECT location_id FROM taxi_zones)
  AND t.do_location_id IN (SELECT location_id FROM taxi_zones)
"""


def correction_audit(trips: DataFrame) -> DataFrame:
    """Per trip delivered in more than one version: the first and latest tip and total, and the change.

    Versions are the distinct ``ingested_at`` values of a trip (exact re-sends count once). All
    values come from mergeable aggregates keyed by trip, so no trip's versions are gathered.
    """
    versions = trips.select(TRIP_KEY, TRIP_VERSION, "tip_amount", "total_amount").distinct()
    return (
        versions.groupBy(TRIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(F.struct("tip_amount", "total_amount"), TRIP_VERSION).alias("first"),
            F.max_by(F.struct("tip_amount", "total_amount"), TRIP_VERSION).alias("latest"),
        )
        .where(F.col("versions") > 1)
        .select(
            TRIP_KEY,
            "versions",
            F.col("first.tip_amount").alias("first_tip"),
            F.col("latest.tip_amount").alias("latest_tip"),
            F.col("first.total_amount").alias("first_total"),
            F.col("latest.total_amount").alias("latest_total"),
            (F.col("latest.total_amount") - F.col("first.total_amount")).alias("total_change"),
        )
    )


TRIPS_CORRECTION_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT trip_id, ingested_at, tip_amount, total_amount FROM trips)
SELECT trip_id, CAST(count(*) AS BIGINT) AS versions,
       arg_min(tip_amount, ingested_at) AS first_tip, arg_max(tip_amount, ingested_at) AS latest_tip,
       arg_min(total_amount, ingested_at) AS first_total, arg_max(total_amount, ingested_at) AS latest_total,
       arg_max(total_amount, ingested_at) - arg_min(total_amount, ingested_at) AS total_change
FROM v GROUP BY trip_id HAVING count(*) > 1
"""


def correction_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return correction_audit(read_table(spark, folder, "trips"))
