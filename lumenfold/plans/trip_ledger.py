"""Append-only revenue ledger of the trip feed.

Each arrival day books the trips that are new and the corrections of earlier ones. A correction is
booked as the new version plus a reversal of the one it replaces, so what earlier days booked never
changes, and the sum of all entries up to a day is the revenue as it was known on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.plans.trip_feed import TRIP_KEY, TRIP_VERSION
from lumenfold.session import scratch_path
from lumenfold.sources import catalog
from lumenfold.tables import read_table

LEDGER_DDL = "pickup_day DATE, trips BIGINT, amount DECIMAL(18,2), booked_on DATE"


def entries(trips: DataFrame) -> DataFrame:
    """What each arrival day books, per pickup day: trips and amounts, reversals counted negatively.

    Copies of a version count once. Amounts are rounded to cents first, halves away from zero, and
    a missing amount is 0. Only versions of one trip are put in order together.
    """
    amount = F.coalesce(F.round("total_amount", 2).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    versions = trips.select(
        TRIP_KEY, TRIP_VERSION, F.to_date("tpep_pickup_datetime").alias("pickup_day"), amount.alias("amount")
    ).distinct()
    own = F.struct(F.col("pickup_day"), F.lit(1).alias("trips"), F.col("amount"))
    replaced = F.lag(F.struct("pickup_day", F.lit(-1).alias("trips"), (-F.col("amount")).alias("amount"))).over(
        Window.partitionBy(TRIP_KEY).orderBy(TRIP_VERSION, "pickup_day", "amount")
    )
    booked = versions.select(F.to_date(TRIP_VERSION).alias("booked_on"), own.alias("own"), replaced.alias("replaced"))
    lines = booked.select("booked_on", F.explode(F.array_compact(F.array("own", "replaced"))).alias("line"))
    return lines.groupBy("booked_on", "line.pickup_day").agg(
        F.sum("line.trips").cast("bigint").alias("trips"), F.sum("line.amount").cast("decimal(18,2)").alias("amount")
    )


def book(spark: SparkSession, database: str, table: str, trips: DataFrame, path: str | None = None) -> str:
    """Insert the entries of all arrival days that the ledger lacks; returns the table's name.

    The table is created if absent, at ``path`` if given. Days already booked are left as they are, so
    booking again changes nothing. ``trips`` holds the feed up to the last day to book.
    """
    name = catalog.create_partitioned(spark, database, table, LEDGER_DDL, "booked_on", path)
    booked = spark.table(name).select("booked_on").distinct()
    catalog.insert_into(name, entries(trips).join(booked, "booked_on", "left_anti"))
    return name


TRIPS_DAILY_LEDGER_SQL = """
WITH v AS (SELECT DISTINCT trip_id, ingested_at, CAST(tpep_pickup_datetime AS DATE) AS pickup_day,
                  CAST(round(total_amount, 2) AS DECIMAL(18,2)) AS amount FROM trips),
e AS (SELECT CAST(ingested_at AS DATE) AS booked_on, pickup_day, 1 AS n, amount FROM v
      UNION ALL
      SELECT CAST(lead(ingested_at) OVER w AS DATE), pickup_day, -1, -amount FROM v
      WINDOW w AS (PARTITION BY trip_id ORDER BY ingested_at))
SELECT booked_on, pickup_day, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM e WHERE booked_on IS NOT NULL GROUP BY 1, 2
"""


def daily_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Books the whole feed into a ledger of its own and returns the entries."""
    path = scratch_path(spark, "trips-ledger")
    table = path.rsplit("-", 1)[1]
    name = book(spark, "lumenfold_trips", f"ledger_{table}", read_table(spark, folder, "trips"), path)
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    return spark.read.schema(LEDGER_DDL).parquet(path).select("booked_on", "pickup_day", "trips", "amount")
