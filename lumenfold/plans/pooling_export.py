"""Command-line job: estimated total gain of pooled rides over a multi-year trip store, as CSV.

Run as ``python -m lumenfold.plans.pooling_export <trips-parquet> <zones-csv> <output-folder>``.

Unlike the per-bucket impact, no passenger filter is applied: every trip counts, scaled by the
observed share of small-party trips. The total is linear in the trip count, so it equals
``rows_with_known_zone * share * attempt_rate * (accept_rate * (saving - discount) + refusal_cost)``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.plans import trips as T
from lumenfold.sources import files

# Observed small-party trips and all trips of the sample the share was measured on.
SMALL_PARTY_TRIPS = 289623
SAMPLE_TRIPS = 331893


def pooling_total(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: the summed pooling impact over every (five-minute bucket, zone) with a known zone."""
    saving = T.pooling_saving(trips)
    buckets = trips.groupBy(T.five_minute_id().alias("five_min_id"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    zone_ids = zones.select(F.col("location_id").alias("pu_location_id"))
    scaled = F.col("rows") * F.lit(SMALL_PARTY_TRIPS) / F.lit(SAMPLE_TRIPS)
    impact = T.pooling_impact(scaled, saving)["total_impact"]
    return buckets.join(zone_ids, "pu_location_id", "left_semi").agg(F.sum(impact).alias("total"))


def run(spark: SparkSession, trips_path: str, zones_csv: str, out: str) -> DataFrame:
    """Read the inputs, write the one-row total as headed CSV (replacing ``out``), return it read back."""
    trips = spark.read.parquet(trips_path).select("tpep_pickup_datetime", "pu_location_id", "total_amount")
    zones = files.read_csv_inferred(spark, zones_csv)
    files.write(pooling_total(trips, zones), out, "csv", "overwrite")
    return files.read(spark, out, "csv", "total DOUBLE")


USAGE = "usage: pooling_export <trips-parquet> <zones-csv> <output-folder>"


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    session = spark or SparkSession.builder.appName("pooling-impact-export").getOrCreate()
    run(session, *args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
