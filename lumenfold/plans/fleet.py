"""Cabs on the road: how many are under way at once, and which trips could have shared one.

Both analyses take the latest version of each trip, so re-sent rows change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.functions.dates import from_epoch_text, ntz_literal
from lumenfold.operators.upsert import latest_per_key
from lumenfold.plans.trip_feed import TRIP_KEY, TRIP_VERSION
from lumenfold.plans.trips import BUCKET_SECONDS, LONG_TRIP_MILES, five_minute_id
from lumenfold.tables import read_table

MONTH_START = dt.datetime(2025, 1, 1)
MONTH_END = dt.datetime(2025, 2, 1)
MAX_PARTY = 2


def fleet_peak(trips: DataFrame, start: dt.datetime = MONTH_START, end: dt.datetime = MONTH_END) -> DataFrame:
    """Per calendar day, the most trips under way at one moment and the first such moment.

    Trips picked up in [``start``, ``end``) count from pickup up to, not including, drop-off, on every
    day they touch. Each is an event of +1 and one of -1, and the trips under way are their running
    sum. Its highest point is found within each minute, then over the minutes of a day, and last the
    days are put on top of each other, so the events are read once and no task needs those of a whole day.
    """
    columns = [TRIP_KEY, TRIP_VERSION, "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    ridden = latest_per_key(trips.select(*columns), TRIP_KEY, TRIP_VERSION, returned=columns[2:]).where(
        (F.col("tpep_pickup_datetime") >= ntz_literal(start))
        & (F.col("tpep_pickup_datetime") < ntz_literal(end))
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    )
    first, last = F.to_date("tpep_pickup_datetime"), F.to_date("tpep_dropoff_datetime")
    midnights = F.when(last > first, F.sequence(F.date_add(first, 1), last)).otherwise(F.array().cast("array<date>"))

    def event(at: F.Column, change: int) -> F.Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"))

    # A midnight passed changes no count, but gives a day its row where nothing else happens.
    passed = F.transform(midnights, lambda day: event(day.cast("timestamp_ntz"), 0))
    own = F.array(event(F.col("tpep_pickup_datetime"), 1), event(F.col("tpep_dropoff_datetime"), -1))
    events = ridden.select(F.explode(F.concat(own, passed)).alias("event")).groupBy("event.at").agg(
        F.sum("event.change").alias("change")
    )
    events = events.select("at", "change", F.to_date("at").alias("day"), (F.hour("at") * 60 + F.minute("at")).alias("minute"))

    def before(*keys: str) -> F.Column:
        """The sum of all changes before this row's, among the rows that share all ``keys`` but the last."""
        earlier = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("change").over(earlier), F.lit(0))

    def highest(trips: F.Column) -> F.Column:
        """The most trips, negated so that the least struct is also the earliest of equal ones."""
        return F.min(F.struct((-trips).alias("negated"), F.col("at"))).alias("peak")

    total = F.sum("change").alias("change")
    peak = [F.col("peak.at").alias("at"), (F.col("before") - F.col("peak.negated")).alias("trips")]
    minutes = events.withColumn("before", before("day", "minute", "at")).groupBy("day", "minute").agg(
        total, highest(F.col("before") + F.col("change"))
    )
    days = minutes.withColumn("before", before("day", "minute")).select("day", "change", *peak).groupBy("day").agg(
        total, highest(F.col("trips"))
    )
    # There is one row a day now, so one task can order them.
    return days.withColumn("before", before("day")).select("day", *peak).where("trips > 0").select(
        "day", F.col("trips").alias("peak_trips"), F.col("at").alias("peak_at")
    )


TRIPS_FLEET_PEAK_SQL = """
WITH v AS (SELECT arg_max(tpep_pickup_datetime, ingested_at) AS p, arg_max(tpep_dropoff_datetime, ingested_at) AS d
           FROM trips GROUP BY trip_id),
r AS (SELECT p, d FROM v WHERE p >= TIMESTAMP '2025-01-01' AND p < TIMESTAMP '2025-02-01' AND d > p),
e AS (SELECT p AS t, 1 AS c FROM r UNION ALL SELECT d, -1 FROM r
      UNION ALL SELECT CAST(unnest(generate_series(CAST(p AS DATE) + 1, CAST(d AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP), 0 FROM r),
g AS (SELECT t, sum(c) AS c FROM e GROUP BY t),
s AS (SELECT t, sum(c) OVER (ORDER BY t) AS n FROM g),
m AS (SELECT t, n, max(n) OVER (PARTITION BY CAST(t AS DATE)) AS m FROM s)
SELECT CAST(t AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, min(t) FILTER (WHERE n = m) AS peak_at
FROM m WHERE m > 0 GROUP BY 1
"""


def fleet_peak_job(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_peak(read_table(spark, folder, "trips"))


def shared_rides(trips: DataFrame, zones: DataFrame, max_party: int = MAX_PARTY, max_miles: float = LONG_TRIP_MILES) -> DataFrame:
    """Pairs of short trips of small parties that could have taken one cab.

    Trips are close if they start in the same five minutes and zone and end in the same borough. In
    order of pickup time and trip id, the first shares with the second, the third with the fourth,
    and so on; a last odd one rides alone. Five minutes of one zone bound what is ordered at once.
    """
    columns = [TRIP_KEY, TRIP_VERSION, "tpep_pickup_datetime", "passenger_count", "trip_distance", "pu_location_id",
               "do_location_id"]
    small = latest_per_key(trips.select(*columns), TRIP_KEY, TRIP_VERSION).where(
        (F.col("passenger_count") <= max_party) & (F.col("trip_distance") < max_miles)
    )
    drop_offs = zones.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("dropoff_borough"))
    pickups = zones.select(F.col("location_id").alias("pu_location_id"))
    known = small.join(pickups, "pu_location_id", "left_semi").join(drop_offs, "do_location_id")
    close = Window.partitionBy("bucket", "pu_location_id", "dropoff_borough").orderBy("tpep_pickup_datetime", TRIP_KEY)
    placed = known.withColumn("bucket", five_minute_id()).select(
        "bucket", "pu_location_id", "dropoff_borough", F.row_number().over(close).alias("place"),
        F.col(TRIP_KEY).alias("first_trip_id"), F.lead(TRIP_KEY).over(close).alias("second_trip_id"),
        (F.col("passenger_count") + F.lead("passenger_count").over(close)).alias("passengers"),
    )
    return placed.where((F.col("place") % 2 == 1) & F.col("second_trip_id").isNotNull()).select(
        "first_trip_id", "second_trip_id", from_epoch_text(F.col("bucket") * BUCKET_SECONDS).alias("approximate_datetime"),
        "pu_location_id", "dropoff_borough", "passengers",
    )


TRIPS_SHARED_RIDES_SQL = """
WITH v AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1),
c AS (SELECT v.*, z.borough, CAST(round(floor(epoch(tpep_pickup_datetime)) / 300) AS BIGINT) AS b
      FROM v JOIN taxi_zones z ON v.do_location_id = z.location_id
      WHERE passenger_count < 3 AND trip_distance < 30 AND pu_location_id IN (SELECT location_id FROM taxi_zones)),
n AS (SELECT *, row_number() OVER (PARTITION BY b, pu_location_id, borough ORDER BY tpep_pickup_datetime, trip_id) - 1 AS i FROM c)
SELECT x.trip_id AS first_trip_id, y.trip_id AS second_trip_id,
       strftime(make_timestamp(x.b * 300 * 1000000), '%Y-%m-%d %H:%M:%S') AS approximate_datetime,
       x.pu_location_id, x.borough AS dropoff_borough, x.passenger_count + y.passenger_count AS passengers
FROM n x JOIN n y ON x.b = y.b AND x.pu_location_id = y.pu_location_id AND x.borough IS NOT DISTINCT FROM y.borough
  AND x.i % 2 = 0 AND y.i = x.i + 1
"""


def shared_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_rides(read_table(spark, folder, "trips"), read_table(spark, folder, "taxi_zones"))
