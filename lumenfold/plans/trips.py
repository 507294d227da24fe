"""Taxi trip analyses: pickups by zone, borough, hour and rate code, distance profiles,
ride-pooling candidates and their money impact, basket/zone matching, calendars, late
arrivals, tip shares and route duration percentiles.

Each analysis is a function of DataFrames (``trips``, ``zones``) returning a lazy DataFrame,
plus a ``*_job(spark, folder)`` form that reads the tables from a Parquet folder.

Scale notes. Every count aggregates the trip feed *before* it meets the zone lookup, so the
join sees at most one row per zone (or zone pair, or bucket) and the pre-aggregation runs
map-side; a hot pickup zone therefore costs one partial-aggregate row per task, not a skewed
shuffle. The zone lookup is broadcast only behind a row-count check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.dates import epoch_seconds, from_epoch_text, ntz_literal, round_half_up, truncate_to_hour
from lumenfold.tables import read_table

LONG_TRIP_MILES = 30
BUCKET_SECONDS = 300

# Rate code descriptions of the trip feed's rate code ids.
RATE_CODE_DESCRIPTIONS = [
    (1, "Standard"),
    (2, "Airport flat fare"),
    (3, "Out of area"),
    (4, "Long distance"),
    (5, "Negotiated"),
    (6, "Group ride"),
]

# Ride-pooling model: share of the mean fare a pooled rider saves, the share of small-party
# trips offered pooling, the share that accept it, the discount, and the extra cost per refusal.
POOL_SAVING_SHARE = 0.6
POOL_ATTEMPT_RATE = 0.05
POOL_ACCEPT_RATE = 0.3
POOL_DISCOUNT = 5.0
POOL_REJECT_COST = 2.0


def _zones(zones: DataFrame, id_name: str, *cols: str) -> DataFrame:
    return zones.select(F.col("location_id").alias(id_name), *cols)


def hour_of_day() -> F.Column:
    """Wall-clock hour (0-23) of the pickup; zone-less timestamps need no conversion."""
    return F.hour("tpep_pickup_datetime").alias("hour_of_day")


def is_long(threshold: float = LONG_TRIP_MILES) -> F.Column:
    return (F.col("trip_distance") >= F.lit(threshold)).alias("is_long")


def pickups_by_zone(
    trips: DataFrame, zones: DataFrame, limit: int | None = None, location: str = "pu_location_id"
) -> DataFrame:
    """Trips per zone id of ``location`` (pickups by default, ``do_location_id`` for drop-offs)
    with the zone's borough and name, busiest first, optionally only the ``limit`` busiest.

    Ids without a zone row drop out; zones are never merged by name, since names repeat.
    """
    counts = trips.groupBy(location).agg(F.count(F.lit(1)).alias("total_trips"))
    out = (
        counts.join(_zones(zones, location, "borough", "zone"), location)
        .select(location, "total_trips", "borough", "zone")
        .orderBy(F.desc("total_trips"))
    )
    return out.limit(limit) if limit is not None else out


TRIPS_PICKUPS_BY_ZONE_SQL = """
SELECT t.pu_location_id, CAST(count(*) AS BIGINT) AS total_trips, z.borough, z.zone
FROM trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
GROUP BY t.pu_location_id, z.borough, z.zone
ORDER BY total_trips DESC
"""


def pickups_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per-zone pickup counts summed per borough text, busiest first."""
    return (
        pickups_by_zone(trips, zones)
        .groupBy("borough")
        .agg(F.sum("total_trips").alias("total_trips"))
        .orderBy(F.desc("total_trips"))
    )


TRIPS_PICKUPS_BY_BOROUGH_SQL = """
SELECT z.borough, CAST(count(*) AS BIGINT) AS total_trips
FROM trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
GROUP BY z.borough
ORDER BY total_trips DESC
"""


def by_hour(trips: DataFrame) -> DataFrame:
    """Pickups per wall-clock hour of day, busiest first."""
    return (
        trips.groupBy(hour_of_day()).agg(F.count(F.lit(1)).alias("total_trips")).orderBy(F.desc("total_trips"))
    )


TRIPS_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS total_trips
FROM trips GROUP BY 1 ORDER BY total_trips DESC
"""


def distance_stats(trips: DataFrame, threshold: int = LONG_TRIP_MILES) -> DataFrame:
    """One row: count, threshold, mean, sample standard deviation, minimum and maximum distance."""
    d = F.col("trip_distance")
    return trips.agg(
        F.count(F.lit(1)).alias("count"),
        F.lit(threshold).cast("int").alias("threshold"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("stddev"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
    )


TRIPS_DISTANCE_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count, CAST(30 AS INTEGER) AS threshold, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS stddev, min(trip_distance) AS min, max(trip_distance) AS max
FROM trips
"""


def by_length(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Row counts of long (distance at or above ``threshold``) and short trips."""
    return trips.groupBy(is_long(threshold)).agg(F.count(F.lit(1)).alias("count"))


TRIPS_BY_LENGTH_SQL = """
SELECT trip_distance >= 30 AS is_long, CAST(count(*) AS BIGINT) AS count FROM trips GROUP BY 1
"""


def by_hour_length(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Pickups per hour of day and long/short class, busiest first."""
    return (
        trips.groupBy(hour_of_day(), is_long(threshold))
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.desc("total_trips"))
    )


TRIPS_BY_HOUR_LENGTH_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, trip_distance >= 30 AS is_long,
       CAST(count(*) AS BIGINT) AS total_trips
FROM trips GROUP BY 1, 2 ORDER BY total_trips DESC
"""


def route_popularity(trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Trips per (long/short, pickup id, drop-off id) with both zone names, by ids not names."""
    counts = trips.groupBy(is_long(threshold), "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    return (
        counts.join(_zones(zones, "pu_location_id", F.col("zone").alias("pickup_zone")), "pu_location_id")
        .join(_zones(zones, "do_location_id", F.col("zone").alias("dropoff_zone")), "do_location_id")
        .select("is_long", "pu_location_id", "do_location_id", "pickup_zone", "dropoff_zone", "total_trips")
        .orderBy("is_long", F.desc("total_trips"))
    )


def route_popularity_where(
    trips: DataFrame, zones: DataFrame, predicate: F.Column
) -> DataFrame:
    """Trips per pickup/drop-off pair among the trips matching ``predicate``, busiest first."""
    counts = trips.where(predicate).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    return (
        counts.join(_zones(zones, "pu_location_id", F.col("zone").alias("pickup_zone")), "pu_location_id")
        .join(_zones(zones, "do_location_id", F.col("zone").alias("dropoff_zone")), "do_location_id")
        .select("pu_location_id", "do_location_id", "pickup_zone", "dropoff_zone", "total_trips")
        .orderBy(F.desc("total_trips"))
    )


TRIPS_ROUTE_POPULARITY_SQL = """
SELECT t.trip_distance >= 30 AS is_long, t.pu_location_id, t.do_location_id,
       pz.zone AS pickup_zone, dz.zone AS dropoff_zone, CAST(count(*) AS BIGINT) AS total_trips
FROM trips t
JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
JOIN taxi_zones dz ON t.do_location_id = dz.location_id
GROUP BY 1, 2, 3, 4, 5
ORDER BY is_long, total_trips DESC
"""


def by_category(trips: DataFrame, column: str = "ratecode_id") -> DataFrame:
    """Trips per value of a category column (NULL its own group), most used first."""
    return trips.groupBy(column).agg(F.count(F.lit(1)).alias("total_trips")).orderBy(F.desc("total_trips"))


TRIPS_BY_RATE_CODE_SQL = """
SELECT ratecode_id, CAST(count(*) AS BIGINT) AS total_trips FROM trips GROUP BY 1 ORDER BY total_trips DESC
"""


def category_daily(trips: DataFrame, column: str = "ratecode_id") -> DataFrame:
    """Trips per pickup calendar day and category value, in day order."""
    return (
        trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_day"), column)
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy("pickup_day")
    )


TRIPS_RATE_CODE_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, ratecode_id, CAST(count(*) AS BIGINT) AS total_trips
FROM trips GROUP BY 1, 2 ORDER BY pickup_day
"""


def rate_code_names(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips per rate code with its description from a small lookup (NULL when absent)."""
    counts = by_category(trips, "ratecode_id")
    return counts.join(lookup, "ratecode_id", "left").select(
        "ratecode_id", "description", "total_trips"
    )


def rate_code_lookup(spark: SparkSession) -> DataFrame:
    """The inline rate-code lookup as a DataFrame."""
    return spark.createDataFrame(RATE_CODE_DESCRIPTIONS, "ratecode_id INT, description STRING")


TRIPS_RATE_CODE_NAMES_SQL = """
WITH lookup(ratecode_id, description) AS (
  VALUES (1, 'Standard'), (2, 'Airport flat fare'), (3, 'Out of area'), (4, 'Long distance'),
         (5, 'Negotiated'), (6, 'Group ride'))
SELECT t.ratecode_id, l.description, CAST(count(*) AS BIGINT) AS total_trips
FROM trips t LEFT JOIN lookup l ON t.ratecode_id = l.ratecode_id
GROUP BY 1, 2
"""


def groupable_share(trips: DataFrame, max_party: int = 2) -> DataFrame:
    """Trips with at most ``max_party`` passengers against all trips, in one pass."""
    return trips.agg(
        F.count_if(F.col("passenger_count") <= max_party).alias("groupable_trips"),
        F.count(F.lit(1)).alias("total_trips"),
    ).withColumn("share", F.col("groupable_trips") / F.col("total_trips"))


TRIPS_GROUPABLE_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE passenger_count < 3) AS BIGINT) AS groupable_trips,
       CAST(count(*) AS BIGINT) AS total_trips,
       count(*) FILTER (WHERE passenger_count < 3) / count(*) AS share
FROM trips
"""


def five_minute_id(ts: str = "tpep_pickup_datetime") -> F.Column:
    """Bucket number: epoch seconds / 300, rounded half up, so each bucket centres on its label."""
    return round_half_up(epoch_seconds(ts) / F.lit(BUCKET_SECONDS))


def epoch_labels(trips: DataFrame) -> DataFrame:
    """Per trip row: pickup epoch seconds, five-minute bucket label and rounded duration in minutes."""
    pickup = epoch_seconds("tpep_pickup_datetime")
    dropoff = epoch_seconds("tpep_dropoff_datetime")
    return trips.select(
        "trip_id",
        "ingested_at",
        pickup.alias("pickup_epoch"),
        from_epoch_text(round_half_up(pickup / F.lit(BUCKET_SECONDS)) * BUCKET_SECONDS).alias("bucket_label"),
        F.round((dropoff - pickup) / F.lit(60.0), 0).cast("int").alias("duration_minutes"),
    )


TRIPS_EPOCH_LABELS_SQL = """
SELECT trip_id, ingested_at,
       CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS pickup_epoch,
       strftime(make_timestamp(CAST(round(floor(epoch(tpep_pickup_datetime)) / 300) AS BIGINT) * 300 * 1000000),
                '%Y-%m-%d %H:%M:%S') AS bucket_label,
       CAST(round((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0) AS INTEGER)
         AS duration_minutes
FROM trips
"""


def share_candidates(trips: DataFrame, zones: DataFrame, max_party: int = 2) -> DataFrame:
    """Small-party trips counted and fare-summed per five-minute bucket and pickup zone, named.

    Aggregation happens before the zone join, so the join sees one row per (bucket, zone).
    """
    buckets = (
        trips.where(F.col("passenger_count") <= max_party)
        .groupBy(five_minute_id().alias("five_min_id"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_amount"))
    )
    return buckets.join(_zones(zones, "pu_location_id", "borough", "zone"), "pu_location_id").select(
        "pu_location_id",
        "total_trips",
        "total_amount",
        from_epoch_text(F.col("five_min_id") * BUCKET_SECONDS).alias("approximate_datetime"),
        "borough",
        "zone",
    )


TRIPS_SHARE_CANDIDATES_SQL = """
WITH b AS (
  SELECT CAST(round(floor(epoch(tpep_pickup_datetime)) / 300) AS BIGINT) AS five_min_id, pu_location_id,
         CAST(count(*) AS BIGINT) AS total_trips, sum(total_amount) AS total_amount
  FROM trips WHERE passenger_count < 3 GROUP BY 1, 2)
SELECT b.pu_location_id, b.total_trips, b.total_amount,
       strftime(make_timestamp(b.five_min_id * 300 * 1000000), '%Y-%m-%d %H:%M:%S') AS approximate_datetime,
       z.borough, z.zone
FROM b JOIN taxi_zones z ON b.pu_location_id = z.location_id
"""


def pooling_saving(trips: DataFrame) -> F.Column:
    """Scalar subquery: the saving share times the mean total amount over all trip rows."""
    return trips.agg(F.lit(POOL_SAVING_SHARE) * F.avg("total_amount")).scalar()


def pooling_impact(trip_count: F.Column, saving: F.Column) -> dict[str, F.Column]:
    """The pooling model's columns for a number of trips, keyed by output name."""
    grouped = trip_count * F.lit(POOL_ATTEMPT_RATE)
    accepted = grouped * F.lit(POOL_ACCEPT_RATE) * (saving - F.lit(POOL_DISCOUNT))
    rejected = grouped * F.lit(1 - POOL_ACCEPT_RATE) * F.lit(POOL_REJECT_COST)
    return {
        "grouped_rides": grouped,
        "accepted_impact": accepted,
        "rejected_impact": rejected,
        "total_impact": accepted + rejected,
    }


def share_impact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Money gained or lost by offering pooled rides, per five-minute bucket and zone.

    The saving is a scalar subquery over every trip row, so the plan stays lazy and needs no
    one-row cross join.
    """
    saving = pooling_saving(trips)
    candidates = share_candidates(trips, zones)
    return candidates.select(
        "approximate_datetime",
        "pu_location_id",
        "total_trips",
        *[c.alias(name) for name, c in pooling_impact(F.col("total_trips"), saving).items()],
    )


def share_impact_total(impact: DataFrame) -> DataFrame:
    """Grand total of the pooling impact over all buckets and zones."""
    return impact.agg(F.sum("total_impact").alias("total_impact"))


TRIPS_SHARE_IMPACT_SQL = """
WITH s AS (SELECT 0.6 * avg(total_amount) AS saving FROM trips),
b AS (
  SELECT CAST(round(floor(epoch(tpep_pickup_datetime)) / 300) AS BIGINT) AS five_min_id, pu_location_id,
         CAST(count(*) AS BIGINT) AS total_trips
  FROM trips WHERE passenger_count < 3 GROUP BY 1, 2)
SELECT strftime(make_timestamp(b.five_min_id * 300 * 1000000), '%Y-%m-%d %H:%M:%S') AS approximate_datetime,
       b.pu_location_id, b.total_trips,
       b.total_trips * 0.05::DOUBLE AS grouped_rides,
       b.total_trips * 0.05::DOUBLE * 0.3::DOUBLE * (s.saving - 5) AS accepted_impact,
       b.total_trips * 0.05::DOUBLE * 0.7::DOUBLE * 2 AS rejected_impact,
       b.total_trips * 0.05::DOUBLE * 0.3::DOUBLE * (s.saving - 5)
         + b.total_trips * 0.05::DOUBLE * 0.7::DOUBLE * 2 AS total_impact
FROM b JOIN taxi_zones z ON b.pu_location_id = z.location_id CROSS JOIN s
"""


def empty_buckets(
    trips: DataFrame,
    month_start: dt.datetime = dt.datetime(2025, 1, 1),
    month_end: dt.datetime = dt.datetime(2025, 2, 1),
) -> DataFrame:
    """Per pickup zone, the five-minute slots of the month with no pickup.

    Counts the occupied (zone, slot) pairs with a two-level aggregation: map-side distinct
    first, so a hot zone never gathers its rows in one place.
    """
    n_slots = int((month_end - month_start).total_seconds()) // BUCKET_SECONDS
    ts = F.col("tpep_pickup_datetime")
    start_epoch = int((month_start - dt.datetime(1970, 1, 1)).total_seconds())
    slot = F.floor((epoch_seconds("tpep_pickup_datetime") - F.lit(start_epoch)) / F.lit(BUCKET_SECONDS))
    occupied = (
        trips.where((ts >= ntz_literal(month_start)) & (ts < ntz_literal(month_end)))
        .select("pu_location_id", slot.alias("slot"))
        .distinct()
    )
    return occupied.groupBy("pu_location_id").agg(
        (F.lit(n_slots) - F.count(F.lit(1))).cast("bigint").alias("empty_buckets")
    )


TRIPS_EMPTY_BUCKETS_SQL = """
SELECT pu_location_id,
       CAST(8928 - count(DISTINCT floor((epoch(tpep_pickup_datetime) - epoch(TIMESTAMP '2025-01-01')) / 300))
            AS BIGINT) AS empty_buckets
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01'
GROUP BY pu_location_id
"""


def _basket_dropoffs(trips: DataFrame) -> DataFrame:
    """Distinct (pickup zone, pickup hour, drop-off id): a basket's membership set, de-duplicated map-side."""
    return trips.select(
        "pu_location_id",
        truncate_to_hour("tpep_pickup_datetime").alias("hour_start"),
        "do_location_id",
    ).distinct()


def dropoff_zone_lists(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Hourly pickup baskets matched to each zone record whose id occurs among their drop-offs.

    A membership join written as an equi-join on distinct members, so the planner uses a hash
    join instead of a nested loop over ``array_contains``, and no basket list is ever built.
    """
    members = _basket_dropoffs(trips)
    return members.join(
        _zones(zones, "do_location_id", F.col("location_id").alias("location_id"), "zone"), "do_location_id"
    ).select("pu_location_id", "hour_start", "location_id", "zone")


TRIPS_DROPOFF_ZONE_LISTS_SQL = """
SELECT DISTINCT t.pu_location_id, date_trunc('hour', t.tpep_pickup_datetime) AS hour_start, z.location_id, z.zone
FROM trips t JOIN taxi_zones z ON t.do_location_id = z.location_id
"""


def zone_list_outer(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Full outer membership match of hourly baskets and zone records, each side a whole struct.

    Matched pairs, plus each basket none of whose ids is a zone (NULL zone), plus each zone in
    no basket (NULL basket). Unmatched elements of a basket that has a match add nothing.

    The trips are read once: their distinct (basket, drop-off id) members, tagged with the
    matching zone record, are checkpointed. That table is bounded by pickup zones x hours x
    drop-off ids, whatever the trip volume, and the three branches (matched pairs, baskets
    without a match, zones without a basket) read it with hash aggregates instead of
    re-scanning the trips.
    """
    z = zones.select("location_id", "zone")
    lookup = z.select(F.col("location_id").alias("do_location_id"), "location_id", "zone")
    tagged = _basket_dropoffs(trips).join(lookup, "do_location_id", "left").checkpoint(eager=True)
    matched = tagged.where(F.col("location_id").isNotNull())
    basket = F.struct("pu_location_id", "hour_start").alias("basket")
    zone_record = F.struct("location_id", "zone").alias("zone")
    lonely_baskets = (
        tagged.groupBy("pu_location_id", "hour_start")
        .agg(F.max(F.col("location_id").isNotNull()).alias("any_match"))
        .where(~F.col("any_match"))
    )
    lonely_zones = z.join(matched.select("location_id").distinct(), "location_id", "left_anti")
    null_basket = F.lit(None).cast("struct<pu_location_id:int,hour_start:timestamp_ntz>").alias("basket")
    null_zone = F.lit(None).cast("struct<location_id:int,zone:string>").alias("zone")
    return (
        matched.select(basket, zone_record)
        .unionByName(lonely_baskets.select(basket, null_zone))
        .unionByName(lonely_zones.select(null_basket, zone_record))
    )


TRIPS_ZONE_LIST_OUTER_SQL = """
WITH m AS (SELECT DISTINCT pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, do_location_id
           FROM trips),
hit AS (SELECT DISTINCT m.pu_location_id, m.hour_start, z.location_id, z.zone
        FROM m JOIN taxi_zones z ON m.do_location_id = z.location_id)
SELECT {'pu_location_id': pu_location_id, 'hour_start': hour_start} AS basket,
       {'location_id': location_id, 'zone': zone} AS zone FROM hit
UNION ALL
SELECT DISTINCT {'pu_location_id': m.pu_location_id, 'hour_start': m.hour_start}, NULL FROM m
WHERE NOT EXISTS (SELECT 1 FROM hit WHERE hit.pu_location_id = m.pu_location_id AND hit.hour_start = m.hour_start)
UNION ALL
SELECT NULL, {'location_id': z.location_id, 'zone': z.zone} FROM taxi_zones z
WHERE NOT EXISTS (SELECT 1 FROM hit WHERE hit.location_id = z.location_id)
"""


def zone_daily_calendar(
    trips: DataFrame,
    month_start: dt.date = dt.date(2025, 1, 1),
    month_end: dt.date = dt.date(2025, 1, 31),
) -> DataFrame:
    """Daily pickups per zone over every day between its first and last pickup, zero-filled.

    The calendar is generated per zone with ``sequence`` (one pass, no recursion rounds) and
    left-joined to the daily counts; both sides are at most zones x days in size.
    """
    day = F.to_date("tpep_pickup_datetime")
    daily = (
        trips.where((day >= F.lit(month_start)) & (day <= F.lit(month_end)))
        .groupBy("pu_location_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    spans = daily.groupBy("pu_location_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("pu_location_id", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(daily, ["pu_location_id", "day"], "left").select(
        "pu_location_id", "day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


TRIPS_ZONE_DAILY_CALENDAR_SQL = """
WITH d AS (
  SELECT pu_location_id, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM trips
  WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY 1, 2),
s AS (SELECT pu_location_id, min(day) AS f, max(day) AS l FROM d GROUP BY 1),
c AS (SELECT pu_location_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.pu_location_id, c.day, CAST(coalesce(d.trips, 0) AS BIGINT) AS trips
FROM c LEFT JOIN d ON c.pu_location_id = d.pu_location_id AND c.day = d.day
"""


def approx_distinct_trips(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip ids per pickup zone (relative std. error ``rsd``)."""
    return trips.groupBy("pu_location_id").agg(F.approx_count_distinct("trip_id", rsd).alias("approx_trips"))


# Exact distinct counts per zone: the value the estimate must stay within 10% of.
TRIPS_EXACT_DISTINCT_TRIPS_SQL = """
SELECT pu_location_id, CAST(count(DISTINCT trip_id) AS BIGINT) AS approx_trips FROM trips GROUP BY 1
"""


# Table-bound forms: read the tables from a Parquet folder and run the analysis.


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def _zone_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")


def pickups_by_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    return pickups_by_zone(_trips(spark, folder), _zone_table(spark, folder))


def pickups_by_borough_job(spark: SparkSession, folder: str) -> DataFrame:
    return pickups_by_borough(_trips(spark, folder), _zone_table(spark, folder))


def by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_hour(_trips(spark, folder))


def distance_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return distance_stats(_trips(spark, folder))


def by_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_length(_trips(spark, folder))


def by_hour_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_hour_length(_trips(spark, folder))


def route_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_popularity(_trips(spark, folder), _zone_table(spark, folder))


def by_rate_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_category(_trips(spark, folder), "ratecode_id")


def rate_code_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_daily(_trips(spark, folder), "ratecode_id")


def rate_code_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_code_names(_trips(spark, folder), rate_code_lookup(spark))


def groupable_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return groupable_share(_trips(spark, folder))


def epoch_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return epoch_labels(_trips(spark, folder))


def share_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return share_candidates(_trips(spark, folder), _zone_table(spark, folder))


def share_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return share_impact(_trips(spark, folder), _zone_table(spark, folder))


def empty_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    return empty_buckets(_trips(spark, folder))


def dropoff_zone_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return dropoff_zone_lists(_trips(spark, folder), _zone_table(spark, folder))


def zone_list_outer_job(spark: SparkSession, folder: str) -> DataFrame:
    return zone_list_outer(_trips(spark, folder), _zone_table(spark, folder))


def zone_daily_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return zone_daily_calendar(_trips(spark, folder))


def approx_distinct_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_trips(_trips(spark, folder))


def late_arrivals(trips: DataFrame, grace: str = "1 day") -> DataFrame:
    """Per pickup day: rows, and rows that reached the feed later than ``grace`` after drop-off.

    The lateness test is stored as a boolean column first, then counted, so the same flag can
    be filtered on or negated by callers.
    """
    flagged = trips.select(
        F.to_date("tpep_pickup_datetime").alias("pickup_day"),
        (F.col("ingested_at") > F.col("tpep_dropoff_datetime") + F.expr(f"INTERVAL {grace}")).alias("is_late"),
    )
    return flagged.groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late_rows")
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


TRIPS_LATE_ARRIVALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ingested_at > tpep_dropoff_datetime + INTERVAL 1 DAY) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE ingested_at > tpep_dropoff_datetime + INTERVAL 1 DAY) / count(*) AS late_share
FROM trips GROUP BY 1
"""


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(_trips(spark, folder))


def tip_share_by_payment(trips: DataFrame) -> DataFrame:
    """Per payment type: rows with a positive fare, and their mean tip as a share of the fare.

    Refunds and zero fares are left out of the mean, which would otherwise divide by zero or
    flip the sign of the share.
    """
    paid = trips.where(F.col("fare_amount") > 0)
    return paid.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("paid_trips"), F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("tip_share")
    )


TRIPS_TIP_SHARE_BY_PAYMENT_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS paid_trips, avg(tip_amount / fare_amount) AS tip_share
FROM trips WHERE fare_amount > 0 GROUP BY payment_type
"""


def tip_share_by_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    return tip_share_by_payment(_trips(spark, folder))


# Rank accuracy of the duration percentiles: the relative rank error is at most 1 / accuracy.
DURATION_ACCURACY = 10_000


def route_durations(trips: DataFrame, accuracy: int = DURATION_ACCURACY) -> DataFrame:
    """Per (pickup zone, drop-off zone, pickup hour of day): trips with a plausible duration,
    and the approximate median and 90th percentile of the duration in minutes.

    Durations are whole seconds from pickup to drop-off; trips whose drop-off precedes the
    pickup are left out. ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    partial sketches are built per task and merged after the shuffle: a busy route never
    gathers its rows, and the rank error stays within ``1 / accuracy`` of the group size.
    """
    seconds = epoch_seconds("tpep_dropoff_datetime") - epoch_seconds("tpep_pickup_datetime")
    timed = trips.select("pu_location_id", "do_location_id", hour_of_day(), (seconds / F.lit(60.0)).alias("minutes"))
    return (
        timed.where(F.col("minutes") >= 0)
        .groupBy("pu_location_id", "do_location_id", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"),
            F.percentile_approx("minutes", 0.9, accuracy).alias("p90_minutes"),
        )
    )


def route_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_durations(_trips(spark, folder))
