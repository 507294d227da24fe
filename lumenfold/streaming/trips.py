"""Structured Streaming jobs over the trip feed: distinct trips per zone and hour, and a keyed
table of each trip's latest version.

Both read Parquet files as they land (files are taken in arrival order) and keep their
progress in a checkpoint folder, so a stopped job restarts where it left off.

Distinct counts tolerate rows however late: no watermark discards late rows, so the
de-duplication state holds one entry per (zone, hour, trip). That state lives in the state
store, partitioned across tasks by key and checkpointed with the job (use the RocksDB state
store provider for state larger than memory). Each micro-batch emits the new absolute count
of every (zone, hour) it touched, and the sink keeps the largest count seen per key; counts
only grow, so replaying a batch after a failure leaves the sink unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumenfold.functions.dates import truncate_to_hour
from lumenfold.operators import upsert as U
from lumenfold.tables import TRIPS_DDL

TRIP_KEY = "trip_id"
TRIP_VERSION = "ingested_at"


def trip_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, ddl: str = TRIPS_DDL) -> DataFrame:
    """The trip files below ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def distinct_zone_hour_counts(stream: DataFrame) -> DataFrame:
    """Running count of distinct trip ids per (pickup zone, pickup hour)."""
    keys = stream.select(
        "pu_location_id", truncate_to_hour("tpep_pickup_datetime").alias("window_start"), TRIP_KEY
    )
    return (
        keys.dropDuplicates(["pu_location_id", "window_start", TRIP_KEY])
        .groupBy("pu_location_id", "window_start")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _upsert_once(
    batch: DataFrame, path: str, keys, version: str, slice_of: F.Column | None, unique: bool = False
) -> None:
    """Merge one micro-batch, computing it once: merging into a table reads the batch twice (the
    slices it touches and the rows themselves), and without persisting, the batch's stateful
    operators would run twice. The batch that creates the table is read once and needs no copy."""
    if U.table_exists(batch.sparkSession, path):
        batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        U.upsert(batch.sparkSession, path, batch, keys, version, slice_of, incoming_unique=unique)
    finally:
        batch.unpersist()


def _hour_slice() -> F.Column:
    # One slice per pickup day: batches in arrival order mostly touch recent days.
    return F.to_date("window_start")


def start_zone_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the distinct-count stream, merging each batch's updated counts into the sink table."""
    counts = distinct_zone_hour_counts(trip_stream(spark, source, files_per_batch))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # Update mode emits at most one row per (zone, hour) per batch.
        _upsert_once(batch, sink, ["pu_location_id", "window_start"], "trips", _hour_slice(), unique=True)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_latest_state(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the keyed-table stream: each batch is merged so every trip keeps its newest version.

    The merge only replaces a stored row with a strictly newer one, so an old version arriving
    late cannot overwrite a newer one, and a replayed batch changes nothing.
    """
    stream = trip_stream(spark, source, files_per_batch)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        _upsert_once(batch, table, TRIP_KEY, TRIP_VERSION, None)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_zone_counts(spark: SparkSession, sink: str) -> DataFrame:
    return U.read_keyed_table(spark, sink).select("pu_location_id", "window_start", "trips")


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    return U.read_keyed_table(spark, table)


TRIPS_STREAM_ZONE_COUNTS_SQL = """
SELECT pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS window_start,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM trips GROUP BY 1, 2
"""
