"""Fleet peaks, shared rides, the revenue ledger, employment histories, the film load and the market index."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lumenfold.plans import cars, feed_load, fleet, hr_history, stocks, trip_ledger
from lumenfold.tables import read_table

TRIP_DDL = (
    "trip_id bigint, ingested_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, pu_location_id int, do_location_id int, total_amount double"
)


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, minute)


def trip(trip_id: int, start: dt.datetime, end: dt.datetime, arrived: int = 9, **other) -> tuple:
    row = {"party": 1, "miles": 2.0, "pickup": 1, "dropoff": 1, "total": 10.0} | other
    return (trip_id, at(arrived, 0), start, end, row["party"], row["miles"], row["pickup"], row["dropoff"], row["total"])


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fleet_peak_carries_trips_past_midnight(spark):
    trips = [
        trip(1, at(1, 10), at(1, 11)), trip(2, at(1, 11), at(1, 12)),  # one ends as the other starts
        trip(3, at(1, 23), at(4, 1)), trip(4, at(2, 5), at(2, 6)), trip(4, at(2, 5), at(2, 6)),  # the last is sent twice
        trip(5, at(6, 1), at(6, 0)), trip(6, dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1)),
        trip(7, at(8, 1), at(8, 2), arrived=8), trip(7, at(9, 1), at(9, 2)),  # a correction moves it by a day
    ]
    found = rows_of(fleet.fleet_peak(spark.createDataFrame(trips, TRIP_DDL)))
    day = lambda d: dt.date(2025, 1, d)
    assert found == [
        (day(1), 1, at(1, 10)), (day(2), 2, at(2, 5)), (day(3), 1, at(3, 0)), (day(31), 1, at(31, 23)),
        (day(4), 1, at(4, 0)), (day(9), 1, at(9, 1)),
    ]


def test_fleet_peak_takes_the_first_of_equal_peaks_and_skips_incomplete_trips(spark):
    trips = [
        trip(1, at(1, 10), at(1, 11)), trip(2, at(1, 10, 30), at(1, 10, 31)), trip(3, at(1, 10, 31), at(1, 10, 40)),
        trip(4, at(1, 9), at(1, 9, 5)), trip(5, at(1, 12), at(1, 13)), trip(6, at(1, 12), at(1, 13)),
        trip(7, at(2, 10), None), trip(8, None, at(3, 10)), trip(None, at(4, 10), at(4, 11)), trip(None, at(4, 12), at(4, 13), arrived=10),
        trip(9, at(5, 10), at(5, 11)), trip(9, at(5, 12), None, arrived=10),
    ]
    unknown_arrival = [(10, None, at(6, 10), at(6, 11), 1, 2.0, 1, 1, 10.0)]
    found = rows_of(fleet.fleet_peak(spark.createDataFrame(trips + unknown_arrival, TRIP_DDL)))
    assert found == [(dt.date(2025, 1, 1), 2, at(1, 10, 30)), (dt.date(2025, 1, 4), 1, at(4, 12))]
    assert rows_of(fleet.fleet_peak(spark.createDataFrame([], TRIP_DDL))) == []


def test_shared_rides_pair_neighbours_once(spark):
    close = [trip(i, at(1, 10, i % 2), at(1, 11), party=2) for i in (5, 1, 4, 2, 3)]
    others = [
        trip(10, at(1, 10), at(1, 11), party=3), trip(11, at(1, 10), at(1, 11), party=None), trip(12, at(1, 10), at(1, 11), miles=30.0),
        trip(13, at(1, 10), at(1, 11), dropoff=3), trip(14, at(1, 10), at(1, 11), pickup=9), trip(15, at(1, 12), at(1, 13)),
    ]
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "location_id int, borough string")
    trips = spark.createDataFrame([*close, *others, close[0], close[3]], TRIP_DDL)
    found = [(r.first_trip_id, r.second_trip_id, r.passengers) for r in fleet.shared_rides(trips, zones).collect()]
    assert sorted(found) == [(2, 4, 4), (1, 3, 4)][::-1]


def test_ledger_books_days_once_and_leaves_earlier_ones(spark, scratch):
    first = [trip(1, at(1, 1), at(1, 2), arrived=2), trip(2, at(1, 1), at(1, 2), arrived=2, total=2.005)]
    later = [trip(1, at(1, 1), at(1, 2), arrived=3, total=12.5), trip(3, at(2, 1), at(2, 2), arrived=3, total=None), first[1]]
    path, book = f"{scratch}/ledger", lambda rows: trip_ledger.book(
        spark, "lumenfold_test", "ledger", spark.createDataFrame(rows, TRIP_DDL), f"{scratch}/ledger"
    )

    def files() -> set[str]:
        return {os.path.join(at, name) for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")}

    name = book(first)
    try:
        before = files()
        book(first + later)
        after = files()
        book(first + later)
        found = rows_of(spark.table(name).select("booked_on", "pickup_day", "trips", "amount"))
    finally:
        spark.sql(f"DROP TABLE {name}")
    day = lambda d: dt.date(2025, 1, d)
    assert before < after == files()
    assert found == [
        (day(2), day(1), 2, Decimal("12.01")), (day(3), day(1), 0, Decimal("2.50")), (day(3), day(2), 1, Decimal("0.00")),
    ]


def test_ledger_sums_to_the_latest_versions(spark, folder):
    trips = read_table(spark, folder, "trips")
    cents = F.sum(F.round("total_amount", 2).cast("decimal(18,2)"))
    latest = trips.groupBy("trip_id").agg(F.max_by("total_amount", "ingested_at").alias("total_amount"))
    booked = trip_ledger.entries(trips).agg(F.sum("trips"), F.sum("amount")).first()
    assert tuple(booked) == tuple(latest.agg(F.count(F.lit(1)), cents).first())


def year(number: int) -> dt.date:
    return dt.date(number, 1, 1)


def test_history_is_cut_at_changes_and_merged(spark):
    spans = "emp_no bigint, {} {}, from_date date, to_date date"
    departments = [(1, "d1", year(2000), year(2005)), (1, "d2", year(2003), year(2004)), (2, "d9", year(2000), year(2000))]
    titles = [
        (1, "b", year(2000), year(2002)), (1, "a", year(2000), year(2002)), (1, "a", year(2002), year(2004)),
        (1, "c", year(2007), year(9999)), (1, "never", year(2001), None),
    ]
    salaries = [(3, 10, year(2000), year(2001)), (3, 10, year(2001), year(2002)), (3, 9, year(2002), year(2003))]
    found = rows_of(hr_history.employment_history(
        spark.createDataFrame(departments, spans.format("dept_no", "string")),
        spark.createDataFrame(titles, spans.format("title", "string")),
        spark.createDataFrame(salaries, spans.format("salary", "int")),
    ))
    assert found == [
        (1, year(2000), year(2003), "d1", "a", None), (1, year(2003), year(2004), "d2", "a", None),
        (1, year(2004), year(2005), "d1", None, None), (1, year(2007), year(9999), None, "c", None),
        (3, year(2000), year(2002), None, None, 10), (3, year(2002), year(2003), None, None, 9),
    ]


def test_tenure_counts_overlapping_days_once(spark):
    day = lambda d: dt.date(2005, 6, d)
    rows = [
        (1, "t", day(1), day(11)), (1, "t", day(2), day(4)), (1, "t", day(9), day(13)), (1, "t", day(20), dt.date(9999, 1, 1)),
        (2, "t", day(1), day(6)), (3, "t", day(1), None), (4, "t", day(1), day(5)), (5, "u", day(3), None), (6, "v", dt.date(2005, 7, 1), None),
    ]
    titles = spark.createDataFrame(rows, "emp_no bigint, title string, from_date date, to_date date")
    assert rows_of(hr_history.title_tenure(titles, dt.date(2005, 6, 30))) == [("t", 4, 5.0, 22), ("u", 1, None, None)]


def test_film_load_accounts_for_every_line(spark, scratch):
    lines = [
        '{"Title": "A \\u00e9", "IMDB_Rating": "7.5", "US_Gross": 12, "Release_Date": "2-Jan-99", "Studio": {"Name": "S"}}',
        '{"Title": "B", "US_Gross": 12.0, "US_DVD_Sales": 1e3, "Rotten_Tomatoes_Rating": 99999999999999999999, "Director": 4}',
        '{"Title": 7}', "", "null", '{"Title": "cut', '{"US_Gross": 1}',
    ]
    rows = [(i, line) for i, line in enumerate([*lines, lines[0], lines[2], lines[0]])] + [(99, None)]
    table = spark.createDataFrame(rows[::-1], "line_no bigint, value string")
    for run in range(2):  # the second load replaces the first
        films = feed_load.ingest(table, f"{scratch}/films", f"{scratch}/quarantine", f"{scratch}/lines-{run}")
    assert rows_of(films) == [
        (0, "A é", None, None, "S", dt.date(1999, 1, 2), 7.5, None, 12, None), (1, "B", *[None] * 8),
    ]
    rejected = {r.line_no: (r.value, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert {i: value for i, (value, _) in rejected.items()} == {i: value for i, value in rows if i not in (0, 1, 7, 9)}
    assert {i for i, (_, reason) in rejected.items() if reason == feed_load.NO_TITLE} == {2, 6, 8}


def test_index_ignores_scale_and_bridges_gaps(spark):
    rows = [
        ("A", "Jan 1 2000", 10.0), ("A", "Feb 1 2000", 20.0), ("B", "Jan 1 2000", 5.0), ("B", "Feb 1 2000", 5.0), ("A", "May 1 2000", 1.0),
        ("A", "Jun 1 2000", 3.0), ("A", "Jun 1 2000", 3.0), ("B", "Jun 1 2000", 3.0), ("B", "Jun 1 2000", 4.0), ("C", "Jul 1 2000", 0.0),
        ("C", "2000-08-01", 4.0), ("C", "Aug 1 2000", None),
    ]
    month = lambda m: dt.date(2000, m, 1)
    for factor in (1.0, 4.0):
        prices = [(s, d, p * factor if s == "A" and p else p) for s, d, p in rows]
        table = spark.createDataFrame(prices, "symbol string, trade_date string, price double")
        assert rows_of(stocks.market_index(table)) == [
            (month(1), 0, None, 100.0), (month(2), 2, 1.5, 150.0), (month(3), 0, None, 150.0), (month(4), 0, None, 150.0),
            (month(5), 0, None, 150.0), (month(6), 1, 3.0, 450.0),
        ]


def test_weight_classes_add_up_to_origins(spark, folder):
    table = read_table(spark, folder, "cars")
    summed = cars.mileage_by_weight_class(table).groupBy("origin").agg(F.sum("cars"))
    assert rows_of(summed) == rows_of(table.groupBy("origin").count())
