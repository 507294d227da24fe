"""Operators on small built rows: positions, top-k, growth factors, upserts, records and recursion,
checked against brute-force answers and across partition counts."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lumenfold.operators import ordering, records, upsert
from lumenfold.plans import hr, stocks, trips


def test_with_position_matches_brute_force_at_any_partition_count(spark):
    rows = [(f"t{i % 17}", None if i % 5 == 0 else float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "title STRING, r DOUBLE")
    order = [F.desc_nulls_last("r"), F.asc("title")]
    expected = sorted(rows, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    for parts in (1, 7):
        got = ordering.with_position(df.repartition(parts), order).collect()
        assert [r.position for r in got] == list(range(1, len(rows) + 1))
        assert [(r.title, r.r) for r in got] == expected


def test_top_k_is_partition_invariant(spark):
    rows = [(i, f"n{i % 13}", (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id INT, name STRING, v INT")
    order = [F.desc("v"), F.asc("name"), F.asc("id")]
    one = [tuple(r) for r in ordering.top_k(df.repartition(1), 10, order).collect()]
    seven = [tuple(r) for r in ordering.top_k(df.repartition(7), 10, order).collect()]
    assert one == seven
    assert [r[0] for r in one] == list(range(1, 11))


def _prices(spark, rows):
    return spark.createDataFrame(rows, "symbol STRING, trade_date STRING, price DOUBLE")


def test_growth_factor_worked_example_and_partition_invariance(spark):
    rows = [("GOOD", "Jan 1 2000", 100.0), ("GOOD", "Feb 1 2000", 110.0), ("GOOD", "Mar 1 2000", 132.0),
            ("GOOD", "Apr 1 2000", 198.0), ("GOOD", "Apr 1 2000", 198.0), ("GOOD", "2000-05-01", 500.0),
            ("GOOD", "Jun 1 2000", None)]
    df = _prices(spark, rows)
    for parts in (1, 7):
        row = stocks.growth_rate(df.repartition(parts)).first()
        assert row.months == 4
        assert math.isclose(row.growth_factor, 1.98 ** (1 / 3), rel_tol=1e-12)


def test_growth_factor_null_cases(spark):
    rows = [("CLASH", "Jan 1 2000", 1.0), ("CLASH", "Jan 01 2000", 2.0), ("CLASH", "Feb 1 2000", 3.0),
            ("ZERO", "Jan 1 2000", 0.0), ("ZERO", "Feb 1 2000", 3.0),
            ("ONE", "Jan 1 2000", 5.0), ("NONE", "2000-01-01", 5.0)]
    got = {r.symbol: (r.months, r.growth_factor) for r in stocks.growth_rate(_prices(spark, rows)).collect()}
    assert got["CLASH"][1] is None
    assert got["ZERO"][1] is None
    assert got["ONE"] == (1, None)
    assert got["NONE"] == (0, None)


def test_lowest_price_record_with_ties(spark):
    rows = [("A", "Mar 1 2000", 5.0), ("A", "Feb 1 2000", 5.0), ("A", "Jan 1 2000", 7.0), ("A", "Apr 1 2000", None),
            ("B", "Jan 1 2000", None), ("C", "Jan 1 2000", 0.0)]
    got = {r.symbol: (r.trade_date, r.price) for r in stocks.lowest_price(_prices(spark, rows)).collect()}
    assert got == {"A": ("Feb 1 2000", 5.0), "C": ("Jan 1 2000", 0.0)}


def test_records_by_symbol_order_puts_null_price_first(spark):
    rows = [("A", "Feb 1 2000", 2.0), ("A", "Jan 1 2000", 3.0), ("A", "Jan 1 2000", None), ("A", "bad", 1.0)]
    row = stocks.records_by_symbol(_prices(spark, rows)).first()
    assert row.record_count == 3
    assert [(r.trade_date, r.price) for r in row.records] == [
        (dt.date(2000, 1, 1), None), (dt.date(2000, 1, 1), 3.0), (dt.date(2000, 2, 1), 2.0)]


def test_line_parse_skips_header_anywhere_and_keeps_lower_case_rows(spark):
    lines = spark.createDataFrame([("symbol,date,price",), ("abc,Jan 1 2000,1.5",), ("ABC,Jan 1 2000,",),
                                   ("symbol,date,price",)], "value STRING")
    got = [tuple(r) for r in stocks.parse_lines(lines).collect()]
    assert got == [("abc", "Jan 1 2000", 1.5), ("ABC", "Jan 1 2000", None)]


def _trip_versions(spark, rows):
    return spark.createDataFrame(rows, "trip_id BIGINT, tip DOUBLE, ingested_at TIMESTAMP_NTZ")


def test_upsert_keeps_newest_and_is_idempotent(spark, scratch):
    t = dt.datetime
    path = os.path.join(scratch, "latest")
    first = _trip_versions(spark, [(1, 1.0, t(2025, 1, 2)), (2, 2.0, t(2025, 1, 2)), (2, 2.0, t(2025, 1, 2)),
                                   (3_000_001, 3.0, t(2025, 1, 2))])
    upsert.upsert(spark, path, first, "trip_id", "ingested_at", upsert.key_range("trip_id", 1_000_000))
    late_old = _trip_versions(spark, [(1, 0.5, t(2025, 1, 1)), (2, 9.0, t(2025, 1, 3)), (4, 4.0, t(2025, 1, 3))])
    upsert.upsert(spark, path, late_old, "trip_id", "ingested_at", upsert.key_range("trip_id", 1_000_000))
    expected = {1: 1.0, 2: 9.0, 3_000_001: 3.0, 4: 4.0}
    assert {r.trip_id: r.tip for r in upsert.read_keyed_table(spark, path).collect()} == expected
    upsert.upsert(spark, path, late_old, "trip_id", "ingested_at", upsert.key_range("trip_id", 1_000_000))
    table = upsert.read_keyed_table(spark, path)
    assert table.count() == 4
    assert {r.trip_id: r.tip for r in table.collect()} == expected


def test_upsert_rewrites_only_touched_slices(spark, scratch):
    t = dt.datetime
    path = os.path.join(scratch, "slices")
    rows = [(1, 1.0, t(2025, 1, 1)), (5_000_000, 5.0, t(2025, 1, 1))]
    upsert.upsert(spark, path, _trip_versions(spark, rows), "trip_id", "ingested_at")
    untouched = os.path.join(path, f"{upsert.SLICE_COLUMN}=5")
    before = sorted(os.listdir(untouched))
    upsert.upsert(spark, path, _trip_versions(spark, [(2, 2.0, t(2025, 1, 2))]), "trip_id", "ingested_at")
    assert sorted(os.listdir(untouched)) == before
    assert upsert.read_keyed_table(spark, path).count() == 3


def test_upsert_scans_only_touched_slices(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "pruned")
    rows = [(1, 1.0, dt.datetime(2025, 1, 1)), (5_000_000, 5.0, dt.datetime(2025, 1, 1))]
    upsert.upsert(spark, path, _trip_versions(spark, rows), "trip_id", "ingested_at")
    batch = spark.createDataFrame([(5,), (7,), (None,)], f"{upsert.SLICE_COLUMN} BIGINT")
    stored = spark.read.parquet(path)
    found = upsert._touched(stored, batch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*{upsert.SLICE_COLUMN}#\d+ IN \(5,7\)", plan)
    monkeypatch.setattr(upsert, "MAX_NAMED_SLICES", 1)
    assert [r.trip_id for r in found.collect()] == [r.trip_id for r in upsert._touched(stored, batch).collect()] == [5_000_000]


def test_merge_newer_composite_key(spark):
    cur = spark.createDataFrame([(1, "a", 3), (1, "b", 1)], "zone INT, hour STRING, trips BIGINT")
    inc = spark.createDataFrame([(1, "a", 2), (1, "b", 4), (2, "a", 1)], "zone INT, hour STRING, trips BIGINT")
    got = sorted(tuple(r) for r in upsert.merge_newer(cur, inc, ["zone", "hour"], "trips").collect())
    assert got == [(1, "a", 3), (1, "b", 4), (2, "a", 1)]


def test_merge_newer_keeps_rows_without_key_or_version(spark):
    t = dt.datetime
    stored = _trip_versions(spark, [(1, 1.0, t(2025, 1, 2)), (2, 2.0, None), (3, 3.0, t(2025, 1, 2))])
    arrived = _trip_versions(spark, [
        (1, 9.0, None), (2, 9.0, t(2025, 1, 3)), (3, 9.0, t(2025, 1, 2)), (3, 8.0, None), (None, 5.0, t(2025, 1, 1)),
        (None, 6.0, t(2025, 1, 2)), (4, 4.0, None), (5, None, t(2025, 1, 1)), (5, None, t(2025, 1, 1)),
    ])
    got = [tuple(r) for r in upsert.merge_newer(stored, arrived, "trip_id", "ingested_at").collect()]
    # A key that arrives without any version, known or not, leaves a row of NULLs.
    assert sorted(got, key=repr) == sorted([
        (1, 1.0, t(2025, 1, 2)), (2, 2.0, None), (3, 3.0, t(2025, 1, 2)), (5, None, t(2025, 1, 1)),
        (None, 6.0, t(2025, 1, 2)), (None, None, None), (None, None, None),
    ], key=repr)


def test_merge_newer_shuffles_each_side_once(spark):
    rows = _trip_versions(spark, [(1, 1.0, dt.datetime(2025, 1, 2))])
    merged = upsert.merge_newer(rows, rows, "trip_id", "ingested_at")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_records_helpers(spark):
    people = spark.createDataFrame([(1, "ann", 10), (2, "bo", None)], "id INT, name STRING, band INT")
    bands = spark.createDataFrame([(10, "x"), (30, "z")], "id INT, title STRING")
    out = records.pairs(people, bands, F.col("_l.band") == F.col("_r.id"), "full").collect()
    got = sorted(((r.left.name if r.left else None, r.right.title if r.right else None) for r in out), key=repr)
    assert got == sorted([("ann", "x"), ("bo", None), (None, "z")], key=repr)
    narrow = records.conform(people, people.select("name", "id").schema)
    assert narrow.columns == ["name", "id"]
    assert records.group_count(people, F.col("id") % 2, "odd").count() == 2
    doubled = records.map_records(people, lambda p: p.assign(id=p["id"] * 2), people.schema)
    assert sorted(r.id for r in doubled.collect()) == [2, 4]
    back = records.from_rdd(spark, records.to_rdd(people), people.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, people.collect()))


def test_recursive_service_years_equal_sequence_expansion(spark):
    emps = spark.createDataFrame([(1,), (2,), (3,)], "emp_no BIGINT")
    sal = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 5), (9, 1)], "emp_no BIGINT, salary INT")
    a = sorted(tuple(r) for r in hr.service_years(emps, sal).collect())
    b = sorted(tuple(r) for r in hr.service_years_recursive(spark, emps, sal).collect())
    assert a == b == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_pair_recurrence_law(spark):
    managers = spark.createDataFrame([("d1", 1), ("d1", 2), ("d2", 3)], "dept_no STRING, emp_no BIGINT")
    rows = hr.dept_pair_recurrence(spark, managers).collect()
    fib = [1, 1]
    while len(fib) < 15:
        fib.append(fib[-1] + fib[-2])
    m = {"d1": 2, "d2": 1}
    assert len(rows) == 30
    for r in rows:
        assert r.b == m[r.dept_no] * fib[r.n - 1]
    assert max(r.b for r in rows if r.dept_no == "d1") == 610 * 2


def test_avg_salary_by_dept_equals_every_combination(spark):
    emps = spark.createDataFrame([(1, dt.date(1999, 5, 1)), (2, dt.date(1999, 1, 1)), (3, dt.date(1999, 7, 1))],
                                 "emp_no BIGINT, hire_date DATE")
    de = spark.createDataFrame([(1, "d1"), (1, "d2"), (3, "d1"), (2, "d1")], "emp_no BIGINT, dept_no STRING")
    sal = spark.createDataFrame([(1, 10), (1, 20), (3, 60), (2, 1000)], "emp_no BIGINT, salary INT")
    got = {r.dept_no: r.payments for r in hr.avg_salary_by_dept(emps, de, sal).collect()}
    # d1 pairs: (1,10), (1,20), (3,60); d2 pairs: (1,10), (1,20). Employee 2 is hired on a bound.
    assert got == {"d1": 30.0, "d2": 15.0}


def test_share_impact_total_is_linear_in_trip_count(spark):
    t = dt.datetime
    rows = [(i, t(2025, 1, 1, 0, i % 50), 1 if i % 3 else 5, 10.0 + i, 7 if i % 4 else 0) for i in range(120)]
    trips_df = spark.createDataFrame(
        rows, "trip_id BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, passenger_count INT, total_amount DOUBLE, pu_location_id INT")
    zones = spark.createDataFrame([(7, "B", "Z")], "location_id INT, borough STRING, zone STRING")
    total = trips.share_impact_total(trips.share_impact(trips_df, zones)).first()[0]
    saving = 0.6 * sum(r[3] for r in rows) / len(rows)
    small_known = sum(1 for r in rows if r[2] < 3 and r[4] == 7)
    assert total == pytest.approx(small_known * 0.05 * (0.3 * (saving - 5) + 0.7 * 2))


def test_zone_list_outer_pads_only_unmatched_baskets(spark):
    t = dt.datetime
    rows = [(1, t(2025, 1, 1, 8, 5), 10), (1, t(2025, 1, 1, 8, 50), 99), (1, t(2025, 1, 1, 8, 55), 10),
            (2, t(2025, 1, 1, 9, 0), 99)]
    trips_df = spark.createDataFrame(rows, "pu_location_id INT, tpep_pickup_datetime TIMESTAMP_NTZ, do_location_id INT")
    zones = spark.createDataFrame([(10, "ten"), (20, "twenty")], "location_id INT, zone STRING")
    out = trips.zone_list_outer(trips_df, zones).collect()
    got = sorted((((r.basket.pu_location_id if r.basket else None), (r.zone.location_id if r.zone else None))
                  for r in out), key=repr)
    assert got == sorted([(1, 10), (2, None), (None, 20)], key=repr)


def test_options_of_the_analyses(spark, folder):
    from lumenfold.plans import cars
    from lumenfold.tables import read_table

    c = read_table(spark, folder, "cars")
    assert sorted(map(tuple, cars.union_distinct(c, by_name=True).collect()), key=repr) == sorted(
        map(tuple, cars.union_distinct(c).collect()), key=repr)
    t, z = read_table(spark, folder, "trips"), read_table(spark, folder, "taxi_zones")
    top3 = trips.pickups_by_zone(t, z, limit=3, location="do_location_id").collect()
    assert len(top3) == 3 and top3[0].total_trips >= top3[-1].total_trips
    brute = t.groupBy("do_location_id").count().join(z.select(F.col("location_id").alias("do_location_id")),
                                                     "do_location_id").orderBy(F.desc("count")).first()
    assert top3[0].total_trips == brute["count"]
    e, s, ti = (read_table(spark, folder, n) for n in ("employees", "salaries", "titles"))
    latest = hr.top_paid_titles(e, s, ti, latest_only=True).collect()
    every = hr.top_paid_titles(e, s, ti).collect()
    assert len({r.emp_no for r in latest}) == len(latest) == len({r.emp_no for r in every})
    for r in latest:
        mine = [x for x in every if x.emp_no == r.emp_no]
        best = max((x.to_date for x in mine if x.to_date is not None), default=None)
        assert r.to_date == best


def test_route_duration_percentiles_have_bounded_rank_error(spark, folder):
    from lumenfold.tables import read_table

    t = read_table(spark, folder, "trips")
    got = {(r.pu_location_id, r.do_location_id, r.hour_of_day): r for r in trips.route_durations(t).collect()}
    rows = t.select("pu_location_id", "do_location_id", F.hour("tpep_pickup_datetime").alias("h"),
                    ((F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")) / 60.0)
                    .alias("m")).where("m >= 0").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.pu_location_id, r.do_location_id, r.h), []).append(r.m)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].trips == n
        for p, v in ((0.5, got[key].median_minutes), (0.9, got[key].p90_minutes)):
            # The estimate is a value of the group whose rank is within the sketch's error of p * n.
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            slack = max(1.0, n / trips.DURATION_ACCURACY)
            assert lo - slack <= p * n <= hi + slack, (key, p, v, lo, hi, n)


def test_department_turnover_year_boundaries(spark):
    d = dt.date
    rows = [(1, "d1", d(2000, 3, 1), d(9999, 1, 1)),      # still there
            (2, "d1", d(2000, 6, 1), d(2000, 12, 31)),    # leaves on the last day of its first year
            (3, "d1", d(2001, 1, 1), d(2003, 1, 1)),      # ends on New Year's Day of 2003
            (4, "d2", d(2002, 5, 5), d(2002, 5, 6))]
    de = spark.createDataFrame(rows, "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE")
    got = {(r.dept_no, r.year): (r.hires, r.departures, r.headcount) for r in hr.department_turnover(de).collect()}
    assert got == {
        ("d1", 2000): (2, 1, 1), ("d1", 2001): (1, 0, 2), ("d1", 2002): (0, 0, 2), ("d1", 2003): (0, 1, 1),
        ("d2", 2002): (1, 1, 0),
    }


def test_window_free_latest_title_matches_window(spark):
    rows = [(1, "B", dt.date(2000, 1, 1), None), (1, "A", dt.date(2000, 1, 1), dt.date(9999, 1, 1)),
            (1, "C", dt.date(1999, 1, 1), None), (2, "Z", dt.date(1998, 1, 1), None)]
    titles = spark.createDataFrame(rows, "emp_no BIGINT, title STRING, from_date DATE, to_date DATE")
    w = Window.partitionBy("emp_no").orderBy(F.desc("from_date"), "title")
    brute = titles.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert sorted(map(tuple, hr.latest_titles(titles).collect())) == sorted(map(tuple, brute.collect()))
