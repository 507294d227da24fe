"""Edge cases of the column functions, on small rows built here (including NULL and blank rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lumenfold.functions import dates
from lumenfold.plans import cars


def _one_col(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_release_date_formats_and_century_pivot(spark):
    values = ["1-Mar-19", "1-Mar-20", "31-Feb-99", "30-jan-90", "2003-07-01", "March 25, 2009", "TBD", "",
              " 1-Mar-99", "2003-7-1", None]
    df = _one_col(spark, values).select("v", dates.parse_release_date("v").alias("d"))
    got = {r.v: r.d for r in df.collect()}
    assert got["1-Mar-19"] == dt.date(2019, 3, 1)
    assert got["1-Mar-20"] == dt.date(1920, 3, 1)
    assert got["31-Feb-99"] is None
    assert got["30-jan-90"] == dt.date(1990, 1, 30)
    assert got["2003-07-01"] == dt.date(2003, 7, 1)
    assert got["March 25, 2009"] == dt.date(2009, 3, 25)
    for bad in ["TBD", "", " 1-Mar-99", "2003-7-1", None]:
        assert got[bad] is None


def test_month_day_year_shape(spark):
    values = ["Jan 1 2000", "Jul 01 2003", "JUL 1 2003", "2003-07-01", "Jul  1 2003", "Jul 1 20031", "Foo 1 2003"]
    got = {r.v: r.d for r in _one_col(spark, values).select("v", dates.parse_month_day_year("v").alias("d")).collect()}
    assert got["Jan 1 2000"] == dt.date(2000, 1, 1)
    assert got["Jul 01 2003"] == dt.date(2003, 7, 1)
    assert got["JUL 1 2003"] == dt.date(2003, 7, 1)
    assert got["2003-07-01"] is None and got["Jul  1 2003"] is None
    assert got["Jul 1 20031"] is None and got["Foo 1 2003"] is None


def test_epoch_helpers_ignore_the_session_time_zone(spark):
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 2, 30),)], "t TIMESTAMP_NTZ")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Kolkata", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = ts.select(
                dates.epoch_seconds("t").alias("e"),
                dates.from_epoch_text(dates.round_half_up(dates.epoch_seconds("t") / F.lit(300)) * 300).alias("label"),
                dates.truncate_to_hour("t").alias("h"),
            ).first()
            assert row.e == 1735689750
            # 150 s past a bucket edge rounds half up to the next label.
            assert row.label == "2025-01-01 00:05:00"
            assert row.h == dt.datetime(2025, 1, 1, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_month_bounds_do_not_move_with_the_session_time_zone(spark, folder):
    from lumenfold.plans import trip_feed, trips
    from lumenfold.tables import read_table

    t, z = read_table(spark, folder, "trips"), read_table(spark, folder, "taxi_zones")
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0),)], "t TIMESTAMP_NTZ")
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert ts.where(F.col("t") == dates.ntz_literal(dt.datetime(2025, 1, 1))).count() == 1
            results.append((
                sorted(map(tuple, trips.empty_buckets(t).collect())),
                trip_feed.classify(t, z).where(F.col("reason").isNull()).count(),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def test_weight_class_udf_matches_native_and_sql(spark):
    rows = [("a", 4200, 4), ("b", 2000, 8), ("c", 3100, 4), ("d", 2000, 6), ("e", 2000, 4), ("f", None, 4), ("g", 3500, None)]
    df = spark.createDataFrame(rows, "name STRING, weight_in_lbs BIGINT, cylinders BIGINT")
    native = {r.name: r.weight_class for r in cars.weight_class(df).collect()}
    assert native == {"a": "Heavy", "b": "Heavy", "c": "Medium", "d": "Medium", "e": "Light", "f": None, "g": None}
    cars.register_weight_class(spark)
    via_sql = spark.sql("SELECT name, weight_class(weight_in_lbs, cylinders) AS c FROM {df}", df=df).collect()
    assert {r.name: r.c for r in via_sql} == native


def test_sql_function_conversion_equals_expression(spark):
    df = spark.createDataFrame([("a", 2200, 20.0), ("b", 3000, None)], "name STRING, weight_in_lbs BIGINT, miles_per_gallon DOUBLE")
    out = {r.name: r for r in cars.unit_conversion(df).collect()}
    assert out["a"].weight_in_kg == 2200 / 2.2
    assert abs(out["a"].km_per_litre - 20.0 * 0.425144) < 1e-12
    assert out["b"].km_per_litre is None
    assert dict(cars.unit_conversion(df).dtypes)["weight_in_kg"] == "double"
