"""Physical plan shapes: predicates and column pruning reach the Parquet scan, lookups are
broadcast only when bounded, native paths run no Python, and no join degenerates into a
nested loop or cartesian product."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumenfold.plans import cars, fleet, hr, movies, trips
from lumenfold.tables import read_table

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, folder):
    p = plan(cars.non_usa_job(spark, folder).select("name"))
    assert "PushedFilters: [IsNotNull(origin), Not(EqualTo(origin,USA))]" in p
    assert "ReadSchema: struct<name:string,origin:string>" in p


def test_zone_counts_prune_columns_and_broadcast_the_lookup(spark, folder):
    p = plan(trips.pickups_by_zone_job(spark, folder))
    assert "ReadSchema: struct<pu_location_id:int>" in p
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "partial_count" in p


def test_native_paths_run_no_python(spark, folder):
    for df in (cars.weight_class_job(spark, folder), movies.title_words_job(spark, folder),
               cars.unit_conversion_job(spark, folder)):
        p = plan(df)
        assert not any(op in p for op in PYTHON), p


def test_udf_path_is_arrow_batched(spark, folder):
    c = read_table(spark, folder, "cars")
    p = plan(c.select(cars.weight_class_udf()("weight_in_lbs", "cylinders")))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def test_no_nested_loop_or_cartesian_joins(spark, folder):
    for df in (trips.dropoff_zone_lists_job(spark, folder), trips.zone_list_outer_job(spark, folder),
               trips.share_impact_job(spark, folder), hr.avg_salary_by_dept_job(spark, folder),
               hr.best_paying_dept_job(spark, folder), trips.route_popularity_job(spark, folder)):
        p = plan(df)
        assert not any(op in p for op in NESTED), p


def test_mean_fare_is_a_scalar_subquery(spark, folder):
    p = plan(trips.share_impact_job(spark, folder))
    assert "Subquery" in p


def test_hot_keys_meet_only_splittable_joins(spark, folder):
    # The salary side may hold a hot employee: it must meet an inner join (splittable on both
    # sides by adaptive execution) or an aggregate, never the non-preserved side of an outer join.
    p = plan(hr.employee_salary_rows_job(spark, folder))
    assert "LeftOuter" not in p and "RightOuter" not in p


def test_scale_settings_size_shuffles_from_input():
    from lumenfold.session import scale_settings

    small = scale_settings(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    hundred_tb = scale_settings(100 * 1024**4, cores=8000)
    assert int(hundred_tb["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)


def test_latest_per_key_is_a_partial_aggregate(spark, folder):
    from lumenfold.operators.upsert import latest_per_key

    p = plan(latest_per_key(read_table(spark, folder, "trips"), "trip_id", "ingested_at"))
    assert "partial_max_by" in p


def test_fleet_peak_computes_its_events_once(spark, folder):
    p = plan(fleet.fleet_peak_job(spark, folder))
    assert p.count("FileScan") == 1
    assert "Join" not in p
