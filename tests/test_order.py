"""Ordered analyses return their rows in the stated order, which comparisons of row sets can't show."""

from __future__ import annotations

import os

import pytest

from lumenfold.plans import cars, movies, trips

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "job",
    [trips.pickups_by_zone_job, trips.pickups_by_borough_job, trips.by_hour_job, trips.by_hour_length_job, trips.by_rate_code_job],
)
def test_busiest_first(spark, job):
    counts = [row.total_trips for row in job(spark, FOLDER).collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)


def test_days_in_order(spark):
    days = [row.pickup_day for row in trips.rate_code_daily_job(spark, FOLDER).collect()]
    assert len(set(days)) > 1 and days == sorted(days)


def test_popular_routes_by_length_then_busiest(spark):
    order = [(row.is_long, -row.total_trips) for row in trips.route_popularity_job(spark, FOLDER).collect()]
    assert len(set(order)) > 1 and order == sorted(order)


def test_brands_by_name(spark):
    brands = [row.brand for row in cars.brands_job(spark, FOLDER).where("brand is not null").collect()]
    assert len(brands) > 1 and brands == sorted(brands)


@pytest.mark.parametrize("job, column", [(movies.directors_leaderboard_job, "avg_rating")])
def test_best_rated_first_and_unrated_last(spark, job, column):
    ratings = [row[column] for row in job(spark, FOLDER).collect()]
    assert len(set(ratings)) > 1 and ratings == sorted(ratings, key=lambda rating: (rating is None, -(rating or 0)))
