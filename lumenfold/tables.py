"""Table names, declared schemas and the loader for the Parquet data folder.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
The declared schemas below are what readers of text formats (JSON, CSV,
JDBC) bind to, so every format yields the same column types as the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


TRIPS_DDL = (
    "trip_id BIGINT, vendor_id INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_distance DOUBLE, ratecode_id INT, store_and_fwd_flag STRING, "
    "pu_location_id INT, do_location_id INT, payment_type INT, fare_amount DOUBLE, tip_amount DOUBLE, "
    "tolls_amount DOUBLE, total_amount DOUBLE, ingested_at TIMESTAMP_NTZ"
)
ZONES_DDL = "location_id INT, borough STRING, zone STRING, service_zone STRING"
MOVIES_DDL = (
    "title STRING, major_genre STRING, director STRING, release_date STRING, imdb_rating DOUBLE, "
    "imdb_votes BIGINT, rotten_tomatoes_rating BIGINT, us_gross BIGINT, worldwide_gross BIGINT, "
    "us_dvd_sales BIGINT, production_budget BIGINT, running_time_min BIGINT, mpaa_rating STRING, source STRING"
)
CARS_DDL = (
    "name STRING, miles_per_gallon DOUBLE, cylinders BIGINT, displacement DOUBLE, horsepower BIGINT, "
    "weight_in_lbs BIGINT, acceleration DOUBLE, year STRING, origin STRING"
)
STOCK_PRICES_DDL = "symbol STRING, trade_date STRING, price DOUBLE"
EMPLOYEES_DDL = (
    "emp_no BIGINT, birth_date DATE, first_name STRING, last_name STRING, gender STRING, hire_date DATE"
)
SALARIES_DDL = "emp_no BIGINT, salary INT, from_date DATE, to_date DATE"
TITLES_DDL = "emp_no BIGINT, title STRING, from_date DATE, to_date DATE"
DEPT_EMP_DDL = "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE"
DEPT_MANAGER_DDL = "dept_no STRING, emp_no BIGINT, from_date DATE, to_date DATE"
DEPARTMENTS_DDL = "dept_no STRING, dept_name STRING"


def schema_of(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType; needs an active session for the parser."""
    parsed = T.DataType.fromDDL(ddl)
    assert isinstance(parsed, T.StructType)
    return parsed


HR_TABLES = ("employees", "salaries", "titles", "dept_emp", "dept_manager", "departments")
