"""Vehicle specification analyses: keyword and pattern search, brands, unit conversion,
weight classes, per-origin and per-model-year profiles and the record-style folds (typed
filter and reduce).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.text import capitalise_first, contains_any, first_word, word_capitalise
from lumenfold.tables import read_table

# Makes searched for by default.
DEFAULT_MAKES = ["Arvo", "Dremel Motors", "Izumo"]
DEFAULT_NAME_PATTERN = "izumo|jettra"
DEFAULT_NAME_LABEL = "People's Car"
POUNDS_PER_KG = 2.2
# Miles per US gallon to kilometres per litre.
KM_PER_LITRE_PER_MPG = 0.425144


def make_keywords(cars: DataFrame, makes: Sequence[str] = DEFAULT_MAKES) -> DataFrame:
    """Cars whose name contains any lower-cased make as a literal substring; no makes, no rows."""
    return cars.where(contains_any("name", makes))


CARS_MAKE_KEYWORDS_SQL = """
SELECT * FROM cars
WHERE contains(name, 'arvo') OR contains(name, 'dremel motors') OR contains(name, 'izumo')
"""


def brands(cars: DataFrame) -> DataFrame:
    """Sorted distinct brands: a name's first word with its first character upper-cased."""
    return cars.select(capitalise_first(first_word("name")).alias("brand")).distinct().orderBy("brand")


CARS_BRANDS_SQL = """
SELECT DISTINCT upper(substr(split_part(name, ' ', 1), 1, 1)) || substr(split_part(name, ' ', 1), 2) AS brand
FROM cars ORDER BY brand
"""


def horsepower_above_count(cars: DataFrame, threshold: int = 140) -> DataFrame:
    """Rows, and rows whose horsepower (missing as zero) is strictly above ``threshold``."""
    return cars.agg(
        F.count(F.lit(1)).alias("cars"),
        F.count_if(F.coalesce("horsepower", F.lit(0)) > threshold).alias("powerful"),
    )


CARS_HORSEPOWER_ABOVE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS cars, CAST(count(*) FILTER (WHERE coalesce(horsepower, 0) > 140) AS BIGINT)
  AS powerful FROM cars
"""


def mean_horsepower(cars: DataFrame) -> DataFrame:
    """Horsepower total (missing as zero), its truncated per-row mean, and the ordinary mean."""
    total = F.sum(F.coalesce("horsepower", F.lit(0)).cast("bigint"))
    return cars.agg(
        total.alias("total_horsepower"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("horsepower").alias("avg_horsepower"),
    ).select(
        "total_horsepower",
        F.expr("total_horsepower div rows").cast("bigint").alias("truncated_mean"),
        "avg_horsepower",
    )


CARS_MEAN_HORSEPOWER_SQL = """
SELECT CAST(sum(coalesce(horsepower, 0)) AS BIGINT) AS total_horsepower,
       CAST(trunc(sum(coalesce(horsepower, 0)) / count(*)) AS BIGINT) AS truncated_mean,
       avg(horsepower) AS avg_horsepower
FROM cars
"""


def _literal_replacement(label: str) -> str:
    """Escape a replacement text so ``$`` and ``\\`` are taken literally by the regex engine."""
    return label.replace("\\", "\\\\").replace("$", "\\$")


def name_patterns(cars: DataFrame, pattern: str = DEFAULT_NAME_PATTERN, label: str = DEFAULT_NAME_LABEL) -> DataFrame:
    """Cars whose name matches ``pattern``: the match, the name with matches replaced, and capitalised."""
    name = F.col("name")
    return cars.where(name.rlike(pattern)).select(
        "name",
        F.regexp_extract(name, pattern, 0).alias("matched"),
        F.regexp_replace(name, pattern, _literal_replacement(label)).alias("replaced"),
        word_capitalise(name).alias("capitalised"),
    )


CARS_NAME_PATTERNS_SQL = """
SELECT name, regexp_extract(name, 'izumo|jettra', 0) AS matched,
       regexp_replace(name, 'izumo|jettra', 'People''s Car', 'g') AS replaced,
       array_to_string(list_transform(string_split(name, ' '),
         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS capitalised
FROM cars WHERE regexp_matches(name, 'izumo|jettra')
"""


def non_usa(cars: DataFrame) -> DataFrame:
    """Cars whose origin is known and is not USA (a NULL origin is unknown, so it is left out)."""
    return cars.where(F.col("origin").isNotNull() & (F.col("origin") != "USA"))


CARS_NON_USA_SQL = "SELECT * FROM cars WHERE origin IS NOT NULL AND origin <> 'USA'"


def union_distinct(cars: DataFrame, by_name: bool = False) -> DataFrame:
    """Four-cylinder cars appended to Japanese cars, duplicates removed.

    The append is positional by default (columns must line up in order); ``by_name=True``
    matches columns by name instead, for selections whose column order differs.
    """
    japanese = cars.where(F.col("origin") == "Japan")
    four_cylinder = cars.where(F.col("cylinders") == 4)
    appended = japanese.unionByName(four_cylinder) if by_name else japanese.union(four_cylinder)
    return appended.distinct()


CARS_UNION_DISTINCT_SQL = """
SELECT * FROM cars WHERE origin = 'Japan' UNION SELECT * FROM cars WHERE cylinders = 4
"""


def register_weight_functions(spark: SparkSession) -> None:
    """Define ``lbs_to_kg(pounds DOUBLE)`` as a SQL function; Catalyst inlines it like any expression."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION lbs_to_kg(pounds DOUBLE) RETURNS DOUBLE RETURN pounds / {POUNDS_PER_KG}D"
    )


def unit_conversion(cars: DataFrame) -> DataFrame:
    """Weight in kilograms (through the ``lbs_to_kg`` SQL function) and kilometres per litre."""
    register_weight_functions(cars.sparkSession)
    return cars.select(
        "name",
        "weight_in_lbs",
        F.call_function("lbs_to_kg", F.col("weight_in_lbs").cast("double")).alias("weight_in_kg"),
        (F.col("miles_per_gallon") * F.lit(KM_PER_LITRE_PER_MPG)).alias("km_per_litre"),
    )


CARS_UNIT_CONVERSION_SQL = """
SELECT name, weight_in_lbs, weight_in_lbs / 2.2::DOUBLE AS weight_in_kg, miles_per_gallon * 0.425144::DOUBLE
  AS km_per_litre FROM cars
"""


def weight_class_expr(
    weight: Column | str = "weight_in_lbs",
    cylinders: Column | str = "cylinders",
    heavy_weight: int = 4000,
    heavy_cylinders: int = 8,
    medium_weight: int = 3000,
    medium_cylinders: int = 6,
) -> Column:
    """Heavy, Medium or Light from weight and cylinder count; NULL when either input is NULL."""
    w = F.col(weight) if isinstance(weight, str) else weight
    c = F.col(cylinders) if isinstance(cylinders, str) else cylinders
    return (
        F.when(w.isNull() | c.isNull(), F.lit(None).cast("string"))
        .when((w >= heavy_weight) | (c >= heavy_cylinders), "Heavy")
        .when((w >= medium_weight) | (c >= medium_cylinders), "Medium")
        .otherwise("Light")
    )


def weight_class_udf(
    heavy_weight: int = 4000, heavy_cylinders: int = 8, medium_weight: int = 3000, medium_cylinders: int = 6
):
    """The same classifier as a vectorised pandas UDF, for callers that want it by name in SQL."""

    @F.pandas_udf("string")
    def weight_class(weight: pd.Series, cylinders: pd.Series) -> pd.Series:
        heavy = (weight >= heavy_weight) | (cylinders >= heavy_cylinders)
        medium = (weight >= medium_weight) | (cylinders >= medium_cylinders)
        out = pd.Series("Light", index=weight.index, dtype=object)
        out[medium] = "Medium"
        out[heavy] = "Heavy"
        out[weight.isna() | cylinders.isna()] = None
        return out

    return weight_class


def register_weight_class(spark: SparkSession, name: str = "weight_class", **thresholds: int) -> None:
    """Register the classifier so SQL text can call ``weight_class(weight, cylinders)``."""
    spark.udf.register(name, weight_class_udf(**thresholds))


def weight_class(cars: DataFrame, **thresholds: int) -> DataFrame:
    """Each car with its weight class, computed by the native expression."""
    return cars.select("name", "weight_in_lbs", "cylinders", weight_class_expr(**thresholds).alias("weight_class"))


CARS_WEIGHT_CLASS_SQL = """
SELECT name, weight_in_lbs, cylinders,
  CASE WHEN weight_in_lbs IS NULL OR cylinders IS NULL THEN NULL
       WHEN weight_in_lbs >= 4000 OR cylinders >= 8 THEN 'Heavy'
       WHEN weight_in_lbs >= 3000 OR cylinders >= 6 THEN 'Medium' ELSE 'Light' END AS weight_class
FROM cars
"""


def by_origin(cars: DataFrame) -> DataFrame:
    """Cars and mean horsepower per origin, NULL origin its own group."""
    return cars.groupBy("origin").agg(F.count(F.lit(1)).alias("cars"), F.avg("horsepower").alias("avg_horsepower"))


CARS_BY_ORIGIN_SQL = """
SELECT origin, CAST(count(*) AS BIGINT) AS cars, avg(horsepower) AS avg_horsepower FROM cars GROUP BY origin
"""


def _cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cars")


def make_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return make_keywords(_cars(spark, folder))


def brands_job(spark: SparkSession, folder: str) -> DataFrame:
    return brands(_cars(spark, folder))


def horsepower_above_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return horsepower_above_count(_cars(spark, folder))


def mean_horsepower_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_horsepower(_cars(spark, folder))


def name_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return name_patterns(_cars(spark, folder))


def non_usa_job(spark: SparkSession, folder: str) -> DataFrame:
    return non_usa(_cars(spark, folder))


def union_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_distinct(_cars(spark, folder))


def unit_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_conversion(_cars(spark, folder))


def weight_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return weight_class(_cars(spark, folder))


def by_origin_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_origin(_cars(spark, folder))


def by_model_year(cars: DataFrame) -> DataFrame:
    """Cars and mean mileage per model year, the year taken from the ``year`` date text.

    The grouping key is computed from each record (a key function written as an expression),
    so Spark groups on it with partial aggregation like any column.
    """
    model_year = F.substring("year", 1, 4).try_cast("int")
    return cars.groupBy(model_year.alias("model_year")).agg(
        F.count(F.lit(1)).alias("cars"), F.avg("miles_per_gallon").alias("avg_mpg")
    )


CARS_BY_MODEL_YEAR_SQL = """
SELECT TRY_CAST(substr(year, 1, 4) AS INTEGER) AS model_year, CAST(count(*) AS BIGINT) AS cars,
       avg(miles_per_gallon) AS avg_mpg
FROM cars GROUP BY 1
"""


def by_model_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_model_year(_cars(spark, folder))


def mileage_by_weight_class(cars: DataFrame) -> DataFrame:
    """Cars and their known mileage per origin and weight class, for analysts who write SQL.

    The classifier is a Python function that SQL text calls by name, on batches of rows.
    """
    spark = cars.sparkSession
    register_weight_class(spark)
    return spark.sql(
        """
        SELECT origin, weight_class, count(*) AS cars, avg(miles_per_gallon) AS mean_mpg,
               min(miles_per_gallon) AS min_mpg, max(miles_per_gallon) AS max_mpg
        FROM (SELECT origin, miles_per_gallon, weight_class(weight_in_lbs, cylinders) AS weight_class FROM {cars})
        GROUP BY origin, weight_class
        """,
        cars=cars,
    )


CARS_MILEAGE_BY_WEIGHT_CLASS_SQL = f"""
SELECT c.origin, w.weight_class, CAST(count(*) AS BIGINT) AS cars, avg(miles_per_gallon) AS mean_mpg,
       min(miles_per_gallon) AS min_mpg, max(miles_per_gallon) AS max_mpg
FROM cars c JOIN (SELECT DISTINCT weight_in_lbs, cylinders, weight_class FROM ({CARS_WEIGHT_CLASS_SQL})) w
  ON c.weight_in_lbs IS NOT DISTINCT FROM w.weight_in_lbs AND c.cylinders IS NOT DISTINCT FROM w.cylinders
GROUP BY 1, 2
"""


def mileage_by_weight_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return mileage_by_weight_class(read_table(spark, folder, "cars"))
