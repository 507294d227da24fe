"""Loads the raw film feed into a typed table and sets aside the lines that can't be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.dates import parse_release_date
from lumenfold.functions.json import integer_field, lenient_number, parsed_object, text_field
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

NOT_AN_OBJECT = "not one JSON object"
NO_TITLE = "no title"


def typed_lines(feed: DataFrame) -> DataFrame:
    """Every line with its film's fields, and the reason if it can't be loaded.

    A field that is absent or of another kind is NULL; only the title is required.
    """
    doc = F.col("doc")
    title = text_field(doc, "$.Title")
    reason = F.when(doc.isNull(), NOT_AN_OBJECT).when(title.isNull(), NO_TITLE)
    return feed.select("line_no", "value", parsed_object("value").alias("doc")).select(
        "line_no", "value", reason.alias("reason"), title.alias("title"),
        text_field(doc, "$.Major_Genre").alias("major_genre"),
        text_field(doc, "$.Director").alias("director"),
        text_field(doc, "$.Studio.Name").alias("studio"),
        parse_release_date(text_field(doc, "$.Release_Date")).alias("release"),
        lenient_number(doc, "$.IMDB_Rating").alias("imdb_rating"),
        integer_field(doc, "$.Rotten_Tomatoes_Rating").alias("rotten_tomatoes_rating"),
        integer_field(doc, "$.US_Gross").alias("us_gross"),
        integer_field(doc, "$.US_DVD_Sales").alias("us_dvd_sales"),
    )


def ingest(feed: DataFrame, films_path: str, quarantine_path: str, staging_path: str) -> DataFrame:
    """Write the feed's films and its rejected lines, replacing older loads; returns the films.

    Of lines with the same text only the first is loaded. The others are skipped, so films, skipped
    repeats and quarantined lines add up to the feed. Each line is parsed once, into ``staging_path``,
    which must be new.
    """
    spark = feed.sparkSession
    typed_lines(feed).write.parquet(staging_path)
    lines = spark.read.parquet(staging_path)
    lines.where("reason is not null").select("line_no", "value", "reason").write.mode("overwrite").parquet(quarantine_path)
    usable = lines.where("reason is null")
    first = usable.groupBy("value").agg(F.min("line_no").alias("line_no")).select("line_no")
    usable.join(first, "line_no", "left_semi").drop("value", "reason").write.mode("overwrite").parquet(films_path)
    return spark.read.parquet(films_path)


MOVIE_FEED_INGEST_SQL = """
WITH u AS (SELECT line_no, value, trim(value, E' \\t\\n\\r\\f') AS v FROM movie_feed),
d AS (SELECT line_no, value, v::JSON AS j FROM u WHERE json_valid(v) AND left(v, 1) = '{' AND right(v, 1) = '}'
    AND NOT regexp_matches(v, ',\\s*[}\\]]')),
f AS (SELECT line_no, j, json_extract_string(j, '$.Release_Date') AS r FROM d WHERE json_type(j, '$.Title') = 'VARCHAR'
      QUALIFY row_number() OVER (PARTITION BY value ORDER BY line_no) = 1)
SELECT line_no, json_extract_string(j, '$.Title') AS title,
  CASE WHEN json_type(j, '$.Major_Genre') = 'VARCHAR' THEN json_extract_string(j, '$.Major_Genre') END AS major_genre,
  CASE WHEN json_type(j, '$.Director') = 'VARCHAR' THEN json_extract_string(j, '$.Director') END AS director,
  CASE WHEN json_type(j, '$.Studio.Name') = 'VARCHAR' THEN json_extract_string(j, '$.Studio.Name') END AS studio,
  CASE WHEN regexp_full_match(r, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN CAST(try_strptime(
         regexp_replace(r, '([0-9]{2})$', CASE WHEN CAST(right(r, 2) AS INTEGER) < 20 THEN '20\\1' ELSE '19\\1' END),
         '%d-%b-%Y') AS DATE)
       WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(r, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(r, '%B %d, %Y') AS DATE)
  END AS release,
  TRY_CAST(json_extract_string(j, '$.IMDB_Rating') AS DOUBLE) AS imdb_rating,
  CASE WHEN json_type(j, '$.Rotten_Tomatoes_Rating') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.Rotten_Tomatoes_Rating') AS BIGINT) END AS rotten_tomatoes_rating,
  CASE WHEN json_type(j, '$.US_Gross') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.US_Gross') AS BIGINT) END AS us_gross,
  CASE WHEN json_type(j, '$.US_DVD_Sales') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.US_DVD_Sales') AS BIGINT) END AS us_dvd_sales
FROM f
"""


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's feed into a fresh film table and quarantine below the checkpoint root."""
    out = scratch_path(spark, "film-feed")
    return ingest(read_table(spark, folder, "movie_feed"), f"{out}/films", f"{out}/quarantine", f"{out}/lines")
