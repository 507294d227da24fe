"""Film record analyses: counts, distinct values, revenue statistics, per-genre and per-director
profiles, a genre-by-rating pivot, NULL handling, title tokens, release-date parsing, rankings,
session-variable parameterised queries and SQL pipe syntax.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.dates import parse_release_date
from lumenfold.functions.text import first_token, has_word, word_count
from lumenfold.operators.ordering import top_k, with_position
from lumenfold.tables import read_table


def row_counts(movies: DataFrame) -> DataFrame:
    """All rows, and rows with a genre."""
    return movies.agg(F.count(F.lit(1)).alias("all_rows"), F.count("major_genre").alias("genre_rows"))


MOVIES_ROW_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS all_rows, CAST(count(major_genre) AS BIGINT) AS genre_rows FROM movies
"""


def distinct_genres(movies: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL genre texts."""
    return movies.agg(F.count_distinct("major_genre").alias("distinct_genres"))


MOVIES_DISTINCT_GENRES_SQL = """
SELECT CAST(count(DISTINCT major_genre) AS BIGINT) AS distinct_genres FROM movies
"""


def approx_directors(movies: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct directors; mergeable sketches, so order-independent."""
    return movies.agg(F.approx_count_distinct("director", rsd).alias("approx_directors"))


# Exact distinct directors: the value the estimate must stay within 10% of.
MOVIES_EXACT_DIRECTORS_SQL = "SELECT CAST(count(DISTINCT director) AS BIGINT) AS approx_directors FROM movies"


def rating_extremes(movies: DataFrame) -> DataFrame:
    return movies.agg(F.min("imdb_rating").alias("min_rating"), F.max("imdb_rating").alias("max_rating"))


MOVIES_RATING_EXTREMES_SQL = "SELECT min(imdb_rating) AS min_rating, max(imdb_rating) AS max_rating FROM movies"


def gross_totals(movies: DataFrame) -> DataFrame:
    """US gross total, and the total of row-wise revenue sums (a row with any NULL adds nothing)."""
    return movies.agg(
        F.sum("us_gross").alias("us_gross_total"),
        F.sum(F.col("us_gross") + F.col("worldwide_gross") + F.col("us_dvd_sales")).alias("all_revenue_total"),
    )


MOVIES_GROSS_TOTALS_SQL = """
SELECT CAST(sum(us_gross) AS BIGINT) AS us_gross_total,
       CAST(sum(us_gross + worldwide_gross + us_dvd_sales) AS BIGINT) AS all_revenue_total FROM movies
"""


def gross_spread(movies: DataFrame) -> DataFrame:
    return movies.agg(F.avg("us_gross").alias("mean_us_gross"), F.stddev_samp("us_gross").alias("stddev_us_gross"))


MOVIES_GROSS_SPREAD_SQL = """
SELECT avg(us_gross) AS mean_us_gross, stddev_samp(us_gross) AS stddev_us_gross FROM movies
"""


def rating_correlation(movies: DataFrame) -> DataFrame:
    """Pearson correlation of critic score and IMDb rating, zero-filled and over complete pairs."""
    rt, imdb = F.col("rotten_tomatoes_rating").cast("double"), F.col("imdb_rating")
    return movies.agg(
        F.corr(F.coalesce(rt, F.lit(0.0)), F.coalesce(imdb, F.lit(0.0))).alias("corr_zero_filled"),
        F.corr(rt, imdb).alias("corr_complete"),
    )


MOVIES_RATING_CORRELATION_SQL = """
SELECT corr(coalesce(rotten_tomatoes_rating, 0)::DOUBLE, coalesce(imdb_rating, 0)) AS corr_zero_filled,
       corr(rotten_tomatoes_rating::DOUBLE, imdb_rating) AS corr_complete FROM movies
"""


def by_genre(movies: DataFrame) -> DataFrame:
    return movies.groupBy("major_genre").agg(F.count(F.lit(1)).alias("movies"))


MOVIES_BY_GENRE_SQL = "SELECT major_genre, CAST(count(*) AS BIGINT) AS movies FROM movies GROUP BY 1"


def directors_leaderboard(movies: DataFrame) -> DataFrame:
    """Per director: films, mean rating and US gross total, best mean first (unrated last)."""
    return (
        movies.groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.avg("imdb_rating").alias("avg_rating"),
            F.sum("us_gross").alias("total_us_gross"),
        )
        .orderBy(F.desc_nulls_last("avg_rating"))
    )


DIRECTORS_LEADERBOARD_SQL = """
SELECT director, CAST(count(*) AS BIGINT) AS movies, avg(imdb_rating) AS avg_rating,
       CAST(sum(us_gross) AS BIGINT) AS total_us_gross
FROM movies GROUP BY director ORDER BY avg_rating DESC NULLS LAST
"""


def blended_score(movies: DataFrame) -> DataFrame:
    """Mean of the IMDb rating and the critic score scaled to ten."""
    return movies.select(
        "title",
        "imdb_rating",
        "rotten_tomatoes_rating",
        ((F.col("rotten_tomatoes_rating") / F.lit(10.0) + F.col("imdb_rating")) / F.lit(2.0)).alias("blended"),
    )


MOVIES_BLENDED_SCORE_SQL = """
SELECT title, imdb_rating, rotten_tomatoes_rating, (rotten_tomatoes_rating / 10.0 + imdb_rating) / 2.0 AS blended
FROM movies
"""


def null_fill(movies: DataFrame) -> DataFrame:
    """Defaults for missing director and ratings, plus the first available rating per film."""
    first_rating = F.coalesce(
        F.col("rotten_tomatoes_rating").cast("double"), F.col("imdb_rating") * F.lit(10.0)
    ).alias("first_rating")
    return (
        movies.select("title", "director", "imdb_rating", "rotten_tomatoes_rating", first_rating)
        .fillna({"director": "Unknown", "imdb_rating": 0.0, "rotten_tomatoes_rating": 10})
    )


MOVIES_NULL_FILL_SQL = """
SELECT title, coalesce(director, 'Unknown') AS director, coalesce(imdb_rating, 0.0) AS imdb_rating,
       coalesce(rotten_tomatoes_rating, 10) AS rotten_tomatoes_rating,
       coalesce(rotten_tomatoes_rating::DOUBLE, imdb_rating * 10) AS first_rating
FROM movies
"""


def drop_incomplete(movies: DataFrame) -> DataFrame:
    return movies.select("title", "imdb_rating").dropna(how="any")


MOVIES_DROP_INCOMPLETE_SQL = """
SELECT title, imdb_rating FROM movies WHERE title IS NOT NULL AND imdb_rating IS NOT NULL
"""


def null_conditional(movies: DataFrame) -> DataFrame:
    """``nullif`` of critic score against the scaled rating, and an ``nvl2`` presence choice."""
    rt = F.col("rotten_tomatoes_rating").cast("double")
    scaled = F.col("imdb_rating") * F.lit(10.0)
    return movies.select(
        "title",
        F.nullif(rt, scaled).alias("score_unless_equal"),
        F.nvl2(rt, scaled, F.lit(0.0)).alias("imdb_if_scored"),
    )


MOVIES_NULL_CONDITIONAL_SQL = """
SELECT title, nullif(rotten_tomatoes_rating::DOUBLE, imdb_rating * 10.0) AS score_unless_equal,
       CASE WHEN rotten_tomatoes_rating IS NOT NULL THEN imdb_rating * 10.0 ELSE 0.0 END AS imdb_if_scored
FROM movies
"""


def rating_nulls_last(movies: DataFrame) -> DataFrame:
    """Every film with its place from best to worst rating, unrated films last."""
    return with_position(
        movies.select("title", "imdb_rating"), [F.desc_nulls_last("imdb_rating"), F.asc("title")]
    )


MOVIES_RATING_NULLS_LAST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY imdb_rating DESC NULLS LAST, title) AS BIGINT) AS position, title, imdb_rating
FROM movies
"""


def title_words(movies: DataFrame) -> DataFrame:
    """Per title: word count, first token and whether the word "The" occurs (Java split rules).

    Computed with regular-expression counts and matches, never materialising the token array.
    """
    return movies.select(
        "title",
        word_count("title").alias("word_count"),
        first_token("title").alias("first_token"),
        has_word("title", "The").alias("has_the"),
    )


MOVIES_TITLE_WORDS_SQL = r"""
WITH t AS (
  SELECT title, CASE
    WHEN title = '' THEN ['']
    WHEN regexp_replace(title, '[ \t\n\r\f]+$', '') = '' THEN []::VARCHAR[]
    ELSE regexp_split_to_array(regexp_replace(title, '[ \t\n\r\f]+$', ''), '[ \t\n\r\f]+') END AS tokens
  FROM movies)
SELECT title, CAST(len(tokens) AS INTEGER) AS word_count, tokens[1] AS first_token,
       list_contains(tokens, 'The') AS has_the
FROM t
"""


def top_grossing(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the highest worldwide gross, title breaking ties."""
    rows = movies.where(F.col("worldwide_gross").isNotNull()).select("title", "worldwide_gross")
    return top_k(rows, k, [F.desc("worldwide_gross"), F.asc("title")])


MOVIES_TOP_GROSSING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY worldwide_gross DESC, title) AS BIGINT) AS position, title, worldwide_gross
FROM movies WHERE worldwide_gross IS NOT NULL ORDER BY worldwide_gross DESC, title LIMIT 10
"""


def genre_mean_rating(movies: DataFrame) -> DataFrame:
    """Mean rating per genre text over rated films, as a mergeable sum/count aggregate."""
    rated = movies.where(F.col("major_genre").isNotNull() & F.col("imdb_rating").isNotNull())
    return rated.groupBy("major_genre").agg(
        (F.sum("imdb_rating") / F.count(F.lit(1))).alias("mean_rating"), F.count(F.lit(1)).alias("movies")
    )


MOVIES_GENRE_MEAN_RATING_SQL = """
SELECT major_genre, sum(imdb_rating) / count(*) AS mean_rating, CAST(count(*) AS BIGINT) AS movies
FROM movies WHERE major_genre IS NOT NULL AND imdb_rating IS NOT NULL GROUP BY 1
"""


def good_dramas(movies: DataFrame, genre: str = "Drama", min_rating: float = 6.0) -> DataFrame:
    """Rated films of one genre above a rating, with renamed columns."""
    return movies.where((F.col("major_genre") == genre) & (F.col("imdb_rating") > min_rating)).select(
        "title", F.col("major_genre").alias("genre"), F.col("imdb_rating").alias("rating")
    )


MOVIES_GOOD_DRAMAS_SQL = """
SELECT title, major_genre AS genre, imdb_rating AS rating FROM movies
WHERE major_genre = 'Drama' AND imdb_rating > 6
"""


ABOVE_MIN_RATING_QUERY = (
    "SELECT min_rating AS min_rating, title, imdb_rating FROM {movies} "
    "WHERE imdb_rating > min_rating ORDER BY imdb_rating DESC"
)


def above_min_rating(spark: SparkSession, movies: DataFrame, minimums: tuple[float, ...] = (7.0, 8.0)) -> DataFrame:
    """Films above a minimum held in the typed session variable ``min_rating``, once per setting.

    The query text never changes; only ``SET VARIABLE`` does. Each run is analysed while its
    setting is current, and the runs are returned together, each ordered by rating.
    """
    spark.sql(f"DECLARE OR REPLACE VARIABLE min_rating DOUBLE DEFAULT {float(minimums[0])}D")
    runs = []
    for value in minimums:
        spark.sql(f"SET VARIABLE min_rating = {float(value)}D")
        runs.append(spark.sql(ABOVE_MIN_RATING_QUERY, movies=movies))
    out = runs[0]
    for run in runs[1:]:
        out = out.unionAll(run)
    return out.orderBy("min_rating", F.desc("imdb_rating"))


MOVIES_ABOVE_MIN_RATING_SQL = """
SELECT m.min_rating, title, imdb_rating
FROM movies CROSS JOIN (VALUES (7.0::DOUBLE), (8.0::DOUBLE)) AS m(min_rating)
WHERE imdb_rating > m.min_rating ORDER BY m.min_rating, imdb_rating DESC
"""


def release_dates(movies: DataFrame) -> DataFrame:
    """Release dates parsed from three formats; ``unparsed`` flags text that fits none."""
    release = parse_release_date("release_date")
    return movies.select(
        "title",
        "release_date",
        release.alias("release"),
        (F.col("release_date").isNotNull() & release.isNull()).alias("unparsed"),
    )


MOVIES_RELEASE_DATES_SQL = """
WITH p AS (
  SELECT title, release_date, coalesce(
    CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN CAST(try_strptime(
      regexp_extract(release_date, '^([0-9]{1,2})-', 1) || '-' || regexp_extract(release_date, '-([A-Za-z]{3})-', 1)
      || '-' || CAST(CASE WHEN CAST(right(release_date, 2) AS INTEGER) < 20 THEN 2000 ELSE 1900 END
                     + CAST(right(release_date, 2) AS INTEGER) AS VARCHAR), '%d-%b-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(release_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
         THEN CAST(try_strptime(release_date, '%B %d, %Y') AS DATE) END) AS release
  FROM movies)
SELECT title, release_date, release, release_date IS NOT NULL AND release IS NULL AS unparsed FROM p
"""


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(_movies(spark, folder))


def distinct_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_genres(_movies(spark, folder))


def approx_directors_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_directors(_movies(spark, folder))


def rating_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_extremes(_movies(spark, folder))


def gross_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return gross_totals(_movies(spark, folder))


def gross_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return gross_spread(_movies(spark, folder))


def rating_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_correlation(_movies(spark, folder))


def by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return by_genre(_movies(spark, folder))


def directors_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return directors_leaderboard(_movies(spark, folder))


def blended_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return blended_score(_movies(spark, folder))


def null_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_fill(_movies(spark, folder))


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_incomplete(_movies(spark, folder))


def null_conditional_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_conditional(_movies(spark, folder))


def rating_nulls_last_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_nulls_last(_movies(spark, folder))


def title_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_words(_movies(spark, folder))


def top_grossing_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_grossing(_movies(spark, folder))


def genre_mean_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_mean_rating(_movies(spark, folder))


def good_dramas_job(spark: SparkSession, folder: str) -> DataFrame:
    return good_dramas(_movies(spark, folder))


def above_min_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return above_min_rating(spark, _movies(spark, folder))


def release_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return release_dates(_movies(spark, folder))


BEST_RATED_GENRES_PIPE = """
FROM {movies}
|> WHERE major_genre IS NOT NULL AND imdb_rating IS NOT NULL
|> AGGREGATE count(*) AS movies, avg(imdb_rating) AS avg_rating GROUP BY major_genre
|> WHERE movies >= {min_movies}
|> ORDER BY avg_rating DESC, major_genre
|> LIMIT {k}
"""


def best_rated_genres(spark: SparkSession, movies: DataFrame, min_movies: int = 10, k: int = 5) -> DataFrame:
    """The ``k`` genres with the best mean rating among those with ``min_movies`` rated films.

    Written in SQL pipe syntax over the films registered as a temporary view; each step reads
    top to bottom like the DataFrame chain it compiles to.
    """
    return spark.sql(BEST_RATED_GENRES_PIPE, movies=movies, min_movies=int(min_movies), k=int(k))


MOVIES_BEST_RATED_GENRES_SQL = """
SELECT major_genre, count(*) AS movies, avg(imdb_rating) AS avg_rating FROM movies
WHERE major_genre IS NOT NULL AND imdb_rating IS NOT NULL
GROUP BY major_genre HAVING count(*) >= 10 ORDER BY avg_rating DESC, major_genre LIMIT 5
"""


def best_rated_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_rated_genres(spark, _movies(spark, folder))


# MPAA ratings, each given its own column by the genre/rating pivot, with the column name.
MPAA_RATINGS = [("G", "g"), ("PG", "pg"), ("PG-13", "pg_13"), ("R", "r"), ("NC-17", "nc_17"), ("Not Rated", "not_rated")]
OTHER_RATING = "other_or_missing"


def genre_rating_pivot(movies: DataFrame) -> DataFrame:
    """Films per genre (NULL its own row) with one count column per MPAA rating.

    The pivot values are given, so Spark needs no extra job to discover them and the columns
    are fixed; any other or missing rating is counted in ``other_or_missing``, so every film is
    counted once and ``movies`` equals the sum of the rating columns.
    """
    known = [value for value, _ in MPAA_RATINGS]
    rating = F.when(F.col("mpaa_rating").isin(known), F.col("mpaa_rating")).otherwise(F.lit(OTHER_RATING))
    counts = (
        movies.select("major_genre", rating.alias("rating"))
        .groupBy("major_genre")
        .pivot("rating", [*known, OTHER_RATING])
        .count()
    )
    columns = [F.coalesce(F.col(f"`{value}`"), F.lit(0)).cast("bigint").alias(name) for value, name in MPAA_RATINGS]
    other = F.coalesce(F.col(OTHER_RATING), F.lit(0)).cast("bigint").alias(OTHER_RATING)
    total = sum((F.coalesce(F.col(f"`{v}`"), F.lit(0)) for v in [*known, OTHER_RATING]), F.lit(0))
    return counts.select("major_genre", total.cast("bigint").alias("movies"), *columns, other)


MOVIES_GENRE_RATING_PIVOT_SQL = """
SELECT major_genre, CAST(count(*) AS BIGINT) AS movies,
       CAST(count(*) FILTER (WHERE mpaa_rating = 'G') AS BIGINT) AS g,
       CAST(count(*) FILTER (WHERE mpaa_rating = 'PG') AS BIGINT) AS pg,
       CAST(count(*) FILTER (WHERE mpaa_rating = 'PG-13') AS BIGINT) AS pg_13,
       CAST(count(*) FILTER (WHERE mpaa_rating = 'R') AS BIGINT) AS r,
       CAST(count(*) FILTER (WHERE mpaa_rating = 'NC-17') AS BIGINT) AS nc_17,
       CAST(count(*) FILTER (WHERE mpaa_rating = 'Not Rated') AS BIGINT) AS not_rated,
       CAST(count(*) FILTER (WHERE mpaa_rating IS NULL
                             OR mpaa_rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'Not Rated')) AS BIGINT)
         AS other_or_missing
FROM movies GROUP BY major_genre
"""


def genre_rating_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_pivot(_movies(spark, folder))
