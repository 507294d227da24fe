"""Employment over time: one combined history per employee, and the time spent in each title.

All rows of these tables hold from their from_date up to, not including, their to_date. An
employee's few rows are ordered together; employees are spread over the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.tables import read_table

FACTS = ("dept_no", "title", "salary")


def employment_history(dept_emp: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per employee, the periods in which department, title and salary all stay the same.

    Time is cut at every date on which any row begins or ends. From each cut on, each table
    gives the value of the row that holds: of several the one that began last, then the first in
    text order; NULL if none does. Equal neighbours are merged, and periods without any value dropped.
    """
    held = None
    for table, fact in zip((dept_emp, titles, salaries), FACTS):
        rows = table.where("from_date < to_date").select(
            "emp_no", "from_date", "to_date", F.lit(fact).alias("fact"), F.col(fact).cast("string").alias("value")
        )
        held = rows if held is None else held.union(rows)
    cuts = held.select("emp_no", F.explode(F.array("from_date", "to_date")).alias("day")).distinct()
    row, cut = held.alias("r"), cuts.alias("c")
    holds = (F.col("r.emp_no") == F.col("c.emp_no")) & (F.col("from_date") <= F.col("day")) & (F.col("day") < F.col("to_date"))
    # The least row: days are counted backwards, so that it began last.
    rank = F.struct((-F.unix_date("from_date")).alias("began"), "value")
    chosen = [F.min(F.when(F.col("fact") == fact, rank))["value"].alias(fact) for fact in FACTS]
    states = cut.join(row, holds, "left").groupBy("c.emp_no", "day").agg(*chosen)
    by_day = Window.partitionBy("emp_no").orderBy("day")
    state = F.struct(*FACTS)
    changes = states.withColumn("previous", F.lag(state).over(by_day)).where(~state.eqNullSafe(F.col("previous")))
    periods = changes.withColumn("to_date", F.lead("day").over(by_day))
    return periods.where(F.coalesce(*FACTS).isNotNull()).select(
        "emp_no", F.col("day").alias("from_date"), "to_date", "dept_no", "title", F.col("salary").cast("int").alias("salary")
    )


HR_EMPLOYMENT_HISTORY_SQL = """
WITH r AS (
  SELECT emp_no, from_date, to_date, 1 AS k, dept_no AS v FROM dept_emp WHERE from_date < to_date
  UNION ALL SELECT emp_no, from_date, to_date, 2, title FROM titles WHERE from_date < to_date
  UNION ALL SELECT emp_no, from_date, to_date, 3, CAST(salary AS VARCHAR) FROM salaries WHERE from_date < to_date),
c AS (SELECT emp_no, from_date AS day FROM r UNION SELECT emp_no, to_date FROM r),
s AS (SELECT c.emp_no, c.day,
        (array_agg(r.v ORDER BY r.from_date DESC, r.v) FILTER (WHERE r.k = 1))[1] AS dept_no,
        (array_agg(r.v ORDER BY r.from_date DESC, r.v) FILTER (WHERE r.k = 2))[1] AS title,
        (array_agg(r.v ORDER BY r.from_date DESC, r.v) FILTER (WHERE r.k = 3))[1] AS salary
      FROM c LEFT JOIN r ON r.emp_no = c.emp_no AND r.from_date <= c.day AND c.day < r.to_date GROUP BY 1, 2),
g AS (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY day)
              - row_number() OVER (PARTITION BY emp_no, dept_no, title, salary ORDER BY day) AS run,
             lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS until FROM s)
SELECT emp_no, min(day) AS from_date, max(until) AS to_date, dept_no, title, CAST(salary AS INTEGER) AS salary
FROM g WHERE coalesce(dept_no, title, salary) IS NOT NULL GROUP BY emp_no, dept_no, title, salary, run
"""


def employment_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return employment_history(*[read_table(spark, folder, name) for name in ("dept_emp", "titles", "salaries")])


def title_tenure(titles: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per title, its holders and the median and longest time they spent in it, in days before ``as_of``.

    Separate spells of a holder add up and overlapping ones count once: rows are taken in order of
    their start, and each adds the days after the latest end so far. ``as_of`` defaults to today. A
    row with NULL to_date has no known length; who has only such rows is a holder without days.
    """
    until = F.lit(as_of) if as_of else F.current_date()
    spells = titles.where(F.col("from_date") <= until).select(
        "title", "emp_no", "from_date", F.when(F.col("to_date").isNotNull(), F.least("to_date", until)).alias("end")
    )
    earlier = Window.partitionBy("title", "emp_no").orderBy("from_date", "end").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.date_diff("end", F.greatest("from_date", F.max("end").over(earlier))), F.lit(0))
    days = spells.select("title", "emp_no", F.when(F.col("end").isNotNull(), added).alias("days"))
    held = days.groupBy("title", "emp_no").agg(F.sum("days").alias("days"))
    # The exact median keeps a count per number of days, of which a working life has few.
    return held.groupBy("title").agg(
        F.count(F.lit(1)).alias("holders"), F.median("days").alias("median_days"), F.max("days").alias("longest_days")
    )


HR_TITLE_TENURE_SQL = """
WITH d AS (SELECT DISTINCT title, emp_no, unnest(generate_series(from_date, least(to_date, {as_of}) - 1, INTERVAL 1 DAY)) AS day
           FROM titles WHERE from_date <= {as_of} AND to_date IS NOT NULL),
k AS (SELECT title, emp_no, bool_or(to_date IS NOT NULL) AS known FROM titles WHERE from_date <= {as_of} GROUP BY 1, 2),
h AS (SELECT k.title, k.emp_no, CASE WHEN any_value(k.known) THEN count(d.day) END AS days
      FROM k LEFT JOIN d ON d.title = k.title AND d.emp_no = k.emp_no GROUP BY 1, 2)
SELECT title, CAST(count(*) AS BIGINT) AS holders, CAST(median(days) AS DOUBLE) AS median_days, max(days) AS longest_days
FROM h GROUP BY 1
"""
HR_TITLE_TENURE_TODAY_SQL = HR_TITLE_TENURE_SQL.format(as_of="current_date")


def title_tenure_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return title_tenure(read_table(spark, folder, "titles"), as_of)
