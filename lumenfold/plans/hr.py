"""HR analyses over employees, salaries, titles and department assignments: joins of every
type, hire-window salary means, top earners, salary growth, current-staff summaries,
service-year expansion and recursive sequences.

Where a mean runs over "every combination" of an employee's department rows and salary rows,
salaries are first reduced to one (sum, count) per employee; each department row then adds
that pair once. The mean is identical and no per-employee cross product is ever emitted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.tables import read_table

CURRENT = dt.date(9999, 1, 1)
HIRE_FROM = dt.date(1999, 1, 1)
HIRE_TO = dt.date(2000, 1, 1)


def hired_between(employees: DataFrame, lo: dt.date = HIRE_FROM, hi: dt.date = HIRE_TO) -> DataFrame:
    """Employees hired strictly after ``lo`` and strictly before ``hi`` (both bounds exclusive)."""
    return employees.where((F.col("hire_date") > F.lit(lo)) & (F.col("hire_date") < F.lit(hi)))


def hires_count(employees: DataFrame, lo: dt.date = HIRE_FROM, hi: dt.date = HIRE_TO) -> DataFrame:
    return hired_between(employees, lo, hi).agg(F.count(F.lit(1)).alias("hires"))


HR_HIRED_BETWEEN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS hires FROM employees
WHERE hire_date > DATE '1999-01-01' AND hire_date < DATE '2000-01-01'
"""


def _salary_totals(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy("emp_no").agg(
        F.sum(F.col("salary").cast("bigint")).alias("salary_sum"), F.count(F.lit(1)).alias("salary_rows")
    )


def avg_salary_by_dept(
    employees: DataFrame,
    dept_emp: DataFrame,
    salaries: DataFrame,
    lo: dt.date = HIRE_FROM,
    hi: dt.date = HIRE_TO,
) -> DataFrame:
    """Mean salary per department over all (department row, salary row) pairs of window hires."""
    hires = hired_between(employees, lo, hi).select("emp_no")
    per_emp = _salary_totals(salaries).join(hires, "emp_no", "left_semi")
    return (
        dept_emp.select("emp_no", "dept_no")
        .join(per_emp, "emp_no")
        .groupBy("dept_no")
        .agg((F.sum("salary_sum") / F.sum("salary_rows")).alias("payments"))
    )


HR_AVG_SALARY_BY_DEPT_SQL = """
SELECT de.dept_no, avg(s.salary) AS payments
FROM employees e JOIN dept_emp de ON e.emp_no = de.emp_no JOIN salaries s ON e.emp_no = s.emp_no
WHERE e.hire_date > DATE '1999-01-01' AND e.hire_date < DATE '2000-01-01'
GROUP BY de.dept_no
"""


def best_paying_dept(
    employees: DataFrame,
    dept_emp: DataFrame,
    salaries: DataFrame,
    departments: DataFrame,
    lo: dt.date = HIRE_FROM,
    hi: dt.date = HIRE_TO,
) -> DataFrame:
    """The department name with the highest window-hire mean salary; smallest name on ties."""
    hires = hired_between(employees, lo, hi).select("emp_no")
    per_emp = _salary_totals(salaries).join(hires, "emp_no", "left_semi")
    names = departments.select("dept_no", "dept_name")
    return (
        dept_emp.select("emp_no", "dept_no")
        .join(names, "dept_no")
        .join(per_emp, "emp_no")
        .groupBy("dept_name")
        .agg((F.sum("salary_sum") / F.sum("salary_rows")).alias("payments"))
        .orderBy(F.desc("payments"), F.asc("dept_name"))
        .limit(1)
        .select("payments", "dept_name")
    )


HR_BEST_PAYING_DEPT_SQL = """
SELECT avg(s.salary) AS payments, d.dept_name
FROM employees e JOIN dept_emp de ON e.emp_no = de.emp_no JOIN salaries s ON e.emp_no = s.emp_no
JOIN departments d ON de.dept_no = d.dept_no
WHERE e.hire_date > DATE '1999-01-01' AND e.hire_date < DATE '2000-01-01'
GROUP BY d.dept_name ORDER BY payments DESC, d.dept_name LIMIT 1
"""


def max_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each employee with any salary row, with the highest salary (aggregated before the join)."""
    top = salaries.groupBy("emp_no").agg(F.max("salary").alias("max_salary"))
    return employees.join(top, "emp_no")


HR_MAX_SALARY_SQL = """
SELECT e.*, m.max_salary FROM employees e
JOIN (SELECT emp_no, max(salary) AS max_salary FROM salaries GROUP BY emp_no) m ON e.emp_no = m.emp_no
"""


def never_managers(employees: DataFrame, dept_manager: DataFrame) -> DataFrame:
    """Employees in no manager row. The filter side is reduced to distinct keys first (free: it
    is the shuffle the join needs anyway), so a repeated key is collapsed map-side."""
    return employees.join(dept_manager.select("emp_no").distinct(), "emp_no", "left_anti")


HR_NEVER_MANAGERS_SQL = """
SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM dept_manager m WHERE m.emp_no = e.emp_no)
"""


def top_paid_titles(
    employees: DataFrame, salaries: DataFrame, titles: DataFrame, k: int = 10, latest_only: bool = False
) -> DataFrame:
    """Every title held by the ``k`` best-paid employees, with the latest end date per title.

    ``latest_only=True`` keeps one row per employee instead: the title with the latest end date
    (the smallest title on ties).
    """
    leaders = (
        max_salary(employees, salaries)
        .select("emp_no", "max_salary")
        .orderBy(F.desc("max_salary"), F.asc("emp_no"))
        .limit(k)
    )
    # ``leaders`` holds at most k rows, so broadcasting it is bounded by construction.
    per_title = (
        titles.join(F.broadcast(leaders), "emp_no")
        .groupBy("emp_no", "max_salary", "title")
        .agg(F.max("to_date").alias("to_date"))
    )
    if not latest_only:
        return per_title
    day = F.datediff(F.col("to_date"), F.lit(dt.date(1970, 1, 1)))
    pick = F.min(F.struct((-day).alias("neg_day"), "title", "to_date")).alias("pick")
    return per_title.groupBy("emp_no", "max_salary").agg(pick).select(
        "emp_no", "max_salary", F.col("pick.title").alias("title"), F.col("pick.to_date").alias("to_date")
    )


HR_TOP_PAID_TITLES_SQL = """
WITH m AS (SELECT emp_no, max(salary) AS max_salary FROM salaries GROUP BY emp_no),
top AS (SELECT m.emp_no, m.max_salary FROM m JOIN employees e ON e.emp_no = m.emp_no
        ORDER BY m.max_salary DESC, m.emp_no LIMIT 10)
SELECT t.emp_no, top.max_salary, t.title, max(t.to_date) AS to_date
FROM titles t JOIN top ON t.emp_no = top.emp_no GROUP BY 1, 2, 3
"""


def latest_titles(titles: DataFrame) -> DataFrame:
    """Each employee's title row with the latest start date, the smallest title on ties.

    ``min`` over a struct led by the negated start day picks that row with a mergeable
    aggregate, so an employee's rows are reduced map-side rather than gathered.
    """
    day = F.datediff(F.col("from_date"), F.lit(dt.date(1970, 1, 1)))
    pick = F.min(F.struct((-day).alias("neg_day"), "title", "from_date", "to_date")).alias("pick")
    return titles.groupBy("emp_no").agg(pick).select(
        "emp_no", F.col("pick.title").alias("title"), F.col("pick.from_date").alias("from_date"),
        F.col("pick.to_date").alias("to_date"),
    )


HR_LATEST_TITLES_SQL = """
SELECT emp_no, title, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, title) AS rn FROM titles) WHERE rn = 1
"""


def employee_departments(employees: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with each department they belonged to; join keys appear once (``using`` joins)."""
    names = departments.select("dept_no", "dept_name")
    people = employees.select("emp_no", "first_name", "last_name")
    return (
        dept_emp.join(people, "emp_no")
        .join(names, "dept_no")
        .select("emp_no", "first_name", "last_name", "dept_no", "dept_name", "from_date", "to_date")
    )


HR_EMPLOYEE_DEPARTMENTS_SQL = """
SELECT de.emp_no, e.first_name, e.last_name, de.dept_no, d.dept_name, de.from_date, de.to_date
FROM dept_emp de JOIN employees e ON de.emp_no = e.emp_no JOIN departments d ON de.dept_no = d.dept_no
"""


def departments_full_outer(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Assignment counts per code matched to the department list, unmatched codes of both sides kept."""
    used = dept_emp.groupBy("dept_no").agg(F.count(F.lit(1)).alias("assignment_rows"))
    return used.join(departments.select("dept_no", "dept_name"), "dept_no", "full").select(
        "dept_no", "dept_name", F.coalesce("assignment_rows", F.lit(0)).cast("bigint").alias("assignment_rows")
    )


HR_DEPARTMENTS_FULL_OUTER_SQL = """
WITH a AS (SELECT dept_no, count(*) AS n FROM dept_emp GROUP BY dept_no)
SELECT coalesce(a.dept_no, d.dept_no) AS dept_no, d.dept_name, CAST(coalesce(a.n, 0) AS BIGINT) AS assignment_rows
FROM a FULL OUTER JOIN departments d ON a.dept_no = d.dept_no
"""


def orphan_salaries(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    return salaries.join(employees.select("emp_no"), "emp_no", "left_anti")


HR_ORPHAN_SALARIES_SQL = """
SELECT * FROM salaries s WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_no = s.emp_no)
"""


def employees_with_title(employees: DataFrame, titles: DataFrame, title: str = "Manager") -> DataFrame:
    """Employees who ever held ``title`` (exact text), each once (a semi join on distinct keys)."""
    holders = titles.where(F.col("title") == title).select("emp_no").distinct()
    return employees.join(holders, "emp_no", "left_semi")


HR_EMPLOYEES_WITH_TITLE_SQL = """
SELECT * FROM employees e WHERE EXISTS (SELECT 1 FROM titles t WHERE t.emp_no = e.emp_no AND t.title = 'Manager')
"""


def employee_salary_rows(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every employee with each salary row; employees without any keep one row of NULLs.

    Written as an inner join plus the employees with no salary (an anti join against distinct
    salary keys) rather than a left outer join: adaptive execution can split a hot key on either
    side of an inner join, but only on the preserved side of an outer join, and here the side
    that can be hot is the salaries.
    """
    people = employees.select("emp_no", "last_name", "hire_date")
    cols = ["emp_no", "last_name", "hire_date", "salary", "from_date", "to_date"]
    paid = people.join(salaries, "emp_no").select(*cols)
    unpaid = people.join(salaries.select("emp_no").distinct(), "emp_no", "left_anti").select(
        "emp_no", "last_name", "hire_date",
        F.lit(None).cast("int").alias("salary"),
        F.lit(None).cast("date").alias("from_date"),
        F.lit(None).cast("date").alias("to_date"),
    )
    return paid.unionByName(unpaid)


HR_EMPLOYEE_SALARY_ROWS_SQL = """
SELECT e.emp_no, e.last_name, e.hire_date, s.salary, s.from_date, s.to_date
FROM employees e LEFT JOIN salaries s ON e.emp_no = s.emp_no
"""


def dept_title_list(dept_emp: DataFrame, titles: DataFrame, current: dt.date = CURRENT) -> DataFrame:
    """Per department, the distinct current titles of its current staff as one ", "-joined text.

    Distinct (department, title) pairs are formed first (map-side), so each department's list
    is bounded by the number of distinct titles, not by its headcount.
    """
    staff = dept_emp.where(F.col("to_date") == F.lit(current)).select("emp_no", "dept_no")
    held = titles.where((F.col("to_date") == F.lit(current)) & (F.col("title") != "")).select("emp_no", "title")
    pairs = staff.join(held, "emp_no").select("dept_no", "title").distinct()
    return pairs.groupBy("dept_no").agg(F.array_join(F.sort_array(F.collect_list("title")), ", ").alias("titles"))


HR_DEPT_TITLE_LIST_SQL = """
WITH p AS (
  SELECT DISTINCT de.dept_no, t.title FROM dept_emp de JOIN titles t ON de.emp_no = t.emp_no
  WHERE de.to_date = DATE '9999-01-01' AND t.to_date = DATE '9999-01-01' AND t.title <> '')
SELECT dept_no, string_agg(title, ', ' ORDER BY title) AS titles FROM p GROUP BY dept_no
"""


def _salary_rows_of_known(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """(emp_no, k): salary rows per employee present in ``employees``, counted before the join
    so an employee with very many rows is reduced map-side to one row."""
    counts = salaries.groupBy("emp_no").agg(F.count(F.lit(1)).cast("int").alias("k"))
    return counts.join(employees.select("emp_no"), "emp_no", "left_semi")


def service_years(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per counted service year n = 1..k, k being the employee's salary rows.

    Expanded in a single pass with ``sequence``; a recursive CTE would need one round per year.
    """
    counts = _salary_rows_of_known(employees, salaries)
    return counts.select("emp_no", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("service_year"))


SERVICE_YEARS_RECURSIVE_SQL = """
WITH RECURSIVE years(emp_no, service_year, k) AS (
  SELECT emp_no, 1, k FROM {counts}
  UNION ALL
  SELECT emp_no, service_year + 1, k FROM years WHERE service_year < k
)
SELECT emp_no, service_year FROM years
"""


def service_years_recursive(spark: SparkSession, employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """The same expansion as a recursive CTE, one recursion round per service year."""
    return spark.sql(SERVICE_YEARS_RECURSIVE_SQL, counts=_salary_rows_of_known(employees, salaries))


HR_SERVICE_YEARS_SQL = """
WITH k AS (SELECT s.emp_no, count(*) AS k FROM salaries s WHERE s.emp_no IN (SELECT emp_no FROM employees)
           GROUP BY s.emp_no)
SELECT emp_no, CAST(unnest(range(1, k + 1)) AS INTEGER) AS service_year FROM k
"""


def employee_age(employees: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Age in 365-day years and tenure in days at ``as_of`` (today when not given)."""
    at = F.lit(as_of) if as_of is not None else F.current_date()
    return employees.select(
        "emp_no",
        (F.datediff(at, F.col("birth_date")) / F.lit(365.0)).alias("age_years"),
        F.datediff(at, F.col("hire_date")).cast("int").alias("tenure_days"),
    )


HR_EMPLOYEE_AGE_AS_OF_SQL = """
SELECT emp_no, datediff('day', birth_date, DATE '2005-06-30') / 365.0 AS age_years,
       CAST(datediff('day', hire_date, DATE '2005-06-30') AS INTEGER) AS tenure_days FROM employees
"""


PAIR_RECURRENCE_SQL = """
WITH RECURSIVE seq(dept_no, n, a, b) AS (
  SELECT dept_no, 1, CAST(0 AS BIGINT), CAST(managers AS BIGINT) FROM {seeds}
  UNION ALL
  SELECT dept_no, n + 1, b, a + b FROM seq WHERE n < {steps}
)
SELECT dept_no, n, a, b FROM seq
"""


def dept_pair_recurrence(spark: SparkSession, dept_manager: DataFrame, steps: int = 15) -> DataFrame:
    """Per department, (n, a, b) -> (n + 1, b, a + b) from (1, 0, managers), by a recursive CTE."""
    seeds = dept_manager.groupBy("dept_no").agg(F.count(F.lit(1)).alias("managers"))
    return spark.sql(PAIR_RECURRENCE_SQL, seeds=seeds, steps=int(steps))


DEPT_PAIR_RECURRENCE_SQL = """
WITH RECURSIVE seeds AS (SELECT dept_no, count(*) AS managers FROM dept_manager GROUP BY dept_no),
seq(dept_no, n, a, b) AS (
  SELECT dept_no, 1, CAST(0 AS BIGINT), CAST(managers AS BIGINT) FROM seeds
  UNION ALL SELECT dept_no, n + 1, b, a + b FROM seq WHERE n < 15)
SELECT dept_no, CAST(n AS INTEGER) AS n, a, b FROM seq
"""


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def hired_between_job(spark: SparkSession, folder: str) -> DataFrame:
    return hires_count(_t(spark, folder, "employees"))


def avg_salary_by_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_salary_by_dept(_t(spark, folder, "employees"), _t(spark, folder, "dept_emp"), _t(spark, folder, "salaries"))


def best_paying_dept_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_paying_dept(
        _t(spark, folder, "employees"),
        _t(spark, folder, "dept_emp"),
        _t(spark, folder, "salaries"),
        _t(spark, folder, "departments"),
    )


def max_salary_job(spark: SparkSession, folder: str) -> DataFrame:
    return max_salary(_t(spark, folder, "employees"), _t(spark, folder, "salaries"))


def never_managers_job(spark: SparkSession, folder: str) -> DataFrame:
    return never_managers(_t(spark, folder, "employees"), _t(spark, folder, "dept_manager"))


def top_paid_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_paid_titles(_t(spark, folder, "employees"), _t(spark, folder, "salaries"), _t(spark, folder, "titles"))


def latest_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_titles(_t(spark, folder, "titles"))


def employee_departments_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_departments(
        _t(spark, folder, "employees"), _t(spark, folder, "dept_emp"), _t(spark, folder, "departments")
    )


def departments_full_outer_job(spark: SparkSession, folder: str) -> DataFrame:
    return departments_full_outer(_t(spark, folder, "dept_emp"), _t(spark, folder, "departments"))


def orphan_salaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_salaries(_t(spark, folder, "salaries"), _t(spark, folder, "employees"))


def employees_with_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return employees_with_title(_t(spark, folder, "employees"), _t(spark, folder, "titles"))


def employee_salary_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_salary_rows(_t(spark, folder, "employees"), _t(spark, folder, "salaries"))


def dept_title_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_title_list(_t(spark, folder, "dept_emp"), _t(spark, folder, "titles"))


def service_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return service_years(_t(spark, folder, "employees"), _t(spark, folder, "salaries"))


def employee_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_age(_t(spark, folder, "employees"), dt.date(2005, 6, 30))


def dept_pair_recurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_pair_recurrence(spark, _t(spark, folder, "dept_manager"))


def department_managers(dept_manager: DataFrame, departments: DataFrame) -> DataFrame:
    """Every listed department with each of its managers; a department with none keeps one row."""
    return dept_manager.join(departments, "dept_no", "right").select(
        "dept_no", "dept_name", "emp_no", "from_date", "to_date"
    )


HR_DEPARTMENT_MANAGERS_SQL = """
SELECT d.dept_no, d.dept_name, m.emp_no, m.from_date, m.to_date
FROM dept_manager m RIGHT JOIN departments d ON m.dept_no = d.dept_no
"""


def department_managers_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_managers(_t(spark, folder, "dept_manager"), _t(spark, folder, "departments"))


def salary_growth(salaries: DataFrame) -> DataFrame:
    """Per employee: salary rows and the compound growth factor from the first to the latest salary.

    ``(last / first) ^ (1 / (n - 1))`` over the rows ordered by ``from_date`` (unique per
    employee), from mergeable ``min_by``/``max_by`` aggregates; NULL for a single row or a
    non-positive salary.
    """
    per_emp = salaries.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("salary_rows"),
        F.min("salary").alias("lowest"),
        F.min_by("salary", "from_date").alias("first_salary"),
        F.max_by("salary", "from_date").alias("latest_salary"),
    )
    factor = F.pow(F.col("latest_salary") / F.col("first_salary"), F.lit(1.0) / (F.col("salary_rows") - F.lit(1)))
    return per_emp.select(
        "emp_no", "salary_rows", "first_salary", "latest_salary",
        F.when((F.col("salary_rows") > 1) & (F.col("lowest") > 0), factor).alias("growth_factor"),
    )


HR_SALARY_GROWTH_SQL = """
SELECT emp_no, CAST(count(*) AS BIGINT) AS salary_rows, arg_min(salary, from_date) AS first_salary,
       arg_max(salary, from_date) AS latest_salary,
       CASE WHEN count(*) > 1 AND min(salary) > 0
            THEN pow(arg_max(salary, from_date) / arg_min(salary, from_date), 1.0 / (count(*) - 1)) END
         AS growth_factor
FROM salaries GROUP BY emp_no
"""


def salary_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_growth(_t(spark, folder, "salaries"))


def department_turnover(dept_emp: DataFrame, current: dt.date = CURRENT) -> DataFrame:
    """Per department and year: assignments starting (hires) and ending (departures) that year,
    and the headcount at the year's end.

    An assignment counts at the end of year Y when it started on or before 31 December Y and
    ends after it; an end date of ``current`` (9999-01-01) means it has not ended. Years run
    from the department's first start to its last start or end. Events are counted per
    (department, year) first, then a per-department calendar is filled in with ``sequence`` and
    the headcount is a running sum over it: the work is bounded by departments x years, not by
    employees x years.
    """
    start_year = F.year("from_date")
    end_year = F.when(F.col("to_date") != F.lit(current), F.year("to_date"))
    hires = dept_emp.groupBy("dept_no", start_year.alias("year")).agg(F.count(F.lit(1)).alias("hires"))
    leaves = (
        dept_emp.where(end_year.isNotNull())
        .groupBy("dept_no", end_year.alias("year"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    events = hires.join(leaves, ["dept_no", "year"], "full")
    spans = events.groupBy("dept_no").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    calendar = spans.select("dept_no", F.explode(F.sequence("first", "last")).alias("year"))
    upto = Window.partitionBy("dept_no").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(events, ["dept_no", "year"], "left").select(
        "dept_no",
        "year",
        F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
    )
    return filled.withColumn(
        "headcount", (F.sum("hires").over(upto) - F.sum("departures").over(upto)).cast("bigint")
    )


HR_DEPARTMENT_TURNOVER_SQL = """
WITH e AS (
  SELECT dept_no, year(from_date) AS y, 1 AS h, 0 AS d FROM dept_emp
  UNION ALL
  SELECT dept_no, year(to_date), 0, 1 FROM dept_emp WHERE to_date <> DATE '9999-01-01'),
ev AS (SELECT dept_no, y, sum(h) AS hires, sum(d) AS departures FROM e GROUP BY 1, 2),
s AS (SELECT dept_no, min(y) AS f, max(y) AS l FROM ev GROUP BY 1),
c AS (SELECT dept_no, unnest(range(f, l + 1)) AS y FROM s),
j AS (SELECT c.dept_no, c.y, coalesce(ev.hires, 0) AS hires, coalesce(ev.departures, 0) AS departures
      FROM c LEFT JOIN ev ON c.dept_no = ev.dept_no AND c.y = ev.y)
SELECT dept_no, CAST(y AS INTEGER) AS year, CAST(hires AS BIGINT) AS hires, CAST(departures AS BIGINT) AS departures,
       CAST(sum(hires - departures) OVER (PARTITION BY dept_no ORDER BY y) AS BIGINT) AS headcount
FROM j
"""


def department_turnover_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_turnover(_t(spark, folder, "dept_emp"))
