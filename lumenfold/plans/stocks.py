"""Monthly stock price analyses: typed CSV and raw-line loading, compound growth factors,
lowest-price records, per-symbol record lists, month-over-month returns and drawdowns.

The price feed is a time series held as an ordinary table; every order-dependent result here
is computed from an explicit date, never from file or partition order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.functions.dates import parse_month_day_year
from lumenfold.tables import read_table

STOCK_CSV_HEADER = "symbol,date,price"


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a headed ``symbol,date,price`` CSV into (symbol, trade_date DATE, price DOUBLE).

    The date column is declared as text and parsed with a strict "MMM d yyyy" shape check, so a
    date in another shape becomes NULL instead of an error, whatever the session's ANSI setting.
    """
    raw = spark.read.schema("symbol STRING, date STRING, price DOUBLE").option("header", "true").csv(path)
    return raw.select("symbol", parse_month_day_year("date").alias("trade_date"), "price")


STOCKS_CSV_TYPED_LOAD_SQL = """
SELECT symbol,
       CASE WHEN regexp_full_match(trade_date, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}')
            THEN CAST(try_strptime(trade_date, '%b %d %Y') AS DATE) END AS trade_date,
       price
FROM stock_prices
"""


def parse_lines(lines: DataFrame, header: str = STOCK_CSV_HEADER) -> DataFrame:
    """Typed records from raw ``symbol,trade_date,price`` text lines, header lines dropped.

    Lines equal to the header are dropped wherever they occur (so lower-case data survives);
    an empty price field is NULL.
    """
    parts = F.split(F.col("value"), ",", -1)
    price = F.get(parts, 2)
    return lines.where(F.col("value") != header).select(
        F.get(parts, 0).alias("symbol"),
        F.get(parts, 1).alias("trade_date"),
        F.when(price != "", price.try_cast("double")).alias("price"),
    )


def read_lines(spark: SparkSession, path: str, header: str = STOCK_CSV_HEADER) -> DataFrame:
    return parse_lines(spark.read.text(path), header)


STOCKS_LINE_PARSE_SQL = "SELECT symbol, trade_date, price FROM stock_prices"


def _dated(prices: DataFrame) -> DataFrame:
    return prices.select("symbol", parse_month_day_year("trade_date").alias("day"), "trade_date", "price")


def growth_rate(prices: DataFrame) -> DataFrame:
    """Compound growth factor per symbol: (last / first) ^ (1 / (n - 1)) over n distinct dates.

    The product of successive ratios telescopes to that closed form, so the result needs only
    mergeable aggregates (min_by, max_by, counts) and is independent of partitioning. NULL when
    a date carries two different prices, any price is <= 0, or there are fewer than two dates.
    Every symbol of the table gets a row.
    """
    dated = _dated(prices)
    kept = dated.where(F.col("day").isNotNull() & F.col("price").isNotNull()).select("symbol", "day", "price")
    per_day = kept.distinct().groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("prices_that_day"), F.first("price").alias("price")
    )
    per_symbol = per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("prices_that_day").alias("max_prices_per_day"),
        F.min("price").alias("min_price"),
        F.min_by("price", "day").alias("first_price"),
        F.max_by("price", "day").alias("last_price"),
    )
    valid = (F.col("max_prices_per_day") == 1) & (F.col("min_price") > 0) & (F.col("months") >= 2)
    factor = F.pow(F.col("last_price") / F.col("first_price"), F.lit(1.0) / (F.col("months") - F.lit(1)))
    symbols = prices.select("symbol").distinct()
    return symbols.join(per_symbol, "symbol", "left").select(
        "symbol",
        F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
        F.when(valid, factor).alias("growth_factor"),
    )


_DUCK_DAY = (
    "CASE WHEN regexp_full_match(trade_date, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') "
    "THEN CAST(try_strptime(trade_date, '%b %d %Y') AS DATE) END"
)

STOCK_GROWTH_RATE_SQL = f"""
WITH k AS (SELECT DISTINCT symbol, {_DUCK_DAY} AS day, price FROM stock_prices),
d AS (SELECT symbol, day, count(*) AS c, min(price) AS price FROM k
      WHERE day IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
s AS (SELECT symbol, count(*) AS months, max(c) AS mc, min(price) AS mp,
             arg_min(price, day) AS first_price, arg_max(price, day) AS last_price FROM d GROUP BY 1)
SELECT sy.symbol, CAST(coalesce(s.months, 0) AS BIGINT) AS months,
       CASE WHEN s.mc = 1 AND s.mp > 0 AND s.months >= 2
            THEN pow(s.last_price / s.first_price, 1.0 / (s.months - 1)) END AS growth_factor
FROM (SELECT DISTINCT symbol FROM stock_prices) sy LEFT JOIN s ON sy.symbol = s.symbol
"""


def lowest_price(prices: DataFrame) -> DataFrame:
    """Per symbol, the whole record with the lowest non-NULL price, earliest date text on ties.

    ``min`` over a (price, trade_date) struct is a mergeable aggregate: each task keeps one
    candidate per symbol, so even a symbol holding most rows never gathers them in one place.
    """
    priced = prices.where(F.col("price").isNotNull())
    return priced.groupBy("symbol").agg(F.min(F.struct("price", "trade_date")).alias("low")).select(
        "symbol", F.col("low.trade_date").alias("trade_date"), F.col("low.price").alias("price")
    )


STOCK_LOWEST_PRICE_SQL = """
SELECT symbol, arg_min(trade_date, (price, trade_date)) AS trade_date, min(price) AS price
FROM stock_prices WHERE price IS NOT NULL GROUP BY symbol
"""


def records_by_symbol(prices: DataFrame) -> DataFrame:
    """Each symbol's parsed (date, price) records as one list ordered by date, then price (NULL first)."""
    dated = _dated(prices).where(F.col("day").isNotNull())
    record = F.struct(F.col("day").alias("trade_date"), F.col("price").alias("price"))
    return dated.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("record_count"), F.sort_array(F.collect_list(record)).alias("records")
    )


STOCK_RECORDS_BY_SYMBOL_SQL = f"""
WITH d AS (SELECT symbol, {_DUCK_DAY} AS day, price FROM stock_prices)
SELECT symbol, CAST(count(*) AS BIGINT) AS record_count,
       list({{'trade_date': day, 'price': price}} ORDER BY day, price NULLS FIRST) AS records
FROM d WHERE day IS NOT NULL GROUP BY symbol
"""


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_prices")


def growth_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return growth_rate(_prices(spark, folder))


def lowest_price_job(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_price(_prices(spark, folder))


def records_by_symbol_job(spark: SparkSession, folder: str) -> DataFrame:
    return records_by_symbol(_prices(spark, folder))


def _unambiguous_months(prices: DataFrame) -> DataFrame:
    """(symbol, trade_month, price) for months with exactly one distinct non-NULL price."""
    dated = _dated(prices).where(F.col("day").isNotNull() & F.col("price").isNotNull())
    return (
        dated.select("symbol", F.trunc("day", "month").alias("trade_month"), "price")
        .distinct()
        .groupBy("symbol", "trade_month")
        .agg(F.count(F.lit(1)).alias("n"), F.first("price").alias("price"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def drawdowns(prices: DataFrame) -> DataFrame:
    """Per symbol, the largest fall from a running peak: peak month and price, trough month and
    price, and the drawdown ``trough / peak - 1`` (0 when the price never fell).

    The running peak is a window over each symbol's months in date order. The series is first
    reduced to one unambiguous price per month, so a window partition holds at most one row per
    calendar month, however many rows the feed repeats. Ties go to the earliest months; symbols
    whose peak price is not positive get no drawdown.
    """
    monthly = _unambiguous_months(prices)
    day_number = F.datediff(F.col("trade_month"), F.lit(dt.date(1970, 1, 1)))
    upto = Window.partitionBy("symbol").orderBy("trade_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Highest price so far; on equal prices the earliest month (largest negated day number).
    peak = F.max(F.struct(F.col("price").alias("price"), (-day_number).alias("neg_day"))).over(upto)
    with_peak = monthly.select("symbol", "trade_month", "price", peak.alias("peak"))
    falls = with_peak.where(F.col("peak.price") > 0).select(
        "symbol",
        F.date_add(F.lit(dt.date(1970, 1, 1)), -F.col("peak.neg_day")).alias("peak_month"),
        F.col("peak.price").alias("peak_price"),
        F.col("trade_month").alias("trough_month"),
        F.col("price").alias("trough_price"),
        (F.col("price") / F.col("peak.price") - F.lit(1.0)).alias("drawdown"),
    )
    deepest = F.min(F.struct("drawdown", "trough_month", "peak_month", "peak_price", "trough_price"))
    return falls.groupBy("symbol").agg(deepest.alias("d")).select(
        "symbol", "d.peak_month", "d.peak_price", "d.trough_month", "d.trough_price",
        F.col("d.drawdown").alias("max_drawdown"),
    )


STOCK_DRAWDOWNS_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, date_trunc('month', {_DUCK_DAY}) AS m, price FROM stock_prices
           WHERE {_DUCK_DAY} IS NOT NULL AND price IS NOT NULL),
u AS (SELECT symbol, CAST(m AS DATE) AS m, min(price) AS price FROM d GROUP BY 1, 2 HAVING count(*) = 1),
p AS (SELECT symbol, m, price,
             max(price) OVER (PARTITION BY symbol ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM u),
f AS (SELECT p.symbol, p.m AS trough_month, p.price AS trough_price, p.peak AS peak_price,
             (SELECT min(q.m) FROM u q WHERE q.symbol = p.symbol AND q.m <= p.m AND q.price = p.peak) AS peak_month,
             p.price / p.peak - 1 AS drawdown
      FROM p WHERE p.peak > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY drawdown, trough_month) AS rn FROM f)
SELECT symbol, peak_month, peak_price, trough_month, trough_price, drawdown AS max_drawdown FROM r WHERE rn = 1
"""


def drawdowns_job(spark: SparkSession, folder: str) -> DataFrame:
    return drawdowns(_prices(spark, folder))


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Month-over-month return of each symbol: price / previous month's price - 1.

    Each month is joined to the month before it on a computed key, ``add_months(month, 1)``,
    an equi-join on (symbol, month) instead of a window over a whole symbol's history. Months
    whose price is ambiguous (two different prices) or missing are left out, and so are
    returns from a zero price.
    """
    monthly = _unambiguous_months(prices)
    previous = monthly.select(
        "symbol", F.add_months("trade_month", 1).alias("trade_month"), F.col("price").alias("prev_price")
    )
    return (
        monthly.join(previous, ["symbol", "trade_month"])
        .where(F.col("prev_price") != 0)
        .select("symbol", "trade_month", "price", "prev_price",
                (F.col("price") / F.col("prev_price") - F.lit(1.0)).alias("monthly_return"))
    )


STOCK_MONTHLY_RETURNS_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, date_trunc('month', {_DUCK_DAY}) AS m, price FROM stock_prices
           WHERE {_DUCK_DAY} IS NOT NULL AND price IS NOT NULL),
u AS (SELECT symbol, CAST(m AS DATE) AS m, min(price) AS price FROM d GROUP BY 1, 2 HAVING count(*) = 1)
SELECT a.symbol, a.m AS trade_month, a.price, b.price AS prev_price, a.price / b.price - 1 AS monthly_return
FROM u a JOIN u b ON a.symbol = b.symbol AND a.m = CAST(b.m + INTERVAL 1 MONTH AS DATE)
WHERE b.price <> 0
"""


def monthly_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_returns(_prices(spark, folder))


def market_index(prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weighted monthly index over all symbols, from the first priced month to the last.

    A symbol's price for a month is the one on its latest date; it has none if that date carries
    different ones. ``mean_ratio`` is the mean of this month's prices over the previous month's, for
    the ``symbols`` priced in both, and the index is ``base`` times the product of all ratios so far. A
    month without any leaves it unchanged.
    """
    usable = _dated(prices).where(F.col("day").isNotNull() & (F.col("price") > 0))
    month = F.trunc("day", "month").alias("month")
    per_day = usable.groupBy("symbol", month, "day").agg(F.min("price").alias("least"), F.max("price").alias("most"))
    monthly = per_day.groupBy("symbol", "month").agg(F.max_by(F.struct("least", "most"), "day").alias("last"))
    monthly = monthly.where("last.least = last.most").select("symbol", "month", F.col("last.least").alias("price"))
    by_month = Window.partitionBy("symbol").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    ratios = monthly.select("month", F.when(follows, F.col("price") / F.lag("price").over(by_month)).alias("ratio"))
    found = ratios.groupBy("month").agg(F.count("ratio").alias("symbols"), F.avg("ratio").alias("mean_ratio"))
    # From here on there is one row per calendar month, however many symbols there are.
    until = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), F.col("month"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("m")
    gaps = found.withColumn("until", until).select("month", "symbols", "mean_ratio", months)
    own = F.col("m") == F.col("month")
    calendar = gaps.select(
        F.col("m").alias("month"), F.when(own, F.col("symbols")).otherwise(0).alias("symbols"),
        F.when(own, F.col("mean_ratio")).alias("mean_ratio"),
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    level = F.lit(base) * F.product(F.coalesce("mean_ratio", F.lit(1.0))).over(so_far)
    return calendar.withColumn("index_level", level)


STOCK_MARKET_INDEX_SQL = f"""
WITH k AS (SELECT symbol, {_DUCK_DAY} AS day, price FROM stock_prices WHERE price > 0),
d AS (SELECT symbol, date_trunc('month', day) AS month, day, min(price) AS a, max(price) AS b FROM k
      WHERE day IS NOT NULL GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY day DESC) = 1),
m AS (SELECT symbol, CAST(month AS DATE) AS month, a AS price FROM d WHERE a = b),
c AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
r AS (SELECT x.month, CAST(count(*) AS BIGINT) AS symbols, avg(x.price / y.price) AS mean_ratio
      FROM m x JOIN m y ON x.symbol = y.symbol AND y.month = x.month - INTERVAL 1 MONTH GROUP BY 1)
SELECT c.month, coalesce(symbols, 0) AS symbols, mean_ratio,
       100 * product(coalesce(mean_ratio, 1)) OVER (ORDER BY c.month) AS index_level
FROM c LEFT JOIN r ON c.month = r.month
"""


def market_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_index(read_table(spark, folder, "stock_prices"))
