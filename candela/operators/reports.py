"""Aggregate reports over daily bars: totals, rankings and volatility.

Every report is a plain ``groupBy`` with algebraic aggregates (sum, count,
min, max, stddev), so Spark combines map-side before the shuffle and a hot
ticker or date costs one partial row per task, not a hot reducer. Sorting is
applied only to final, already-aggregated output.

Column names follow the long-standing report layout: ``days_avg_trade`` and
``avg_trade_by_stock`` are sums, not averages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from candela.functions import close_turnover, traded_value, year_text
from candela.functions.columns import CLEAN_BARS_SQL, CLOSE_TURNOVER_EXPR, TRADED_VALUE_EXPR

# Session name under which the most-traded-stock statement reads the bars.
BARS_VIEW = "stock_prices_table"


def daily_total_traded_value(bars: DataFrame) -> DataFrame:
    """Sum of traded value per date, oldest first: (date, days_avg_trade).

    Decimal prices are summed exactly and converted to double at the end.
    """
    return (bars.select("date", traded_value(bars).alias("v"))
            .groupBy("date")
            .agg(F.sum("v").cast("double").alias("days_avg_trade"))
            .orderBy("date"))


def ticker_total_turnover(bars: DataFrame) -> DataFrame:
    """Sum of close x volume per stock, largest first."""
    return (bars.select(F.col("ticker").alias("stock_name"),
                        close_turnover(bars).alias("t"))
            .groupBy("stock_name")
            .agg(F.sum("t").cast("double").alias("avg_trade_by_stock"))
            .orderBy(F.desc_nulls_last("avg_trade_by_stock")))


def _mean_turnover_expr(turnover_sum, volume_count):
    """sum(close x volume) / count(volume) / 1000, rounded half up to cents."""
    return F.round(F.try_divide(turnover_sum.cast("double"), volume_count)
                   / F.lit(1000.0), 2)


def ticker_mean_turnover(bars: DataFrame) -> DataFrame:
    """Per stock: turnover per bar that has a volume, in thousands, 2 places.

    A bar with a volume but no close counts in the denominator only, so this is
    not ``avg(close * volume)``.
    """
    return (bars.groupBy("ticker")
            .agg(_mean_turnover_expr(F.sum(close_turnover(bars)),
                                     F.count("volume"))
                 .alias("BestTradedStockReduced1000")))


def _clean_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
    return name


def most_traded_stock(spark: SparkSession, bars: DataFrame,
                      view_name: str | None = None) -> DataFrame:
    """The stock with the largest rounded mean close turnover, via Spark SQL.

    The bars are registered as a session view and the answer is one SQL
    statement; ties go to the smallest ticker, and a null value ranks last.
    Without ``view_name`` the view gets a fresh name (``stock_prices_table``
    plus a suffix), so concurrent jobs in one session do not replace each
    other's view, and is dropped once the statement is resolved.
    """
    own_view = view_name is None
    view_name = view_name or f"{BARS_VIEW}_{uuid.uuid4().hex[:8]}"
    bars.createOrReplaceTempView(view_name)
    close = _clean_sql(bars, "close")
    answer = spark.sql(f"""
        SELECT ticker,
               ROUND(try_divide(CAST(SUM({close} * volume) AS DOUBLE),
                                COUNT(volume)) / 1000, 2)
                 AS BestTradedStockReduced1000
        FROM {view_name}
        GROUP BY ticker
        ORDER BY BestTradedStockReduced1000 DESC NULLS LAST, ticker
        LIMIT 1""")
    if own_view:
        spark.catalog.dropTempView(view_name)
    return answer


def _volatility_expr(value_col: str):
    """Sample standard deviation x sqrt(count); null below two values."""
    return (F.stddev_samp(F.col(value_col).cast("double"))
            * F.sqrt(F.count(value_col)))


def annual_volatility(bars: DataFrame) -> DataFrame:
    """Per stock and year, stddev of daily traded value scaled by sqrt(n).

    Largest first, nulls (years with fewer than two values) last, then ticker
    and year.
    """
    return (bars.select("ticker", year_text("date").alias("year"),
                        traded_value(bars).alias("v"))
            .groupBy("ticker", "year")
            .agg(_volatility_expr("v").alias("annual_STD_deviation"))
            .orderBy(F.desc_nulls_last("annual_STD_deviation"), "ticker", "year"))


def most_volatile_stock_year(bars: DataFrame) -> DataFrame:
    """Top row of ``annual_volatility``; ties by smallest ticker, then year."""
    return annual_volatility(bars).limit(1)


def ticker_year_traded_value(bars: DataFrame) -> DataFrame:
    """Bar count and total traded value per stock and calendar year."""
    return (bars.select("ticker", year_text("date").alias("year"),
                        traded_value(bars).alias("v"))
            .groupBy("ticker", "year")
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.sum("v").cast("double").alias("total_traded_value")))


def ticker_report_card(bars: DataFrame) -> DataFrame:
    """One summary row per stock.

    Bar count, first and last date, total close turnover, mean turnover in
    thousands and the largest yearly volatility of traded value. Computed as
    two stacked aggregations (ticker-year, then ticker) so no join is needed.
    """
    per_year = (bars.select("ticker", "date", year_text("date").alias("year"),
                            "volume", close_turnover(bars).alias("t"),
                            traded_value(bars).alias("v"))
                .groupBy("ticker", "year")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"),
                     F.sum("t").alias("t_sum"),
                     F.count("volume").alias("vol_n"),
                     _volatility_expr("v").alias("vol")))
    return (per_year.groupBy("ticker")
            .agg(F.sum("n").alias("bars"),
                 F.min("first_date").alias("first_date"),
                 F.max("last_date").alias("last_date"),
                 F.sum("t_sum").cast("double").alias("avg_trade_by_stock"),
                 _mean_turnover_expr(F.sum("t_sum"), F.sum("vol_n"))
                 .alias("BestTradedStockReduced1000"),
                 F.max("vol").alias("max_annual_std_deviation")))


def stock_answers(bars: DataFrame) -> DataFrame:
    """The report run's two answers in one row.

    The most traded stock (largest mean close turnover) and the most volatile
    stock-year, from one scan: aggregates by ticker and year, then by ticker,
    then overall. Ties go to the smallest ticker and year; nulls rank last.
    """
    first = lambda value, *names: F.min(F.struct(
        F.col(value).isNull().alias("unknown"), (-F.col(value)).alias("below"), *names, value))
    per_year = (bars.select("ticker", year_text("date").alias("year"), "volume",
                            close_turnover(bars).alias("t"), traded_value(bars).alias("v"))
                .groupBy("ticker", "year")
                .agg(F.sum("t").alias("t_sum"), F.count("volume").alias("vol_n"),
                     _volatility_expr("v").alias("volatility")))
    per_ticker = (per_year.groupBy("ticker")
                  .agg(_mean_turnover_expr(F.sum("t_sum"), F.sum("vol_n")).alias("turnover"),
                       first("volatility", "year").alias("top")))
    both = (per_ticker.select("ticker", "turnover", "top.year", "top.volatility")
            .agg(first("turnover", "ticker").alias("best"),
                 first("volatility", "ticker", "year").alias("vol")))
    known = lambda name: F.when(~F.col("vol.unknown"), F.col(f"vol.{name}"))
    return both.select(
        F.col("best.ticker").alias("best_ticker"),
        F.col("best.turnover").alias("best_traded_stock_reduced_1000"),
        known("ticker").alias("volatile_ticker"),
        known("year").alias("volatile_year"),
        known("volatility").alias("annual_std_deviation"))


# Reference SQL (DuckDB, over a ``bars`` view) for the reports above.
DAILY_TOTAL_TRADED_VALUE_SQL = f"""
SELECT date, CAST(sum({TRADED_VALUE_EXPR}) AS DOUBLE) AS days_avg_trade
FROM {CLEAN_BARS_SQL} GROUP BY date ORDER BY date
"""

TICKER_TOTAL_TURNOVER_SQL = f"""
SELECT ticker AS stock_name, CAST(sum({CLOSE_TURNOVER_EXPR}) AS DOUBLE) AS avg_trade_by_stock
FROM {CLEAN_BARS_SQL} GROUP BY ticker ORDER BY avg_trade_by_stock DESC NULLS LAST
"""

_MEAN_TURNOVER = (f"round(CAST(sum({CLOSE_TURNOVER_EXPR}) AS DOUBLE) "
                  f"/ nullif(count(volume), 0) / 1000, 2)")

TICKER_MEAN_TURNOVER_SQL = f"""
SELECT ticker, {_MEAN_TURNOVER} AS BestTradedStockReduced1000
FROM {CLEAN_BARS_SQL} GROUP BY ticker
"""

MOST_TRADED_STOCK_SQL = f"""
{TICKER_MEAN_TURNOVER_SQL}
ORDER BY BestTradedStockReduced1000 DESC NULLS LAST, ticker LIMIT 1
"""

_YEARLY_VOLATILITY = f"""
SELECT ticker, strftime(date, '%Y') AS year,
       stddev_samp({TRADED_VALUE_EXPR}) * sqrt(count({TRADED_VALUE_EXPR}))
         AS annual_STD_deviation
FROM {CLEAN_BARS_SQL} GROUP BY ticker, year
"""

ANNUAL_VOLATILITY_SQL = f"""
{_YEARLY_VOLATILITY}
ORDER BY annual_STD_deviation DESC NULLS LAST, ticker, year
"""

MOST_VOLATILE_STOCK_YEAR_SQL = f"""
{ANNUAL_VOLATILITY_SQL} LIMIT 1
"""

TICKER_YEAR_TRADED_VALUE_SQL = f"""
SELECT ticker, strftime(date, '%Y') AS year, count(*) AS bars,
       CAST(sum({TRADED_VALUE_EXPR}) AS DOUBLE) AS total_traded_value
FROM {CLEAN_BARS_SQL} GROUP BY ticker, year
"""

TICKER_REPORT_CARD_SQL = f"""
WITH per_ticker AS (
  SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
         CAST(sum({CLOSE_TURNOVER_EXPR}) AS DOUBLE) AS avg_trade_by_stock,
         {_MEAN_TURNOVER} AS BestTradedStockReduced1000
  FROM {CLEAN_BARS_SQL} GROUP BY ticker),
vol AS (
  SELECT ticker, max(annual_STD_deviation) AS max_annual_std_deviation
  FROM ({_YEARLY_VOLATILITY}) GROUP BY ticker)
SELECT p.*, v.max_annual_std_deviation
FROM per_ticker p JOIN vol v USING (ticker)
"""

STOCK_ANSWERS_REPORT_SQL = f"""
WITH best AS ({MOST_TRADED_STOCK_SQL}),
vol AS (SELECT * FROM ({_YEARLY_VOLATILITY}) WHERE annual_STD_deviation IS NOT NULL
        ORDER BY annual_STD_deviation DESC, ticker, year LIMIT 1)
SELECT best.ticker AS best_ticker,
       best.BestTradedStockReduced1000 AS best_traded_stock_reduced_1000,
       vol.ticker AS volatile_ticker, vol.year AS volatile_year,
       vol.annual_STD_deviation AS annual_std_deviation
FROM best FULL OUTER JOIN vol ON TRUE
"""
