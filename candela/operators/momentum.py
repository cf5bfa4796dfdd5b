"""Monthly backtest of a momentum strategy: hold the strongest stocks of the past year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import without_nan


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_closes(bars: DataFrame) -> DataFrame:
    """(ticker, month number, close): the greatest close on the month's last priced date.

    Only closes above 0 count. Combines map-side to one row per ticker and month.
    """
    return (bars.select("ticker", "date", without_nan(bars, "close").alias("close"))
            .where("close > 0").groupBy("ticker", _month_number("date").alias("month"))
            .agg(F.max(F.struct("date", "close"))["close"].alias("close")))


def momentum_backtest(bars: DataFrame) -> DataFrame:
    """Returns of the strategy and of all eligible stocks by month, oldest first.

    A stock is eligible for a month if the month before and the one 12 months before
    have a close; momentum is the ratio of the two. Held is the strongest tenth, rounded
    up, equal ones by ticker. A stock earns the change of its close over the month, 0 if
    the month has none. ``*_growth`` is what 1 has grown to by the end of the month.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("month")
    at = lambda months: F.first("close").over(by_ticker.rangeBetween(months, months))
    stocks = month_closes(bars).select(
        "ticker", (F.col("month") + 1).alias("month"),
        (F.col("close") / at(-11)).alias("momentum"),
        F.coalesce(at(1) / F.col("close") - 1, F.lit(0.0)).alias("earned"),
    ).where("momentum is not null")
    # A month holds each stock once.
    in_month = Window.partitionBy("month")
    place = F.row_number().over(in_month.orderBy(F.desc("momentum"), "ticker"))
    held = F.when(F.col("place") <= F.ceil(F.col("stocks") / 10), F.col("earned"))
    monthly = (stocks.withColumns({"place": place, "stocks": F.count(F.lit(1)).over(in_month)})
               .groupBy("month")
               .agg(F.count(F.lit(1)).alias("eligible"), F.count(held).alias("held"),
                    F.avg(held).alias("strategy_return"), F.avg("earned").alias("market_return")))
    last = bars.agg(F.max(_month_number("date")))
    # One row per calendar month, so a single task can multiply them.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.where(F.col("month") <= last.scalar()).orderBy("month").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"),
                    (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "eligible", "held", "strategy_return", "market_return",
        F.product(1 + F.col("strategy_return")).over(so_far).alias("strategy_growth"),
        F.product(1 + F.col("market_return")).over(so_far).alias("market_growth"))


# Reference SQL (DuckDB, over a ``bars`` view).
MOMENTUM_BACKTEST_SQL = """
WITH c AS (
  SELECT ticker, date_trunc('month', date) AS month, arg_max(close, (date, close)) AS close
  FROM bars WHERE close > 0 AND NOT isnan(close) GROUP BY ALL),
s AS (
  SELECT p.ticker, p.month + INTERVAL 1 MONTH AS month, p.close / o.close AS momentum,
         coalesce(n.close / p.close - 1, 0) AS earned
  FROM c p JOIN c o ON o.ticker = p.ticker AND o.month = p.month - INTERVAL 11 MONTH
  LEFT JOIN c n ON n.ticker = p.ticker AND n.month = p.month + INTERVAL 1 MONTH
  WHERE p.month + INTERVAL 1 MONTH <= (SELECT max(date) FROM bars)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY momentum DESC, ticker)
              <= ceil(count(*) OVER (PARTITION BY month) / 10) AS held FROM s),
m AS (
  SELECT CAST(month AS DATE) AS month, count(*) AS eligible, count(*) FILTER (held) AS held,
         avg(earned) FILTER (held) AS strategy_return, avg(earned) AS market_return
  FROM r GROUP BY ALL)
SELECT *, product(1 + strategy_return) OVER (ORDER BY month) AS strategy_growth,
       product(1 + market_return) OVER (ORDER BY month) AS market_growth
FROM m ORDER BY month
"""
