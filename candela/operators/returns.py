"""Daily returns of each stock, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import without_nan, year_text


def daily_returns(bars: DataFrame) -> DataFrame:
    """(ticker, date, daily_return): close / previous close - 1, where it exists.

    A ticker's close on a date is the greatest one delivered, so repeated rows change
    nothing. The previous close is that of its preceding date, whatever the gap. There
    is no return where either is null or NaN, or the previous one is 0. After the
    closes are found, a ticker has one row per date, which bounds its window.
    """
    closes = bars.groupBy("ticker", "date").agg(F.max(without_nan(bars, "close")).alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return (closes.select("ticker", "date", (F.try_divide("close", before) - 1)
                          .cast("double").alias("daily_return"))
            .where("daily_return is not null"))


def average_return_by_date(returns: DataFrame) -> DataFrame:
    """(date, average_return): the mean over all stocks with a return on the date."""
    return returns.groupBy("date").agg(F.avg("daily_return").alias("average_return"))


def annual_return_volatility(returns: DataFrame) -> DataFrame:
    """Returns of each ticker and year, the most volatile first.

    ``annual_volatility`` is the sample standard deviation of the daily returns times
    the root of their number; null for a single return.
    """
    return (returns.groupBy("ticker", year_text().alias("year"))
            .agg(F.count("daily_return").alias("returns"),
                 F.avg("daily_return").alias("average_return"),
                 (F.stddev_samp("daily_return") * F.sqrt(F.count("daily_return")))
                 .alias("annual_volatility"))
            .orderBy(F.desc_nulls_last("annual_volatility"), "ticker", "year"))


# Reference SQL (DuckDB, over a ``bars`` view).
DAILY_RETURNS_SQL = """
SELECT * FROM (
  SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1
                         AS daily_return
  FROM (SELECT ticker, date, max(close) FILTER (NOT isnan(close)) AS close
        FROM bars GROUP BY ticker, date))
WHERE daily_return IS NOT NULL
"""

AVERAGE_RETURN_BY_DATE_SQL = f"""
SELECT date, avg(daily_return) AS average_return FROM ({DAILY_RETURNS_SQL}) GROUP BY date
"""

STOCK_RETURN_REPORT_SQL = f"""
SELECT ticker, CAST(year(date) AS VARCHAR) AS year, count(*) AS returns,
       avg(daily_return) AS average_return,
       stddev_samp(daily_return) * sqrt(count(*)) AS annual_volatility
FROM ({DAILY_RETURNS_SQL}) GROUP BY ALL
ORDER BY annual_volatility DESC NULLS LAST, ticker, year
"""
