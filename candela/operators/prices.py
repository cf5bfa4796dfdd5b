"""Per-bar derived values: mean price, traded value and close turnover.

These are narrow projections: no shuffle, one whole-stage-codegen span over
the scan. Names of output columns follow the long-standing report layout
(``average_return`` is a traded value, not a return).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import close_turnover as close_turnover_expr
from candela.functions import PRICE_COLUMNS, without_nan
from candela.functions import traded_value as traded_value_expr
from candela.functions.columns import (
    CLEAN_BARS_SQL,
    CLOSE_TURNOVER_EXPR,
    TRADED_VALUE_EXPR,
)
from candela.functions.columns import sql_without_nan as _n


def with_average_price(bars: DataFrame) -> DataFrame:
    """Add ``average_price``: the four-price mean rounded half up to cents.

    Null when any price is null or NaN; zero and negative prices are used as
    they are. The mean is taken in decimal arithmetic on the prices as written
    (205.57, not its nearest binary fraction), so a mean of exactly 207.985
    rounds up to 207.99 rather than falling just below the half. Prices too
    large for that type are averaged as they are.
    """
    mean = lambda p: (p[0] + p[1] + p[2] + p[3]) / F.lit(4)
    prices = [without_nan(bars, p) for p in PRICE_COLUMNS]
    exact = mean([p.try_cast(EXACT_PRICE_TYPE) for p in prices])
    return bars.withColumn("average_price", F.coalesce(
        F.round(exact, 2).cast("double"), F.round(mean(prices).cast("double"), 2)))


def with_traded_value(bars: DataFrame) -> DataFrame:
    """Add ``average_return`` = volume x unrounded mean of the four prices.

    The product is taken before any rounding, so prices 50.5, 52, 49, 51 with
    volume 80 give 4050 exactly.
    """
    return bars.withColumn("average_return", traded_value_expr(bars))


def _spread():
    """Last sort key for a global sort: a seeded random number per row.

    Rows with equal sort keys may come in any order, so this only breaks ties.
    It lets range partitioning split a heavily repeated key - one ticker-day
    delivered many times, or a turnover of zero or null - over several
    partitions instead of sending it to one task; a hash of the row could not
    split exact copies.
    """
    return F.rand(17)


def daily_value_rows(bars: DataFrame) -> DataFrame:
    """Per-stock daily report in no particular order: date, average_return, ticker."""
    return with_traded_value(bars).select("date", "average_return", "ticker")


def ticker_daily_traded_value(bars: DataFrame) -> DataFrame:
    """Per-stock daily report: date, average_return, ticker, oldest first."""
    return daily_value_rows(bars).orderBy("date", "ticker", _spread())


def with_close_turnover(bars: DataFrame) -> DataFrame:
    """Add ``average_trade`` = volume x close and rename ticker to stock_name."""
    return (bars.withColumn("average_trade", close_turnover_expr(bars))
            .withColumnRenamed("ticker", "stock_name"))


def bars_by_turnover(bars: DataFrame) -> DataFrame:
    """Every bar as (stock_name, average_trade), largest turnover first."""
    return (with_close_turnover(bars)
            .select("stock_name", "average_trade")
            .orderBy(F.desc_nulls_last("average_trade"), _spread()))


# Decimal type the four prices are read into for the rounded mean.
EXACT_PRICE_TYPE = "decimal(30,18)"

# Reference SQL (DuckDB, over a ``bars`` view) for the per-bar projections.
OHLC_AVERAGE_PRICE_SQL = f"""
SELECT date, open, high, low, close, volume, ticker,
       CAST(round((CAST({_n('open')} AS DECIMAL(28,8)) + CAST({_n('high')} AS DECIMAL(28,8))
                   + CAST({_n('low')} AS DECIMAL(28,8)) + CAST({_n('close')} AS DECIMAL(28,8)))
                  * 0.25, 2) AS DOUBLE) AS average_price
FROM bars
"""

TRADED_VALUE_SQL = f"""
SELECT date, open, high, low, close, volume, ticker,
       volume * (({_n('open')} + {_n('high')} + {_n('low')} + {_n('close')}) / 4)
         AS average_return
FROM bars
"""

TICKER_DAILY_TRADED_VALUE_SQL = f"""
SELECT date, {TRADED_VALUE_EXPR} AS average_return, ticker
FROM {CLEAN_BARS_SQL} ORDER BY date, ticker
"""

CLOSE_TURNOVER_SQL = f"""
SELECT date, open, high, low, close, volume, ticker AS stock_name,
       volume * {_n('close')} AS average_trade
FROM bars
"""

BARS_BY_TURNOVER_SQL = f"""
SELECT ticker AS stock_name, {CLOSE_TURNOVER_EXPR} AS average_trade
FROM {CLEAN_BARS_SQL} ORDER BY average_trade DESC NULLS LAST
"""
