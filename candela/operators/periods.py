"""Reports over the calendar: monthly bars, and weekdays that a history misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import PRICE_COLUMNS, without_nan
from candela.functions.columns import CLEAN_BARS_SQL


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One price bar per ticker and month: first open, extremes, last close, volume.

    Where a ticker-day has several rows, the last one by close, open, high, low
    and volume counts (nulls first). NaN counts as null, and a value is null
    only when the month has none. Both steps combine map-side.
    """
    clean = bars.select("ticker", "date", "volume",
                        *[without_nan(bars, c).alias(c) for c in PRICE_COLUMNS])
    daily = (clean.groupBy("ticker", "date")
             .agg(F.max(F.struct("close", "open", "high", "low", "volume")).alias("bar"))
             .select("ticker", "date", "bar.*"))
    when_known = lambda column: F.when(F.col(column).isNotNull(), F.col("date"))
    return (daily.groupBy("ticker", F.trunc("date", "month").alias("month"))
            .agg(F.min_by("open", when_known("open")).alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", when_known("close")).alias("close"),
                 F.sum("volume").alias("volume"), F.count("date").alias("days")))


def _weekdays_until(date: Column) -> Column:
    """Weekdays from a fixed Monday up to ``date``, counted without a calendar table."""
    days = F.datediff(date, F.lit("1970-01-05").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Successive bar dates of a ticker with weekdays between them.

    Holidays count as missing. The window holds one row per ticker and day,
    which the calendar bounds, however often a bar is repeated.
    """
    in_order = Window.partitionBy("ticker").orderBy("date")
    pairs = (bars.select("ticker", "date").distinct()
             .withColumn("previous_date", F.lag("date").over(in_order)))
    missing = _weekdays_until(F.date_sub("date", 1)) - _weekdays_until(F.col("previous_date"))
    return (pairs.select("ticker", "previous_date", "date",
                         missing.cast("bigint").alias("missing_weekdays"))
            .where("missing_weekdays > 0"))


# Reference SQL (DuckDB, over a ``bars`` view).
MONTHLY_BARS_SQL = f"""
WITH daily AS (
  SELECT * FROM {CLEAN_BARS_SQL}
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY
    close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, volume DESC NULLS LAST) = 1)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM daily GROUP BY ALL
"""

BAR_GAPS_SQL = """
SELECT ticker, previous_date, date, missing_weekdays FROM (
  SELECT *, CAST(len(list_filter(generate_series(
      CAST(previous_date AS TIMESTAMP) + INTERVAL 1 DAY,
      CAST(date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY),
      lambda x: isodow(x) < 6)) AS BIGINT) AS missing_weekdays
  FROM (SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date
        FROM (SELECT DISTINCT ticker, date FROM bars)))
WHERE missing_weekdays > 0
"""
