"""What the live feed said and when: versions of each bar, and bars within the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import is_placeholder, normalized_ticker, utc_day, without_nan

QUARTER_MICROS = 15 * 60 * 1_000_000
INTRADAY_COLUMNS = ("update_id", "received_at", "ticker", "date", "close", "volume")


def feed_bar_history(updates: DataFrame) -> DataFrame:
    """Every version of each ticker-day's bar, with the time from and until it was valid.

    A snapshot opens a new version if a price or the volume differs from the snapshot
    before it (null equals null, NaN equals NaN). Copies of an update_id count once and
    placeholders do not count. ``valid_to`` is null for the current version. A window
    holds the distinct snapshots of one ticker on one day.
    """
    values = ("open", "high", "low", "close", "volume")
    snapshots = (updates.where(~is_placeholder())
                 .select("update_id", "received_at", normalized_ticker().alias("ticker"),
                         "date", *values).dropDuplicates(["update_id"]))
    in_order = Window.partitionBy("ticker", "date").orderBy("received_at", "update_id")
    values_now = F.struct(*values)
    return (snapshots.withColumn("changed", ~values_now.eqNullSafe(F.lag(values_now).over(in_order)))
            .where("changed")
            .select("ticker", "date",
                    F.row_number().over(in_order).cast("bigint").alias("version"),
                    *values, "update_id", F.col("received_at").alias("valid_from"),
                    F.lead("received_at").over(in_order).alias("valid_to")))


def intraday_snapshots(updates: DataFrame) -> DataFrame:
    """The snapshots that count within their own trading day (UTC), each once."""
    return (updates.where(~is_placeholder() & (utc_day("received_at") == F.col("date")))
            .select("update_id", "received_at", normalized_ticker().alias("ticker"), "date",
                    "close", "volume").dropDuplicates(["update_id"]))


def _quarter_start() -> Column:
    micros = F.unix_micros("received_at")
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(QUARTER_MICROS)))


def quarter_hour_bars(snapshots: DataFrame) -> DataFrame:
    """One price bar per ticker and quarter hour, from ``intraday_snapshots``.

    Prices are the first, greatest, smallest and last close seen in the quarter hour,
    null if none was. ``volume`` is what was traded since the ticker's last snapshot
    before it on the same day. Columns also include ``date``.
    """
    close = without_nan(snapshots, "close")
    when = F.struct("received_at", "update_id")
    priced = F.when(close.isNotNull(), when)
    quarters = snapshots.groupBy("ticker", "date", _quarter_start().alias("start")).agg(
        F.min_by(close, priced).alias("open"), F.max(close).alias("high"),
        F.min(close).alias("low"), F.max_by(close, priced).alias("close"),
        F.max_by("volume", when).alias("total"), F.count(F.lit(1)).alias("snapshots"))
    before = F.lag("total", 1, 0).over(Window.partitionBy("ticker", "date").orderBy("start"))
    return quarters.select("ticker", "date", "start", "open", "high", "low", "close",
                           (F.col("total") - before).alias("volume"), "snapshots")


# Reference SQL (DuckDB, over a ``bar_updates`` view).
_SNAPSHOTS_SQL = """
SELECT DISTINCT ON (update_id) * REPLACE (upper(trim(ticker)) AS ticker) FROM bar_updates
WHERE coalesce(open, high, low, close) IS NOT NULL
"""

FEED_BAR_HISTORY_SQL = f"""
WITH s AS (
  SELECT *, row(open, high, low, close, volume) AS bar, lag(row(open, high, low, close, volume))
    OVER (PARTITION BY ticker, date ORDER BY received_at, update_id) AS earlier
  FROM ({_SNAPSHOTS_SQL}))
SELECT ticker, date, row_number() OVER w AS version, open, high, low, close, volume, update_id,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM s WHERE bar IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at, update_id)
"""

FEED_INTRADAY_BARS_SQL = f"""
WITH s AS (
  SELECT *, nullif(close, 'nan') AS price, time_bucket(INTERVAL 15 MINUTE, received_at) AS start
  FROM ({_SNAPSHOTS_SQL}) WHERE CAST(timezone('UTC', received_at) AS DATE) = date),
q AS (
  SELECT ticker, date, start,
         first(price ORDER BY received_at, update_id) FILTER (price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY received_at, update_id) FILTER (price IS NOT NULL) AS close,
         last(volume ORDER BY received_at, update_id) AS total, count(*) AS snapshots
  FROM s GROUP BY ALL)
SELECT ticker, start, open, high, low, close,
       total - lag(total, 1, 0) OVER (PARTITION BY ticker, date ORDER BY start) AS volume, snapshots
FROM q
"""
