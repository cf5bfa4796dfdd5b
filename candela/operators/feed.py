"""Live bar feed: redelivery removal, current bars, late corrections, merge.

The feed sends snapshots of each ticker's bar for the day, at least once.
"Latest snapshot wins" is a ``max`` over (received_at, update_id), which is
commutative, associative and idempotent: repeated deliveries cannot change it,
arrival order does not matter, and Spark combines it map-side, so the hot
ticker that carries a large share of the feed never lands on one reducer.
The same property makes streaming upserts safe to replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import (
    BAR_COLUMNS,
    PRICE_COLUMNS,
    is_placeholder,
    normalized_ticker,
    utc_day,
    without_nan,
)

FEED_COLUMNS = ("update_id", "received_at", "ticker", "date",
                "open", "high", "low", "close", "volume")
CURRENT_BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume",
                       "update_id", "received_at")


def feed_redelivery_dedup(updates: DataFrame) -> DataFrame:
    """One row per update_id, all columns as sent.

    Copies of an update_id are identical, so keeping any one is exact. Few rows
    are copies, so they are dealt out first: combining them before the shuffle
    would sort the whole feed a second time for little.
    """
    return (updates.select(*FEED_COLUMNS).repartition("update_id")
            .dropDuplicates(["update_id"]))


def latest_bars(updates: DataFrame) -> DataFrame:
    """Current bar per normalized ticker and date: the latest snapshot.

    Placeholders (all four prices null) are ignored; the snapshot with the
    greatest received_at wins, ties by the greater update_id. Works on the raw
    feed (repeats included) and on any union of earlier results with new
    snapshots, which is what streaming upserts rely on.
    """
    snap = F.struct("received_at", "update_id", "open", "high", "low", "close", "volume")
    latest = (updates.where(~is_placeholder())
              .select(normalized_ticker("ticker").alias("ticker"), "date",
                      snap.alias("s"))
              .groupBy("ticker", "date")
              .agg(F.max("s").alias("s")))
    return latest.select("ticker", "date", "s.open", "s.high", "s.low", "s.close",
                         "s.volume", "s.update_id", "s.received_at")


def feed_late_corrections(updates: DataFrame) -> DataFrame:
    """Snapshots received after their trading day (UTC), with days late.

    One row per update_id; placeholders are included.
    """
    day = utc_day("received_at")
    late = (updates.where(day > F.col("date"))
            .select("update_id", normalized_ticker("ticker").alias("ticker"), "date",
                    "received_at",
                    F.datediff(day, F.col("date")).cast("int").alias("days_late")))
    return late.dropDuplicates(["update_id"])


def merge_current_bars(bars: DataFrame, current: DataFrame) -> DataFrame:
    """Replace or insert the feed's current bars into a bar table.

    Keys compare on ticker trimmed and upper-cased, and date. Every bar whose
    key has a current bar is replaced by that one row (as a bar, ticker
    normalized); other bars stay as they are, repeated rows included. Merging
    the same current bars again gives the same table.

    The anti-join is keyed by (ticker, date); adaptive execution broadcasts
    the current-bar side when it is measured small and splits skewed
    partitions otherwise.
    """
    keys = current.select(F.col("ticker").alias("_t"), F.col("date").alias("_d"))
    kept = (bars.withColumn("_bt", normalized_ticker("ticker"))
            .join(keys, (F.col("_bt") == F.col("_t")) & (F.col("date") == F.col("_d")),
                  "left_anti")
            .select(*BAR_COLUMNS))
    return kept.unionByName(current.select(*BAR_COLUMNS))


def reconcile_with_bars(updates: DataFrame, bars: DataFrame) -> DataFrame:
    """What merging the feed's current bars would change in the bar table.

    One row per normalized ticker and date that the feed or the table has, from the
    feed's first to its last date: bar_rows, the table's rows; status (only_feed,
    only_bars, equal or different); and differing, the names of the fields in which
    any of these rows differs from the feed's bar, null where one side is missing.
    NaN counts as null, and null equals null.

    All rows of a field equal the feed's value if the least and the greatest do, so
    the table is summed up by key before it meets the feed, and repeated rows cost
    nothing. The dates of the feed are found first and limit what is read of the table.
    """
    first, last = updates.where(~is_placeholder()).agg(F.min("date"), F.max("date")).first()
    fields = (*PRICE_COLUMNS, "volume")
    held = (bars.where(F.col("date").between(F.lit(first), F.lit(last)))
            .groupBy(normalized_ticker("ticker").alias("ticker"), "date")
            .agg(F.count(F.lit(1)).alias("bar_rows"), *[
                F.struct(F.min(value).alias("least"), F.max(value).alias("greatest"),
                         F.count(value).alias("n")).alias(f"{name}_held")
                for name in fields for value in [without_nan(bars, name)]]))
    current = latest_bars(updates)
    current = current.select("ticker", "date", F.lit(True).alias("in_feed"),
                             *[without_nan(current, name).alias(name) for name in fields])

    def differs(name):
        held, sent = F.col(f"{name}_held"), F.col(name)
        return F.when(sent.isNull(), held["n"] > 0).otherwise(
            (held["n"] < F.col("bar_rows")) | (held["least"] != sent) | (held["greatest"] != sent))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in fields]))
    both = F.col("in_feed") & F.col("bar_rows").isNotNull()
    return (current.join(held, ["ticker", "date"], "full_outer")
            .withColumn("differing", F.when(both, differing))
            .select("ticker", "date", F.coalesce("bar_rows", F.lit(0)).alias("bar_rows"),
                    F.when(F.col("bar_rows").isNull(), "only_feed")
                    .when(F.col("in_feed").isNull(), "only_bars")
                    .when(F.size("differing") == 0, "equal").otherwise("different").alias("status"),
                    "differing"))


# Reference SQL (DuckDB, over ``bars`` and ``bar_updates`` views).
FEED_REDELIVERY_DEDUP_SQL = """
SELECT update_id, received_at, ticker, date, open, high, low, close, volume
FROM bar_updates
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
"""

FEED_LATEST_BARS_SQL = """
SELECT upper(trim(ticker)) AS ticker, date, open, high, low, close, volume,
       update_id, received_at
FROM bar_updates
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL)
QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), date
                           ORDER BY received_at DESC, update_id DESC) = 1
"""

FEED_LATE_CORRECTIONS_SQL = """
SELECT update_id, upper(trim(ticker)) AS ticker, date, received_at,
       CAST(date_diff('day', date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER)
         AS days_late
FROM bar_updates
WHERE CAST(timezone('UTC', received_at) AS DATE) > date
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
"""

BARS_UPSERT_FROM_FEED_SQL = f"""
WITH cur AS ({FEED_LATEST_BARS_SQL})
SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.ticker
FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.ticker = upper(trim(b.ticker))
                  AND cur.date = b.date)
UNION ALL
SELECT date, open, high, low, close, volume, ticker FROM cur
"""

MERGED_DAILY_TOTAL_TRADED_VALUE_SQL = f"""
SELECT date, CAST(sum(volume * ((o + h + l + c) / 4)) AS DOUBLE) AS days_avg_trade
FROM (SELECT date, volume,
             CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
             CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
             CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
             CASE WHEN isnan(close) THEN NULL ELSE close END AS c
      FROM ({BARS_UPSERT_FROM_FEED_SQL}))
GROUP BY date ORDER BY date
"""

FEED_TICKER_DAILY_VALUE_SQL = f"""
SELECT date, ticker, volume * ((open + high + low + close) / 4) AS average_return, update_id
FROM ({FEED_LATEST_BARS_SQL})
"""

FEED_DAILY_VALUE_SQL = f"""
SELECT date, CAST(sum(volume * ((open + high + low + close) / 4)) AS DOUBLE) AS days_avg_trade
FROM ({FEED_LATEST_BARS_SQL}) GROUP BY date ORDER BY date
"""

FEED_BARS_RECONCILIATION_SQL = f"""
WITH cur AS ({FEED_LATEST_BARS_SQL}),
b AS (SELECT upper(trim(ticker)) AS ticker, date, open, high, low, close, volume FROM bars
      WHERE date BETWEEN (SELECT min(date) FROM cur) AND (SELECT max(date) FROM cur)),
pairs AS (
  SELECT coalesce(cur.ticker, b.ticker) AS ticker, coalesce(cur.date, b.date) AS date,
         cur.ticker IS NOT NULL AS in_feed, b.ticker IS NOT NULL AS in_bars,
         {", ".join(f"nullif(cur.{c}, 'nan') IS DISTINCT FROM nullif(b.{c}, 'nan') AS {c}"
                    for c in PRICE_COLUMNS)},
         cur.volume IS DISTINCT FROM b.volume AS volume
  FROM cur FULL JOIN b ON cur.ticker = b.ticker AND cur.date = b.date),
k AS (SELECT ticker, date, bool_or(in_feed) AS in_feed, count(*) FILTER (in_bars) AS bar_rows,
             list_filter([{", ".join(f"CASE WHEN bool_or({c}) THEN '{c}' END"
                                     for c in (*PRICE_COLUMNS, "volume"))}],
                         lambda x: x IS NOT NULL) AS fields
      FROM pairs GROUP BY ticker, date)
SELECT ticker, date, bar_rows,
       CASE WHEN bar_rows = 0 THEN 'only_feed' WHEN NOT in_feed THEN 'only_bars'
            WHEN len(fields) = 0 THEN 'equal' ELSE 'different' END AS status,
       CASE WHEN in_feed AND bar_rows > 0 THEN fields END AS differing
FROM k
"""
