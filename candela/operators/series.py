"""Time-series operators: the previous close of each bar, and complete rows.

``previous_close`` is a lag of ``close`` within each ticker ordered by date
(rows sharing a date ordered by close, open, high, low, volume, nulls first,
NaN last). A plain ``lag().over(Window.partitionBy("ticker"))`` sends every
row of a ticker to one task, so one heavy ticker - or one bar delivered a
million times - becomes one straggler. This implementation keeps every keyed
step bounded:

1. Exact copies are collapsed with a ``groupBy`` over all seven columns
   (map-side combined), giving one row per distinct *version* and its copy
   count.
2. The lag runs over versions partitioned by (ticker, calendar year): a group
   holds at most one year of one ticker's days, bounded by the calendar.
3. The first row of each ticker-year takes the last close of the ticker's
   previous year from a year table (one row per ticker and year) lagged per
   ticker - a few dozen rows per ticker.
4. Each extra copy of a version follows an identical row, so its previous
   close is its own close. Copies are re-created where the version lies, and
   beyond ``COPY_CHUNK_ROWS`` in chunks spread over tasks, so a hot group of
   copies is split across the cluster.

The full data is shuffled twice (copy collapse, then ticker-year); the year
table and its join are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import BAR_COLUMNS, without_nan

# Order of rows that share a ticker and date.
SAME_DAY_ORDER = ("close", "open", "high", "low", "volume")

# Copies of one row are re-created in chunks of at most this many rows.
COPY_CHUNK_ROWS = 100_000


def expand_copies(df: DataFrame, count_col: str, chunk_rows: int = COPY_CHUNK_ROWS,
                  num_partitions: int | None = None,
                  number_col: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading big counts over tasks.

    A row is first split into chunks of at most ``chunk_rows`` copies; the
    chunk rows are redistributed round-robin and only then exploded, so no
    task generates more than ``chunk_rows`` copies of any one row. The count
    column is dropped. ``number_col`` names a column for the copies' numbers from 1.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("bigint"),
                  F.floor((n - 1) / F.lit(chunk_rows)).cast("bigint"))))
              .withColumn("_len", F.least(
                  F.lit(chunk_rows).cast("bigint"),
                  n - F.col("_chunk") * F.lit(chunk_rows))))
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(num_partitions)
    copies = spread.withColumn("_i", F.explode(F.sequence(
        F.lit(1).cast("bigint"), F.col("_len"))))
    if number_col:
        copies = copies.withColumn(number_col, F.col("_chunk") * F.lit(chunk_rows) + F.col("_i"))
    return copies.drop("_chunk", "_len", "_i", count_col)


def number_copies(df: DataFrame, number_col: str) -> DataFrame:
    """``df`` with a column that numbers equal rows from 1."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return expand_copies(counted, "_copies", number_col=number_col)


def with_previous_close(bars: DataFrame, number_col: str | None = None) -> DataFrame:
    """Add ``previous_close``: the close of the same ticker's preceding row.

    Gaps of days or years do not matter and the lag never crosses tickers
    (compared exactly as stored). The first row of a ticker gets null.
    Repeated rows stay repeated; ``number_col`` names a column that numbers them from 1.
    """
    cols = list(BAR_COLUMNS)
    # Group keys as non-null columns (value plus an is-null flag): the window
    # and the year join then share one hash partitioning, and null tickers or
    # dates still form their own groups.
    versions = (bars.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumns({"_tk": F.coalesce(F.col("ticker"), F.lit("")),
                              "_tn": F.col("ticker").isNull(),
                              "_yk": F.coalesce(F.year("date"), F.lit(0)),
                              "_yn": F.col("date").isNull()}))
    year_key = ["_tk", "_tn", "_yk", "_yn"]

    # The ticker is constant inside a window partition, so ordering by it
    # changes nothing; it keeps the column in use on every branch, so all
    # branches read the same shuffle of the versions.
    in_year = Window.partitionBy(*year_key).orderBy("date", "ticker", *SAME_DAY_ORDER)
    # One select, so the three window functions share one window operator.
    ordered = versions.select(
        "*",
        F.lag("close").over(in_year).alias("_lag"),
        (F.row_number().over(in_year) == 1).alias("_first"),
        F.lead(F.lit(1)).over(in_year).isNull().alias("_last"))

    # Last close of each ticker-year, lagged per ticker. The year table also
    # reads the copy count, so it uses the same collapsed versions as the main
    # branch and Spark reuses their shuffles instead of redoing them.
    # Rows without a date sort first, as they do inside the windows.
    by_ticker = Window.partitionBy("_tk", "_tn").orderBy(F.desc("_yn"), "_yk")
    prev_year = (ordered.where(F.col("_last"))
                 .select(*year_key,
                         F.lag("close").over(by_ticker).alias("_prev_close"),
                         F.lag("_copies").over(by_ticker).alias("_prev_copies")))

    first = F.col("_first") & (F.col("_prev_copies") >= 1)
    light = F.least(F.col("_copies"), F.lit(COPY_CHUNK_ROWS))
    in_place = (ordered.join(prev_year, year_key, "left")
                .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), light)))
                .select(*cols, F.when(F.col("_i") > 1, F.col("close"))
                        .when(first, F.col("_prev_close"))
                        .otherwise(F.col("_lag")).alias("previous_close"),
                        *([F.col("_i").alias(number_col)] if number_col else [])))

    heavy = (versions.where(F.col("_copies") > COPY_CHUNK_ROWS)
             .withColumn("_copies", F.col("_copies") - COPY_CHUNK_ROWS))
    spread = (expand_copies(heavy, "_copies", number_col="_n")
              .select(*cols, F.col("close").alias("previous_close"),
                      *([(F.col("_n") + COPY_CHUNK_ROWS).alias(number_col)]
                        if number_col else [])))
    return in_place.unionByName(spread)


def complete_rows(bars: DataFrame, number_col: str | None = None) -> DataFrame:
    """Model input: bars with a previous close and no null or NaN value.

    The lag comes first, so each ticker loses its first row, a null close
    removes its own row and the next, and a row dropped for a null open still
    passes its close on. ``number_col`` names a column that numbers equal bars.
    """
    lagged = with_previous_close(bars, number_col)
    keep = F.lit(True)
    for name in list(BAR_COLUMNS) + ["previous_close"]:
        keep = keep & without_nan(lagged, name).isNotNull()
    return lagged.where(keep)


# Reference SQL (DuckDB, over a ``bars`` view). DuckDB sorts NaN after all
# numbers, as Spark does.
PREVIOUS_CLOSE_SQL = """
SELECT date, open, high, low, close, volume, ticker,
       lag(close) OVER (PARTITION BY ticker
                        ORDER BY date, close NULLS FIRST, open NULLS FIRST,
                                 high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST)
         AS previous_close
FROM bars
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM ({PREVIOUS_CLOSE_SQL})
WHERE date IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND previous_close IS NOT NULL AND NOT isnan(previous_close)
"""
