"""Column expressions for daily price bars.

A bar is one row of ``date, open, high, low, close, volume, ticker``. Prices
may be double or decimal; expressions keep the type they are given, so decimal
input is summed exactly and double input behaves like plain floating point.
NaN prices count as missing wherever a value is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("date", "open", "high", "low", "close", "volume", "ticker")

# Repeatable train/test split: a row trains when the first four hex digits of
# md5("<ticker>|<yyyy-MM-dd>|1989") sort before "b333" (about 70% of rows).
HASH_SPLIT_SEED = "1989"
HASH_SPLIT_CUTOFF = "b333"


def without_nan(df: DataFrame, name: str) -> Column:
    """``name`` with NaN turned into null; other types pass through."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(F.col(name)), F.col(name))
    return F.col(name)


def clean_prices(df: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """Replace NaN by null in the floating-point ``columns`` of ``df``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: without_nan(df, c) for c in present})


def mean_price(df: DataFrame) -> Column:
    """(open + high + low + close) / 4, null if any price is null or NaN."""
    o, h, lo, c = (without_nan(df, name) for name in PRICE_COLUMNS)
    return (o + h + lo + c) / F.lit(4)


def traded_value(df: DataFrame) -> Column:
    """volume x unrounded mean price; null if any of the five is missing."""
    return F.col("volume") * mean_price(df)


def close_turnover(df: DataFrame) -> Column:
    """volume x close; null if either is null or close is NaN."""
    return F.col("volume") * without_nan(df, "close")


def year_text(date_col: str = "date") -> Column:
    """The first run of four digits of the date, as text (the calendar year)."""
    return F.regexp_extract(F.col(date_col).cast("string"), r"\d{4}", 0)


def normalized_ticker(col: str = "ticker") -> Column:
    """Ticker with surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def utc_day(ts_col: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(micros_per_day)).cast("int"))


def is_placeholder() -> Column:
    """A feed snapshot sent before the open: all four prices null."""
    return (F.col("open").isNull() & F.col("high").isNull()
            & F.col("low").isNull() & F.col("close").isNull())


def hash_split_is_train(ticker_col: str = "ticker", date_col: str = "date") -> Column:
    """True for training rows of the repeatable hash split.

    Depends only on ticker and date, so it is the same on every run and under
    any partitioning, and rows with equal ticker and date fall on one side.
    """
    key = F.concat_ws("|", F.col(ticker_col),
                      F.date_format(F.col(date_col), "yyyy-MM-dd"),
                      F.lit(HASH_SPLIT_SEED))
    return F.substring(F.md5(key), 1, 4) < F.lit(HASH_SPLIT_CUTOFF)


def sql_without_nan(name: str) -> str:
    """DuckDB expression: ``name`` with NaN read as NULL."""
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"


# DuckDB relation over the ``bars`` view with NaN prices read as NULL; the
# reference SQL of the bar reports selects from it.
CLEAN_BARS_SQL = f"""(SELECT date, {sql_without_nan('open')} AS open, {sql_without_nan('high')} AS high,
       {sql_without_nan('low')} AS low, {sql_without_nan('close')} AS close, volume, ticker
FROM bars)"""

# Traded value and close turnover as DuckDB expressions over CLEAN_BARS_SQL.
TRADED_VALUE_EXPR = "volume * ((open + high + low + close) / 4)"
CLOSE_TURNOVER_EXPR = "volume * close"
