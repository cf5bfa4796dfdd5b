"""Readers for the Parquet tables a job receives.

A *table folder* holds one ``<name>.parquet`` per table. Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the Parquet scan,
so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BARS = "bars"
BAR_UPDATES = "bar_updates"
BAR_LINES = "bar_lines"
BAR_RESENDS = "bar_resends"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars: date, open, high, low, close, volume, ticker.

    ``volume`` is widened to bigint so that products and sums do not overflow
    when a source stores it as int.
    """
    df = read_table(spark, folder, BARS)
    if dict(df.dtypes).get("volume") != "bigint":
        df = df.withColumn("volume", F.col("volume").cast("bigint"))
    return df


def read_bar_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed snapshots: update_id, received_at, ticker, date, prices, volume."""
    return read_table(spark, folder, BAR_UPDATES)


def read_bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files, one row per text line: path, line_no, text."""
    return read_table(spark, folder, BAR_LINES)


def read_bar_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files that arrived again later: path, line_no, text."""
    return read_table(spark, folder, BAR_RESENDS)
