"""Changes of stored bar tables that keep their months apart.

The live feed is merged into a bar table, and landed deliveries into a bar history.
Both tables are `VersionedTable`s by month: a change reads and rewrites only the months
that it touches, and becomes visible as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import BAR_COLUMNS
from candela.operators import feed
from candela.session import materialize
from candela.sources import landed_csv
from candela.sources.versioned import VersionedTable


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.date_format("date", "yyyy-MM"))


def _months(rows: DataFrame) -> list[str]:
    """The months of ``rows``; the calendar bounds the list."""
    return [row["month"] for row in _with_month(rows).select("month").distinct().collect()]


def write_bars_table(bars: DataFrame, table_path: str) -> None:
    """Write bars to a table by month, replacing the months that ``bars`` has."""
    VersionedTable(bars.sparkSession, table_path, "month").replace_parts(
        _with_month(bars.select(*BAR_COLUMNS)))


def read_bars_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The bars of a table written by ``write_bars_table``."""
    return VersionedTable(spark, table_path, "month").read()


def upsert_bars_table(spark: SparkSession, table_path: str, current: DataFrame) -> None:
    """Replace restated ticker-days and insert new ones.

    ``current`` holds one current bar per normalized ticker and date (see
    ``feed.latest_bars``); it is computed once. A job that dies on the way leaves the
    table as it was. Running the same upsert again leaves its rows unchanged.
    """
    table = VersionedTable(spark, table_path, "month")
    current = materialize(current)
    touched = table.read(_months(current))
    table.replace_parts(_with_month(feed.merge_current_bars(touched, current)))


def load_delivery(spark: SparkSession, table_path: str, bars: DataFrame) -> None:
    """Merge the accepted bars of one delivery of landed files into a history.

    Each ticker-day takes the last of its lines in the delivery as a whole (see
    ``landed_csv.last_lines``), in place of the one that the history has. The first
    delivery makes the table. Loading a delivery again changes nothing.
    """
    table = VersionedTable(spark, table_path, "month")
    latest = materialize(landed_csv.last_lines(bars))
    if table.exists():
        kept = table.read(_months(latest)).join(latest, ["ticker", "date"], "left_anti")
        latest = latest.unionByName(kept)
    table.replace_parts(_with_month(latest))
