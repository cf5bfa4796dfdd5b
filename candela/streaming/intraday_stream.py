"""Quarter-hour price bars of the trading day, kept current as the live feed arrives.

Each micro-batch adds its snapshots to a table of distinct snapshots and works out the
bars of the trading days that it touched again. A late snapshot thus corrects a bar that
was already given out. Both tables are numbered versions (see ``streaming.snapshots``):
a batch that runs again after a failure replaces its own version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators.feed_history import (
    INTRADAY_COLUMNS,
    intraday_snapshots,
    quarter_hour_bars,
)
from candela.session import cached, scratch_path
from candela.streaming import snapshots
from candela.streaming.feed_stream import read_landed_feed

SEEN_SCHEMA = ("update_id bigint, received_at timestamp, ticker string, date date, "
               "close double, volume bigint")
BARS_SCHEMA = ("ticker string, date date, start timestamp, open double, high double, "
               "low double, close double, volume bigint, snapshots bigint")


def fold_intraday_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the tables below ``root``.

    Only the trading days in the batch are read and written again; their list on the
    driver is bounded by the calendar.
    """
    seen, bars = f"{root}/snapshots", f"{root}/bars"
    with cached(intraday_snapshots(batch)) as new:
        days = [row["date"] for row in new.select("date").distinct().collect()]
        if not days:
            return
        index = snapshots.date_index(spark, seen, batch_id)
        known = snapshots.read_dates(spark, seen, index, SEEN_SCHEMA, days)
        merged = (known.select(*INTRADAY_COLUMNS).unionByName(new.select(*INTRADAY_COLUMNS))
                  .dropDuplicates(["update_id"]))
        snapshots.write_version(merged, seen, batch_id, index, days, spread_by=("ticker",))
    index = snapshots.date_index(spark, seen, batch_id + 1)
    snapshots.write_version(
        quarter_hour_bars(snapshots.read_dates(spark, seen, index, SEEN_SCHEMA, days)),
        bars, batch_id, snapshots.date_index(spark, bars, batch_id), days, spread_by=("ticker",))


def feed_intraday_bars_stream(spark: SparkSession, folder: str, state: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``bar_updates`` into quarter-hour bars; return them.

    ``state`` keeps the tables and the progress. A run with the state of an earlier one
    goes on after the files that it has read.
    """
    root = state or scratch_path(spark, "intraday-bars")
    (read_landed_feed(spark, folder, max_files_per_trigger).writeStream
     .option("checkpointLocation", f"{root}/_checkpoint")
     .foreachBatch(lambda batch, number: fold_intraday_batch(spark, root, batch, number))
     .trigger(availableNow=True).start().awaitTermination())
    return snapshots.read_latest(spark, f"{root}/bars", BARS_SCHEMA).drop("date")
