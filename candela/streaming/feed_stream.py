"""Structured Streaming over the live bar feed.

The feed is read as a file stream. Each micro-batch is folded into a
current-bars table - one row per normalized ticker and trading day holding
its latest non-placeholder snapshot - and, for the daily report, into a table
of total traded value per day. Both are numbered snapshots (see
``candela.streaming.snapshots``) written from ``foreachBatch``: current bars
per trading day, daily totals whole (one row per day):

* "latest wins" is a max over (received_at, update_id), so folding a batch
  into the previous snapshot is order-free and idempotent: redeliveries,
  late corrections however late, and replays after a failure all give the
  same table, whatever the batch sizes;
* the stream's checkpoint records which files each batch consumed, so a
  stopped run resumes with the next file, without loss or double counting;
* a batch reads and rewrites only the trading days it touched; daily totals
  are recomputed for those days from their new current bars, so a replaced
  snapshot's old contribution disappears.

No watermark is used: corrections are accepted without a cut-off, and the
state that grows is the current-bars table itself (one row per ticker-day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions import traded_value
from candela.operators.feed import CURRENT_BAR_COLUMNS, FEED_COLUMNS, latest_bars
from candela.session import cached, scratch_path
from candela.sources.tables import BAR_UPDATES, table_path
from candela.streaming import snapshots

CURRENT_SCHEMA = ("ticker string, date date, open double, high double, low double, "
                  "close double, volume bigint, update_id bigint, received_at timestamp")
DAILY_SCHEMA = "date date, days_avg_trade double"


@dataclass
class FeedTables:
    """Where a feed stream keeps its outputs and progress."""

    root: str

    @property
    def current(self) -> str:
        return f"{self.root}/current_bars"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_value"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def read_feed_stream(spark: SparkSession, source_folder: str,
                     file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files in ``source_folder`` matching ``file_glob``, as a stream.

    The schema is taken from the files' footers once, up front, as file
    streams require.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_folder).schema
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_folder).select(*FEED_COLUMNS)


def _daily_totals(current: DataFrame) -> DataFrame:
    return (current.select("date", traded_value(current).alias("v"))
            .groupBy("date").agg(F.sum("v").cast("double").alias("days_avg_trade")))


def fold_batch(spark: SparkSession, tables: FeedTables, batch: DataFrame,
               batch_id: int, daily: bool = True) -> None:
    """Fold one micro-batch of snapshots into the current-bars snapshots.

    Only the trading days present in the batch are read and rewritten; their
    list is collected to the driver, which is bounded by the calendar. The
    batch's latest bars and the merged days are cached while they are read
    more than once; a lost cache block is recomputed from the same batch.
    """
    with cached(latest_bars(batch)) as touched:
        days = [row["date"] for row in touched.select("date").distinct().collect()]
        if not days:
            return
        index = snapshots.date_index(spark, tables.current, batch_id)
        base = snapshots.read_dates(spark, tables.current, index, CURRENT_SCHEMA, days)
        merged = latest_bars(base.select(*FEED_COLUMNS).unionByName(
            touched.select(*FEED_COLUMNS))).select(*CURRENT_BAR_COLUMNS)
        with cached(merged) as merged:
            snapshots.write_version(merged, tables.current, batch_id, index, days)
            if daily:
                # One row per trading day: the whole table is rewritten, with
                # the touched days recomputed from their merged bars.
                old = snapshots.read_whole(spark, tables.daily, DAILY_SCHEMA, batch_id)
                touched_days = merged.select("date").distinct()
                kept = old.join(touched_days, "date", "left_anti")
                snapshots.write_whole_version(kept.unionByName(_daily_totals(merged)),
                                              tables.daily, batch_id)


def start_feed_upsert(spark: SparkSession, stream: DataFrame, tables: FeedTables,
                      available_now: bool = True, daily: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the upsert stream; returns the running query.

    ``available_now`` consumes what has landed and stops; otherwise the query
    runs on ``processing_time`` triggers until stopped.
    """
    writer = (stream.writeStream
              .option("checkpointLocation", tables.checkpoint)
              .foreachBatch(lambda df, batch_id: fold_batch(spark, tables, df, batch_id,
                                                            daily)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current_bars(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return snapshots.read_latest(spark, tables.current, CURRENT_SCHEMA)


def read_daily_value(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return snapshots.read_whole(spark, tables.daily, DAILY_SCHEMA).orderBy("date")


def ticker_daily_value(current: DataFrame) -> DataFrame:
    """(date, ticker, average_return, update_id) of each current bar."""
    return current.select("date", "ticker", traded_value(current).alias("average_return"),
                          "update_id")


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_landed_feed(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """``bar_updates`` in ``folder`` as a stream: a single file or a folder of part files."""
    source = table_path(folder, BAR_UPDATES)
    where = (source, "*.parquet") if _is_folder(spark, source) else (
        folder, source.rsplit("/", 1)[1])
    return read_feed_stream(spark, *where, max_files_per_trigger=max_files_per_trigger)


def _run_over_table(spark: SparkSession, folder: str, daily: bool, state: str | None,
                    max_files_per_trigger: int | None) -> FeedTables:
    """Stream what has landed in ``bar_updates``.

    ``state`` keeps the outputs and the progress. A run with the state of an
    earlier one goes on after the files that it has read.
    """
    tables = FeedTables(state or scratch_path(spark, "feed-stream"))
    stream = read_landed_feed(spark, folder, max_files_per_trigger)
    start_feed_upsert(spark, stream, tables, daily=daily).awaitTermination()
    return tables


def feed_to_bars_stream(spark: SparkSession, folder: str, state: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``bar_updates`` into a current-bars table; return the table."""
    tables = _run_over_table(spark, folder, False, state, max_files_per_trigger)
    return read_current_bars(spark, tables)


def feed_daily_value_stream(spark: SparkSession, folder: str, state: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``bar_updates`` into per-day totals over current bars."""
    tables = _run_over_table(spark, folder, True, state, max_files_per_trigger)
    return read_daily_value(spark, tables)


def feed_ticker_daily_value_stream(spark: SparkSession, folder: str, state: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``bar_updates``; per-stock daily traded value of current bars."""
    tables = _run_over_table(spark, folder, False, state, max_files_per_trigger)
    return ticker_daily_value(read_current_bars(spark, tables))


def feed_current_bars_compaction(spark: SparkSession, folder: str,
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """Stream ``bar_updates`` in batches, fold the versions into one, return the table.

    The table lies in a fresh folder, so the versions that compaction makes
    needless are this run's own and are removed. For a table kept between runs,
    call ``snapshots.compact`` and remove the folders that it names.
    """
    tables = _run_over_table(spark, folder, False, None, max_files_per_trigger)
    for needless in snapshots.compact(spark, tables.current, CURRENT_SCHEMA):
        place = spark._jvm.org.apache.hadoop.fs.Path(needless)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    return read_current_bars(spark, tables)
