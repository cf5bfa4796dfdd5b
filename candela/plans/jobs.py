"""Jobs over a folder of tables: one function per report, export or model step.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet`` (``bars``, ``bar_updates``, ``bar_lines``), and returns a
DataFrame. Jobs that also write files put them under a fresh folder inside the
shared checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import (
    backtest,
    direction,
    feed,
    feed_history,
    features,
    momentum,
    peers,
    periods,
    prices,
    quality,
    reports,
    returns,
    series,
)
from candela.operators.regression import CloseRegressionModel, forecast_next_close
from candela.plans.model_run import ModelRun, export_model_dataset, run_close_model
from candela.plans.upsert import (
    load_delivery,
    read_bars_table,
    upsert_bars_table,
    write_bars_table,
)
from candela.session import cached, materialize, scratch_path
from candela.sources import csv_files, landed_csv, sinks, tables

# --------------------------------------------------------------------------
# Per-bar projections


def ohlc_average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with ``average_price``, the four-price mean rounded to cents."""
    return prices.with_average_price(tables.read_bars(spark, folder))


def traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with ``average_return`` = volume x unrounded mean price."""
    return prices.with_traded_value(tables.read_bars(spark, folder))


def ticker_daily_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """date, average_return, ticker for every bar, oldest first."""
    return prices.ticker_daily_traded_value(tables.read_bars(spark, folder))


def close_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with ``average_trade`` = volume x close; ticker as stock_name."""
    return prices.with_close_turnover(tables.read_bars(spark, folder))


def bars_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """All bars as (stock_name, average_trade), largest first."""
    return prices.bars_by_turnover(tables.read_bars(spark, folder))


# --------------------------------------------------------------------------
# Aggregate reports


def daily_total_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Total traded value of all stocks per date, oldest first."""
    return reports.daily_total_traded_value(tables.read_bars(spark, folder))


def ticker_total_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Total close x volume per stock, largest first."""
    return reports.ticker_total_turnover(tables.read_bars(spark, folder))


def ticker_mean_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock, turnover per bar with a volume, in thousands, 2 places."""
    return reports.ticker_mean_turnover(tables.read_bars(spark, folder))


def annual_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and year, stddev of traded value x sqrt(n), largest first."""
    return reports.annual_volatility(tables.read_bars(spark, folder))


def most_traded_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The stock with the largest mean close turnover, by one SQL statement."""
    return reports.most_traded_stock(spark, tables.read_bars(spark, folder))


def most_volatile_stock_year(spark: SparkSession, folder: str) -> DataFrame:
    """The stock-year with the largest scaled stddev of traded value."""
    return reports.most_volatile_stock_year(tables.read_bars(spark, folder))


def stock_answers_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report run's two answers in one row."""
    return reports.stock_answers(tables.read_bars(spark, folder))


def ticker_year_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Bar count and total traded value per stock and calendar year."""
    return reports.ticker_year_traded_value(tables.read_bars(spark, folder))


def ticker_report_card(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per stock."""
    return reports.ticker_report_card(tables.read_bars(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price bars per stock, rolled up from the daily ones."""
    return periods.monthly_bars(tables.read_bars(spark, folder))


# --------------------------------------------------------------------------
# Data quality


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays missing between successive bars of a stock."""
    return periods.bar_gaps(tables.read_bars(spark, folder))


def duplicate_bar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days delivered more than once, with rows and distinct versions."""
    return quality.duplicate_bar_keys(tables.read_bars(spark, folder))


def bar_quality_checks(spark: SparkSession, folder: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Rule counts over the bar table; breaking rows go to a quarantine table.

    The quarantine (bar columns plus ``rule``) is written as Parquet to
    ``quarantine_path`` (default: a fresh folder in the checkpoint folder).
    """
    bars = tables.read_bars(spark, folder)
    target = quarantine_path or scratch_path(spark, "bar-quarantine")
    quality.quarantine_rows(bars).write.mode("errorifexists").parquet(target)
    return quality.rule_counts_from_quarantine(spark.read.parquet(target))


# --------------------------------------------------------------------------
# Exports


def parquet_single_file_write(spark: SparkSession, folder: str,
                              target: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """Daily total traded value written as one Parquet file; read back."""
    report = reports.daily_total_traded_value(tables.read_bars(spark, folder))
    target = target or scratch_path(spark, "daily-value") + ".parquet"
    sinks.write_single_file(report, target, "parquet", sort_by=["date"],
                            overwrite=overwrite)
    return spark.read.parquet(target)


def csv_single_file_write(spark: SparkSession, folder: str,
                          target: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Daily total traded value written as one header-less CSV file; read back."""
    report = reports.daily_total_traded_value(tables.read_bars(spark, folder))
    target = target or scratch_path(spark, "daily-value") + ".csv"
    sinks.write_single_file(report, target, "csv", sort_by=["date"],
                            overwrite=overwrite)
    return spark.read.schema("date date, days_avg_trade double").csv(target)


def csv_folder_write(spark: SparkSession, folder: str,
                     target: str | None = None) -> DataFrame:
    """Per-stock daily report written as a CSV folder with headers; read back."""
    report = prices.daily_value_rows(tables.read_bars(spark, folder))
    target = target or scratch_path(spark, "ticker-daily-value")
    sinks.write_csv_folder(report, target)
    return sinks.read_csv_folder(spark, target,
                                 "date date, average_return double, ticker string")


# --------------------------------------------------------------------------
# Landed CSV files


def landed_csv_ingest(spark: SparkSession, folder: str,
                      target: str | None = None) -> DataFrame:
    """Typed bars parsed from landed CSV lines; rejects go to quarantine.

    Writes ``<target>/bars`` (accepted rows) and ``<target>/rejects`` (path,
    line_no, text, reason) and returns the accepted rows read back. The lines
    are parsed once; both outputs read the cached result.
    """
    target = target or scratch_path(spark, "landed-ingest")
    with cached(landed_csv.parse_landed(tables.read_bar_lines(spark, folder))) as parsed:
        landed_csv.rejected_lines(parsed).write.mode("errorifexists").parquet(
            f"{target}/rejects")
        landed_csv.accepted_bars(parsed).write.mode("errorifexists").parquet(
            f"{target}/bars")
    return spark.read.parquet(f"{target}/bars")


def csv_scan_inferred(spark: SparkSession, folder: str,
                      target: str | None = None) -> DataFrame:
    """Landed CSV files read with their header and inferred column types.

    The lines are written back out as files with one column order (under
    ``target``, default a fresh folder in the checkpoint folder) and read at once.
    """
    target = target or scratch_path(spark, "landed-files")
    return csv_files.read_landed_inferred(spark, tables.read_bar_lines(spark, folder), target)


def landed_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the landed files that cannot become bars, with the reason."""
    return landed_csv.rejected_lines(
        landed_csv.parse_landed(tables.read_bar_lines(spark, folder)))


def csv_daily_value_report(spark: SparkSession, folder: str,
                           target: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """Landed CSV -> daily total traded value -> one Parquet and one CSV file.

    Rejected lines are quarantined as in ``landed_csv_ingest``. Returns the
    report read back from the Parquet file. When one of the outputs exists and
    ``overwrite`` is false, nothing is parsed or written.
    """
    target = target or scratch_path(spark, "csv-report")
    if not overwrite:
        for name in ("rejects", "stocks.parquet", "stocks.csv"):
            if sinks.path_exists(spark, f"{target}/{name}"):
                raise FileExistsError(f"{target}/{name} exists")
    with cached(landed_csv.parse_landed(tables.read_bar_lines(spark, folder))) as parsed:
        landed_csv.rejected_lines(parsed).write.mode("overwrite" if overwrite else "errorifexists").parquet(
            f"{target}/rejects")
        report = reports.daily_total_traded_value(landed_csv.accepted_bars(parsed))
        sinks.write_single_file(report, f"{target}/stocks.parquet", "parquet",
                                sort_by=["date"], overwrite=overwrite)
    # The CSV copy is written from the Parquet file just written, so the
    # report is computed once.
    written = spark.read.parquet(f"{target}/stocks.parquet")
    sinks.write_single_file(written, f"{target}/stocks.csv", "csv",
                            sort_by=["date"], overwrite=overwrite)
    return written


def landed_history_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load two deliveries of landed files into one bar history, one after the other.

    ``target`` (default: a fresh folder in the checkpoint folder) gets the table
    ``history`` and, for each delivery, a table of its rejected lines in ``rejects``.
    Returns the history read back, with the path and line of every bar.
    """
    target = target or scratch_path(spark, "landed-history")
    deliveries = {"lines": tables.read_bar_lines, "resends": tables.read_bar_resends}
    for name, read in deliveries.items():
        with cached(landed_csv.parse_landed(read(spark, folder))) as parsed:
            landed_csv.rejected_lines(parsed).write.mode("overwrite").parquet(
                f"{target}/rejects/{name}")
            load_delivery(spark, f"{target}/history", landed_csv.accepted_bars(parsed))
    return read_bars_table(spark, f"{target}/history")


def landed_csv_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days that arrived in several files with different values."""
    lines = tables.read_bar_lines(spark, folder).unionByName(
        tables.read_bar_resends(spark, folder))
    return landed_csv.conflicting_days(landed_csv.accepted_bars(landed_csv.parse_landed(lines)))


# --------------------------------------------------------------------------
# Live feed (batch)


def feed_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per update_id of the feed, all columns as sent."""
    return feed.feed_redelivery_dedup(tables.read_bar_updates(spark, folder))


def feed_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Current bar per ticker and trading day: the latest snapshot wins."""
    return feed.latest_bars(tables.read_bar_updates(spark, folder))


def feed_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bar in the feed, with the time from and until it was valid."""
    return feed_history.feed_bar_history(tables.read_bar_updates(spark, folder))


def feed_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots that arrived after their trading day, with days late."""
    return feed.feed_late_corrections(tables.read_bar_updates(spark, folder))


def feed_bars_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What a merge of the feed would add to the bars, change or leave alone."""
    return feed.reconcile_with_bars(tables.read_bar_updates(spark, folder),
                                    tables.read_bars(spark, folder))


def merged_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table with the feed's current bars merged in (not written).

    The current bars, far fewer than the feed's snapshots, are checkpointed
    because the merge reads them twice.
    """
    current = materialize(feed.latest_bars(tables.read_bar_updates(spark, folder)))
    return feed.merge_current_bars(tables.read_bars(spark, folder), current)


def merged_daily_total_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total traded value after merging the feed into the bars."""
    return reports.daily_total_traded_value(merged_bars(spark, folder))


def bars_upsert_from_feed(spark: SparkSession, folder: str,
                          table_path: str | None = None) -> DataFrame:
    """Merge the feed's current bars into a stored bar table.

    ``table_path`` is a table written by ``upsert.write_bars_table``; only the
    months that the feed touches are replaced. Without it, a working copy of
    ``bars`` is first written to a fresh folder in the checkpoint folder, so the
    input stays untouched. Returns the merged table read back.
    """
    if table_path is None:
        table_path = scratch_path(spark, "bars-table")
        write_bars_table(tables.read_bars(spark, folder), table_path)
    current = feed.latest_bars(tables.read_bar_updates(spark, folder))
    upsert_bars_table(spark, table_path, current)
    return read_bars_table(spark, table_path)


# --------------------------------------------------------------------------
# Model input and the close model


def previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with the close of the same ticker's preceding bar."""
    return series.with_previous_close(tables.read_bars(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model input rows: bars with a previous close and no missing value."""
    return series.complete_rows(tables.read_bars(spark, folder))


def ticker_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers numbered from 0 by complete-row count."""
    return features.ticker_index(series.complete_rows(tables.read_bars(spark, folder)))


def ticker_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator vector of each model ticker."""
    complete = series.complete_rows(tables.read_bars(spark, folder))
    return features.ticker_one_hot(features.ticker_index(complete))


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with features = [previous_close, ticker indicator].

    The complete rows are read twice (ticker counts, then the rows), so they
    are checkpointed once instead of re-running the lag pipeline.
    """
    complete = materialize(series.complete_rows(tables.read_bars(spark, folder)))
    return features.feature_vector(complete)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Random 70/30 split of model rows, seed 1989."""
    return features.train_test_split(
        series.complete_rows(tables.read_bars(spark, folder), features.COPY))


def model_dataset_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The close model's data set with sparse feature vectors, split at random.

    Writes the tables ``training`` and ``test`` under ``target`` (default: a fresh
    folder in the checkpoint folder) and returns their rows without the vectors.
    """
    return export_model_dataset(tables.read_bars(spark, folder),
                                target or scratch_path(spark, "model-dataset"))


def train_test_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 70/30 split of model rows by ticker and date."""
    return features.train_test_hash_split(
        series.complete_rows(tables.read_bars(spark, folder)))


def close_regression_fit(spark: SparkSession, folder: str,
                         model_path: str | None = None) -> DataFrame:
    """Terms and coefficients of the close model on the hash split.

    The fitted model is kept in ``model_path`` (default: a fresh folder in the
    checkpoint folder); scoring and diagnostics can load it from there.
    """
    model = run_close_model(tables.read_bars(spark, folder), split="hash", keep_rows=False).model
    model.save(model_path or scratch_path(spark, "close-model"))
    return model.coefficients()


def _hash_split_run(spark: SparkSession, folder: str, model_path: str | None) -> ModelRun:
    """The hash split with a model fitted on it, or with the saved one."""
    bars = tables.read_bars(spark, folder)
    if model_path is None:
        return run_close_model(bars, split="hash")
    return ModelRun(model=CloseRegressionModel.load(spark, model_path),
                    split=features.train_test_hash_split(series.complete_rows(bars)))


def close_prediction(spark: SparkSession, folder: str,
                     model_path: str | None = None) -> DataFrame:
    """Scores for the held-out rows of the hash split.

    With ``model_path``, the model saved there is used and nothing is fitted.
    """
    return _hash_split_run(spark, folder, model_path).predictions()


def training_residuals(spark: SparkSession, folder: str,
                       model_path: str | None = None) -> DataFrame:
    """Residual of the close model on each training row of the hash split."""
    return _hash_split_run(spark, folder, model_path).residuals()


def training_metrics(spark: SparkSession, folder: str,
                     model_path: str | None = None) -> DataFrame:
    """RMSE, R2, MAE, explained variance and iterations on the training rows."""
    return _hash_split_run(spark, folder, model_path).metrics()


def close_model_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The model run: random 70/30 split, fit, report, scores of the held-out rows.

    Writes ``model``, ``coefficients`` (with the intercept), ``metrics`` (on the
    training rows) and ``predictions`` under ``target`` (default: a fresh folder
    in the checkpoint folder) and returns the predictions read back.
    """
    target = target or scratch_path(spark, "close-model-run")
    run = run_close_model(tables.read_bars(spark, folder), split="random")
    run.model.save(f"{target}/model")
    run.coefficients().write.parquet(f"{target}/coefficients")
    run.metrics().write.parquet(f"{target}/metrics")
    (run.predictions().select("date", "ticker", "close", "prediction")
     .write.parquet(f"{target}/predictions"))
    return spark.read.parquet(f"{target}/predictions")


def close_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the close model in each year, fitted on all earlier years."""
    return backtest.close_model_backtest(
        materialize(series.complete_rows(tables.read_bars(spark, folder))))


def next_close_forecast(spark: SparkSession, folder: str, target: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """The close expected on every stock's next trading day.

    The model is fitted on the training rows of the hash split and saved under
    ``target`` (default: a fresh folder in the checkpoint folder) with its
    ``coefficients`` and ``metrics``, then loaded again. With ``model_path``, the
    model saved there forecasts and nothing is fitted or written.
    """
    bars = tables.read_bars(spark, folder)
    if model_path is None:
        target = target or scratch_path(spark, "close-forecast")
        model_path = f"{target}/model"
        run = run_close_model(bars, split="hash")
        run.model.save(model_path)
        run.coefficients().write.parquet(f"{target}/coefficients")
        run.metrics().write.parquet(f"{target}/metrics")
    return forecast_next_close(CloseRegressionModel.load(spark, model_path), bars)


# --------------------------------------------------------------------------
# Returns


def stock_return_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Average return and volatility of each stock and year.

    Also writes the average return of all stocks by date, oldest first, as one
    Parquet file ``average_returns.parquet`` under ``target`` (default: a fresh folder
    in the checkpoint folder). Both reports read the same written returns.
    """
    target = target or scratch_path(spark, "stock-returns")
    daily = materialize(returns.daily_returns(tables.read_bars(spark, folder)))
    sinks.write_single_file(returns.average_return_by_date(daily),
                            f"{target}/average_returns.parquet", "parquet", sort_by=["date"])
    return returns.annual_return_volatility(daily)


def stock_peers(spark: SparkSession, folder: str) -> DataFrame:
    """For every stock, the ten whose daily returns move most closely with its own."""
    return peers.stock_peers(materialize(returns.daily_returns(tables.read_bars(spark, folder))))


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Holding the past year's strongest stocks, month by month, beside holding all."""
    return momentum.momentum_backtest(tables.read_bars(spark, folder))


def close_direction_model(spark: SparkSession, folder: str,
                          target: str | None = None) -> DataFrame:
    """Whether each close of the newest year rose, with the probability given by a model.

    The model learns from all earlier years. It is saved with its ``weights`` and
    ``metrics`` under ``target`` (default: a fresh folder in the checkpoint folder).
    """
    target = target or scratch_path(spark, "close-direction")
    bars = tables.read_bars(spark, folder)
    newest = F.year("date") == F.lit(bars.agg(F.max(F.year("date"))).first()[0])
    samples = materialize(direction.direction_samples(returns.daily_returns(bars)))
    model = direction.fit_direction(samples.where(~newest))
    if model.fitted is not None:
        model.fitted.save(f"{target}/model")
    spark.createDataFrame(model.weights(), "term string, weight double").write.parquet(
        f"{target}/weights")
    scored = model.score(samples.where(newest))
    direction.direction_metrics(scored, model.share).write.parquet(f"{target}/metrics")
    return scored.select("ticker", "date", "rose", "probability")
