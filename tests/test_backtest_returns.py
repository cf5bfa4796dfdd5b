"""Backtest, forecast, return reports, and comparisons of deliveries, on small rows."""

import datetime as dt
import math
import random

import pytest

from bar_rows import BAR_SCHEMA

from candela.operators import backtest, feed, returns, series
from candela.plans import jobs
from candela.sources import landed_csv

FEED_SCHEMA = "update_id bigint, received_at timestamp, " + BAR_SCHEMA


def _bars(spark, years, seed=5, tickers="ABC"):
    """Invented closes; ticker C is listed in the last year only."""
    draw, rows = random.Random(seed), []
    for ticker in tickers:
        price = draw.uniform(5, 500)
        for year in years if ticker != "C" else years[-1:]:
            for day in range(20):
                price *= draw.uniform(0.9, 1.1)
                rows.append((dt.date(year, 1 + day % 12, 1 + day), price, price, price, price,
                             100, ticker))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_later_years_do_not_change_the_backtest(spark):
    long = _bars(spark, range(2001, 2007), tickers="AB")
    run = lambda bars: backtest.close_model_backtest(series.complete_rows(bars)).collect()
    whole, part = run(long), run(long.where("date < '2005-01-01'"))
    assert [row["year"] for row in whole] == ["2002", "2003", "2004", "2005", "2006"]
    assert whole[:3] == part


def test_backtest_of_a_new_ticker_and_of_constant_prices(spark):
    rows = backtest.close_model_backtest(series.complete_rows(_bars(spark, [2001, 2002]))).collect()
    assert [(row["scored"], row["unscored"]) for row in rows] == [(40, 19)]
    flat = spark.createDataFrame([(dt.date(year, 1, day), 1.0, 1.0, 1.0, 1.0, 1, "A")
                                  for year in (2001, 2002, 2003) for day in (1, 2, 3)], BAR_SCHEMA)
    for row in backtest.close_model_backtest(series.complete_rows(flat)).collect():
        assert row["rmse"] is None and row["mae"] is None and row["naive_rmse"] == 0
    assert backtest.close_model_backtest(series.complete_rows(flat.limit(0))).collect() == []


def test_a_saved_model_forecasts_without_a_fit(spark, scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/tables"
    _bars(spark, [2001, 2002]).write.parquet(f"{folder}/bars.parquet")
    first = sorted(jobs.next_close_forecast(spark, folder, target=f"{scratch_dir}/run").collect())
    assert {row["ticker"] for row in first} == {"A", "B", "C"}
    assert spark.read.parquet(f"{scratch_dir}/run/metrics").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/run/coefficients").count() == 4
    monkeypatch.setattr(jobs, "run_close_model", lambda *_, **__: pytest.fail("fitted again"))
    again = jobs.next_close_forecast(spark, folder, model_path=f"{scratch_dir}/run/model")
    assert sorted(again.collect()) == first


def test_returns_skip_missing_and_zero_closes(spark):
    day = lambda n: dt.date(2020, 1, n)
    closes = [(1, 10.0), (2, 11.0), (2, 8.0), (2, 11.0), (3, None), (4, 5.0), (5, math.nan),
              (6, 0.0), (7, 3.0), (8, 6.0)]
    bars = spark.createDataFrame([(day(n), 1.0, 1.0, 1.0, close, 1, "A") for n, close in closes],
                                 BAR_SCHEMA)
    found = {row["date"].day: row["daily_return"] for row in returns.daily_returns(bars).collect()}
    assert found == pytest.approx({2: 0.1, 8: 1.0})
    report = returns.annual_return_volatility(returns.daily_returns(bars)).collect()
    assert report[0]["returns"] == 2 and report[0]["average_return"] == pytest.approx(0.55)
    assert report[0]["annual_volatility"] == pytest.approx(0.9)


def test_daily_average_returns_are_written_in_order(spark, scratch_dir):
    _bars(spark, [2001]).write.parquet(f"{scratch_dir}/bars.parquet")
    jobs.stock_return_report(spark, scratch_dir, target=f"{scratch_dir}/out").collect()
    dates = [row["date"] for row in
             spark.read.parquet(f"{scratch_dir}/out/average_returns.parquet").collect()]
    assert len(dates) == 19 and dates == sorted(dates)


def test_reconciliation_of_feed_and_bars(spark):
    """Equal, restated, missing and repeated bars; null and NaN are the same."""
    at, day = dt.datetime(2024, 1, 2, 12), dt.date(2024, 1, 2)
    sent = [("SAME", 1.0, None), ("NEW", 1.0, 2.0), ("MIXED", 1.0, 2.0), ("OLD ", 1.0, 2.0)]
    updates = spark.createDataFrame(
        [(i, at, day, low, low, low, close, 5, ticker) for i, (ticker, low, close) in enumerate(sent)]
        + [(9, at, dt.date(2024, 3, 1), None, None, None, None, 0, "SAME")], FEED_SCHEMA)
    stored = [("same", 1.0, math.nan, 5)] * 3 + [
        ("MIXED", 1.0, 2.0, 5), ("MIXED", 1.0, None, 6), ("GONE", 1.0, 1.0, 1), ("old", 3.0, 2.0, 5)]
    bars = spark.createDataFrame(
        [(day, low, low, low, close, volume, ticker) for ticker, low, close, volume in stored]
        + [(dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 1, "SAME")], BAR_SCHEMA)
    found = {row["ticker"]: tuple(row)[2:] for row in feed.reconcile_with_bars(updates, bars).collect()}
    assert found == {
        "SAME": (3, "equal", []), "NEW": (0, "only_feed", None), "GONE": (1, "only_bars", None),
        "MIXED": (2, "different", ["close", "volume"]),
        "OLD": (1, "different", ["open", "high", "low"])}
    assert feed.reconcile_with_bars(updates.limit(0), bars).collect() == []


def test_only_conflicts_across_files_are_reported(spark):
    header = "date,open,high,low,close,volume,ticker"
    files = {"a": ["2020-01-01,1,1,1,12.5,5,X", "2020-01-02,1,1,1,1,5,X", "2020-01-03,1,1,1,1,5,X",
                   "2020-01-03,1,1,1,2,5,X"],
             "b": ["2020-01-01,1,1,1,12.50,5,X", "2020-01-02,1,1,1,2,5,X"],
             "c": ["2020-01-02,1,1,1,2,5,X", "2020-01-02,1,1,1,,5,x"]}
    lines = spark.createDataFrame([(path, number, text) for path, body in files.items()
                                   for number, text in enumerate([header, *body], 1)],
                                  "path string, line_no bigint, text string")
    found = landed_csv.conflicting_days(landed_csv.accepted_bars(landed_csv.parse_landed(lines)))
    assert [tuple(row) for row in found.collect()] == [
        ("X", dt.date(2020, 1, 2), 2, ["a", "b", "c"])]
