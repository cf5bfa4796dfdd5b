"""Peers, momentum, the direction model and the feed's history, on small invented rows."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bar_rows import BAR_SCHEMA

from candela.operators import direction, feed_history, momentum, peers
from candela.plans import jobs
from candela.streaming import intraday_stream

FEED_SCHEMA = "update_id bigint, received_at timestamp, " + BAR_SCHEMA
START = dt.date(2020, 1, 1)


def _returns(spark, histories):
    return spark.createDataFrame(
        [(ticker, START + dt.timedelta(day), value) for ticker, values in histories.items()
         for day, value in enumerate(values) if value is not None],
        "ticker string, date date, daily_return double")


@pytest.mark.parametrize("block_stocks", [2, 100])
def test_peers_equal_brute_force_for_any_block_size(spark, block_stocks):
    draw = random.Random(3)
    market = [draw.gauss(0, 0.02) for _ in range(90)]
    histories = {f"T{n}": [None if draw.random() < 0.2 else n * value / 9 + draw.gauss(0, 0.01)
                           for value in market] for n in range(9)}
    histories |= {"FLAT": [0.25] * 90, "TWIN1": market, "TWIN2": market, "NEW": market[:59],
                  "ONCE": [0.5] * 40 + [None] * 10 + [0.5] * 40}
    expected = set()
    for one, a in histories.items():
        found = []
        for other, b in histories.items():
            both = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
            x, y = np.array(both).T
            if one != other and len(both) >= 60 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(np.corrcoef(x, y)[0, 1], 6), other, len(both)))
        expected |= {(one, rank, other, -value, days)
                     for rank, (value, other, days) in enumerate(sorted(found)[:4], 1)}
    rows = peers.stock_peers(_returns(spark, histories), peers=4, block_stocks=block_stocks).collect()
    assert {tuple(row) for row in rows} == expected
    assert {row["ticker"] for row in rows} == set(histories) - {"FLAT", "NEW", "ONCE"}


def test_histories_are_copied_as_often_for_many_stocks_as_for_few(spark):
    """Copies grow with the stocks, not with their square, and the peers stay the same."""
    draw = random.Random(4)
    histories = {f"T{n:03d}": [draw.gauss(0, 0.01) for _ in range(60)] for n in range(150)}
    few, many = [_returns(spark, dict(list(histories.items())[:n])) for n in (50, 150)]
    copies = [peers.paired_histories(rows, block_stocks=5).count() for rows in (few, many)]
    assert copies[1] == 3 * copies[0]
    found = [{tuple(row) for row in peers.stock_peers(many, block_stocks=size).collect()}
             for size in (5, 1000)]
    assert found[0] == found[1] and len(found[0]) == 1500


def test_every_pair_of_stocks_meets_once_with_few_copies(spark):
    returns = _returns(spark, {f"T{n:03d}": [0.1] for n in range(150)})
    copies = peers.paired_histories(returns, block_stocks=5, min_days=1).collect()
    assert len(copies) == 8 * 150
    groups = defaultdict(list)
    for row in copies:
        groups[row["slope"], row["line"], row["upright"]].append((row["ticker"], row["column"]))
    met = Counter((a, b) for (_, _, upright), stocks in groups.items()
                  for (a, column), (b, other) in itertools.combinations(sorted(stocks), 2)
                  if (column == other) == upright)
    assert set(met.values()) == {1} and len(met) == 150 * 149 // 2


def test_histories_too_short_for_any_peer_are_not_copied(spark):
    returns = _returns(spark, {"OLD": [0.1] * 60, "GAPS": [0.1, None] * 60, "NEW": [0.1] * 59})
    copied = {row["ticker"] for row in peers.paired_histories(returns).collect()}
    assert copied == {"OLD", "GAPS"}


def test_a_stock_without_name_and_endless_returns_keep_their_place(spark):
    draw = random.Random(5)
    market = [draw.gauss(0, 0.02) for _ in range(70)]
    histories = {None: market, "A": market, "B": [-value for value in market],
                 "ENDLESS": [math.inf, *market[1:]], "UNKNOWN": [math.nan, *market[1:]]}
    found = {(row["ticker"], row["peer"]): (row["correlation"], row["days"])
             for row in peers.stock_peers(_returns(spark, histories)).collect()}
    expected = {(None, "A"): (1.0, 70), (None, "B"): (-1.0, 70), (None, "UNKNOWN"): (1.0, 69),
                ("A", "B"): (-1.0, 70), ("A", "UNKNOWN"): (1.0, 69), ("B", "UNKNOWN"): (-1.0, 69)}
    assert found == expected | {(b, a): value for (a, b), value in expected.items()}


def test_peers_of_nothing(spark):
    assert peers.stock_peers(_returns(spark, {"A": [0.1]}).limit(0)).collect() == []
    assert peers.stock_peers(_returns(spark, {"A": [0.1, 0.2] * 40})).collect() == []


def test_momentum_holds_the_strongest_tenth(spark):
    """Eleven stocks with one close a month; the one without a new close earns nothing."""
    months = [dt.date(2020 + n // 12, n % 12 + 1, 15) for n in range(14)]
    rows = [(month, 1.0, 1.0, 1.0, (1 + stock / 10) ** n, 1, f"S{stock:02d}")
            for stock in range(11) for n, month in enumerate(months)
            if not (stock == 10 and n == 13)]
    rows += rows[:5] + [(months[3], 1.0, 1.0, 1.0, math.nan, 1, "S01")]
    found = momentum.momentum_backtest(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    assert [(row["month"], row["eligible"], row["held"]) for row in found] == [
        (dt.date(2021, 1, 1), 11, 2), (dt.date(2021, 2, 1), 11, 2)]
    assert [row["strategy_return"] for row in found] == pytest.approx([0.95, 0.45])
    assert [row["market_return"] for row in found] == pytest.approx([0.5, 4.5 / 11])
    assert found[1]["strategy_growth"] == pytest.approx(1.95 * 1.45)


def _newton(x, y):
    """Logistic regression by Newton's method."""
    x, weights = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * (chance * (1 - chance))) @ x, x.T @ (y - chance))
    return weights


def test_direction_weights_are_the_likeliest(spark):
    draw = np.random.default_rng(4)
    history = draw.normal(0, 0.02, 600)
    for day in range(1, 600):
        history[day] -= 0.5 * history[day - 1]
    samples = direction.direction_samples(_returns(spark, {"A": history.tolist()})).cache()
    rows = samples.orderBy("date").collect()
    assert len(rows) == 595 and rows[0]["x1"] == history[4] and rows[0]["x5"] == history[0]
    model = direction.fit_direction(samples)
    expected = _newton(np.array([row[3:8] for row in rows]), np.array([row["rose"] for row in rows]))
    assert [value for _, value in model.weights()] == pytest.approx(expected, rel=1e-4, abs=1e-4)
    scored = model.score(samples)
    assert sum(row["probability"] for row in scored.collect()) == pytest.approx(
        sum(row["rose"] for row in rows), abs=1e-5)
    metrics = direction.direction_metrics(scored, model.share).first()
    assert metrics["samples"] == 595 and metrics["log_loss"] < metrics["share_log_loss"] < 0.7


def test_direction_model_is_saved_with_its_report(spark, scratch_dir):
    draw, price, rows = random.Random(1), 50.0, []
    for day in range(500):
        price *= draw.uniform(0.95, 1.05)
        rows.append((START + dt.timedelta(day), price, price, price, price, 1, "A"))
    spark.createDataFrame(rows, BAR_SCHEMA).write.parquet(f"{scratch_dir}/in/bars.parquet")
    found = jobs.close_direction_model(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
    assert {row["date"].year for row in found} == {2021} and len(found) == 134
    assert all(0 < row["probability"] < 1 for row in found)
    assert spark.read.parquet(f"{scratch_dir}/out/weights").count() == 6
    assert spark.read.parquet(f"{scratch_dir}/out/metrics").first()["samples"] == 134
    # A first year alone has nothing to learn from.
    spark.createDataFrame(rows[:99], BAR_SCHEMA).write.parquet(f"{scratch_dir}/one/bars.parquet")
    alone = jobs.close_direction_model(spark, f"{scratch_dir}/one").collect()
    assert len(alone) == 93 and {row["probability"] for row in alone} == {None}


def _updates(spark, rows):
    """Made-up feed rows of one day from (update_id, minute, ticker, close, volume)."""
    day = dt.datetime(2024, 1, 2, 14)
    return spark.createDataFrame(
        [(number, day + dt.timedelta(minutes=minute), day.date(), 1.0, 1.0, 1.0, close, volume, ticker)
         for number, minute, ticker, close, volume in rows], FEED_SCHEMA)


def test_bar_versions_open_on_a_change_only(spark):
    rows = [(1, 0, "A", 1.0, 5), (2, 1, "a ", 1.0, 5), (3, 2, "A", math.nan, 5),
            (4, 3, "A", math.nan, 5), (5, 4, "A", None, 5), (6, 5, "A", 1.0, 5), (6, 5, "A", 1.0, 5)]
    found = feed_history.feed_bar_history(_updates(spark, rows[::-1])).orderBy("version").collect()
    assert [(row["version"], row["update_id"]) for row in found] == [(1, 1), (2, 3), (3, 5), (4, 6)]
    assert [row["valid_to"] for row in found] == [row["valid_from"] for row in found[1:]] + [None]


def test_a_late_snapshot_corrects_a_quarter_hour(spark, scratch_dir):
    """Two runs over the same state; the second brings a late and a repeated snapshot."""
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    run = lambda: {(row["ticker"], row["start"].minute): tuple(row)[2:] for row in
                   intraday_stream.feed_intraday_bars_stream(spark, source, state).collect()}
    first = [(1, 1, "A", 10.0, 100), (2, 20, "A", 12.0, 300), (3, 22, "A", None, 350)]
    _updates(spark, first).write.parquet(f"{source}/bar_updates.parquet")
    assert run() == {("A", 0): (10.0, 10.0, 10.0, 10.0, 100, 1),
                     ("A", 15): (12.0, 12.0, 12.0, 12.0, 250, 2)}
    late = [(4, 14, "a", 9.0, 180), (2, 20, "A", 12.0, 300)]
    _updates(spark, late).write.mode("append").parquet(f"{source}/bar_updates.parquet")
    corrected = {("A", 0): (10.0, 10.0, 9.0, 9.0, 180, 2),
                 ("A", 15): (12.0, 12.0, 12.0, 12.0, 170, 2)}
    assert run() == corrected and run() == corrected
