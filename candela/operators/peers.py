"""For every stock, the stocks whose daily returns move most closely with its own.

Joining the returns of all stocks by date would make a row for every pair of stocks
and day. Here the stocks are dealt into the cells of a square grid instead, and each
line of the grid is one group, to which the histories of its stocks are sent once. The
group goes through them block by block: the correlations of two blocks are products of
two matrices (stocks x days), and only the best few peers of each stock are sent on.

Lines have a slope and wrap around at the edges. When the side of the grid is prime, two
cells of different columns share exactly one line, and the cells of a column share the
upright one, so every pair of stocks meets. A history is copied once for each slope,
while a group holds only one stock in ``side``. The side stays at `SIDE`, however many
stocks there are, until a group would hold more than `GROUP_BLOCKS` blocks; only from
there on does it grow, which bounds what a group holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.returns import DAILY_RETURNS_SQL

PEERS = 10
MIN_DAYS = 60
BLOCK_STOCKS = 256
SIDE = 7
GROUP_BLOCKS = 32
DIGITS = 6


def _matrices(table: pa.Table, rows: pa.Array, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns less their stock's mean, one row per stock, and 1 where there is one, else 0."""
    values = np.full((len(rows), len(days)), np.nan)
    for place, row in enumerate(rows.to_pylist()):
        values[place, np.searchsorted(days, table["days"][row].values)] = table["returns"][row].values
    values -= np.nanmean(values, axis=1, keepdims=True)
    known = (~np.isnan(values)).astype(float)
    return np.nan_to_num(values, copy=False), known


def _correlations(x: np.ndarray, in_a: np.ndarray, y: np.ndarray, in_b: np.ndarray,
                  min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Rounded correlation of every row of ``x`` with every row of ``y``, and shared days.

    ``in_a`` and ``in_b`` mark their known returns. NaN where they share fewer than
    ``min_days`` or one does not vary on them.
    """
    days, sum_x, sum_y = in_a @ in_b.T, x @ in_b.T, in_a @ y.T
    square_x, square_y = (x * x) @ in_b.T, in_a @ (y * y).T
    with np.errstate(all="ignore"):
        var_x, var_y = square_x - sum_x ** 2 / days, square_y - sum_y ** 2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(var_x * var_y)
    found[days < min_days] = np.nan
    # Sums cannot tell a constant stock from one that hardly varies; its returns can.
    unsure = ~((var_x > 1e-6 * square_x) & (var_y > 1e-6 * square_y)) & (days >= min_days)
    for i, j in zip(*np.nonzero(unsure), strict=True):
        both = (in_a[i] * in_b[j]) > 0
        p, q = x[i, both], y[j, both]
        varies = p.min() < p.max() and q.min() < q.max()
        found[i, j] = np.corrcoef(p, q)[0, 1] if varies else np.nan
    scale = 10 ** DIGITS
    return np.copysign(np.floor(np.abs(found) * scale + 0.5) / scale, found) + 0.0, days


def _best(found: np.ndarray, days: np.ndarray, stocks: pa.ChunkedArray,
          others: pa.ChunkedArray, peers: int) -> pa.Table:
    """The highest correlations of each row; equal ones by the order of ``others``."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :peers]
    row, place = np.nonzero(~np.isnan(np.take_along_axis(found, order, axis=1)))
    column = order[row, place]
    return pa.table({"ticker": stocks.take(pa.array(row)),
                     "peer": others.take(pa.array(column)),
                     "correlation": found[row, column],
                     "days": days[row, column].astype(np.int64)})


def _grid_side(stocks: int, block_stocks: int) -> int:
    """A prime: `SIDE`, less for a few stocks, more where groups would exceed their bound."""
    side = max(2, min(8 * stocks // block_stocks, SIDE),
               math.ceil(stocks / (GROUP_BLOCKS * block_stocks)))
    while any(side % divisor == 0 for divisor in range(2, side)):
        side += 1
    return side


def paired_histories(returns: DataFrame, block_stocks: int = BLOCK_STOCKS,
                     min_days: int = MIN_DAYS) -> DataFrame:
    """Every ticker's days and returns, once for each line of the grid through its cell.

    Tickers with fewer than ``min_days`` returns cannot share as many, so they are left out.
    ``slope`` and ``line`` name the line, and ``column`` is that of the ticker's cell. The
    upright lines have the greatest slope.
    """
    histories = (returns.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("date", "daily_return"))).alias("history"))
        .where(F.size("history") >= min_days))
    stocks = returns.groupBy("ticker").count().where(F.col("count") >= min_days).count()
    side = _grid_side(stocks, block_stocks)
    cell = F.pmod(F.xxhash64("ticker"), F.lit(side * side))
    return (histories.select(
        "ticker", (cell % side).alias("column"), F.floor(cell / side).alias("row"),
        F.transform("history", lambda day: F.unix_date(day["date"])).alias("days"),
        F.col("history.daily_return").alias("returns"))
        .withColumn("slope", F.explode(F.sequence(F.lit(0), F.lit(side))))
        .withColumn("upright", F.col("slope") == side)
        .select("ticker", "column", "days", "returns", "slope", "upright",
                F.when(F.col("upright"), F.col("column"))
                .otherwise(F.pmod(F.col("row") - F.col("slope") * F.col("column"), F.lit(side)))
                .alias("line")))


def stock_peers(returns: DataFrame, peers: int = PEERS, min_days: int = MIN_DAYS,
                block_stocks: int = BLOCK_STOCKS) -> DataFrame:
    """(ticker, rank, peer, correlation, days): the closest ``peers`` of every ticker.

    ``returns`` has one daily_return per ticker and date (see ``returns.daily_returns``).
    ``correlation`` is Pearson's over the ``days`` on which both have a return, rounded
    to 6 places; equal ones rank by peer. Pairs with fewer than ``min_days`` such days,
    or with a stock whose returns do not vary on them, have none. All pairs count.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        upright = table["upright"][0].as_py()
        days = np.unique(np.concatenate([np.unique(chunk.flatten()) for chunk in
                                         table["days"].chunks]))
        order = pc.sort_indices(table, [("ticker", "ascending")])
        stocks, columns = table["ticker"].take(order), table["column"].take(order).to_numpy()
        blocks = [slice(start, start + block_stocks) for start in range(0, len(order), block_stocks)]
        for number, first in enumerate(blocks):
            a = _matrices(table, order[first], days)
            # Each pair once, so that it reads the same both ways round.
            for second in blocks[number:]:
                b = a if second == first else _matrices(table, order[second], days)
                found, shared = _correlations(*a, *b, min_days)
                # Stocks of one cell meet on all of its lines; only the upright one counts.
                found[(columns[first, None] == columns[second]) != upright] = np.nan
                if second == first:
                    upper = np.triu(np.ones_like(found, dtype=bool), 1)
                    found = np.where(upper, found, np.where(upper.T, found.T, np.nan))
                else:
                    yield from _best(found.T, shared.T, stocks[second], stocks[first],
                                     peers).to_batches()
                yield from _best(found, shared, stocks[first], stocks[second], peers).to_batches()

    closest = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (paired_histories(returns, block_stocks, min_days).groupBy("slope", "line").applyInArrow(
        compare, "ticker string, peer string, correlation double, days bigint")
        .withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= peers)
        .select("ticker", "rank", "peer", "correlation", "days"))


# Reference SQL (DuckDB, over a ``bars`` view).
STOCK_PEERS_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
pairs AS (SELECT a.ticker, b.ticker AS peer, count(*) AS days,
                 round(corr(a.daily_return, b.daily_return), {DIGITS}) AS correlation
          FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL
          HAVING count(*) >= {MIN_DAYS} AND min(a.daily_return) < max(a.daily_return)
             AND min(b.daily_return) < max(b.daily_return))
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank,
       peer, correlation, days
FROM pairs QUALIFY rank <= {PEERS}
"""
