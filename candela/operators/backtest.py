"""Year-by-year backtest of the close model.

For every year the model ``close = a[ticker] + b * previous_close`` is fitted on all
earlier years and scores the rows of that year. None of the fits reads the rows again:
each ticker and year is summed up once, and what a year adds to the sums of all
earlier ones is known from these sums, so running totals give every fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import year_text
from candela.operators.series import DROP_INCOMPLETE_ROWS_SQL


def yearly_fits(complete: DataFrame) -> DataFrame:
    """What is known of each ticker at the start of each year in which it has rows.

    Takes ticker, year, close and previous_close. Columns: ticker, year, seen (earlier
    rows), a (the ticker's intercept) and slope. ``a`` is null without earlier rows;
    both are null while no ticker has had two different previous closes.
    """
    x, y = F.col("previous_close").cast("double"), F.col("close").cast("double")
    sums = complete.groupBy("ticker", "year").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("low"), F.max(x).alias("high"))
    earlier = (Window.partitionBy("ticker").orderBy("year")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = sums.select(
        "*", F.coalesce(F.sum("n").over(earlier), F.lit(0.0)).alias("seen"),
        F.sum(F.col("n") * F.col("mx")).over(earlier).alias("sum_x"),
        F.sum(F.col("n") * F.col("my")).over(earlier).alias("sum_y"),
        F.min("low").over(earlier).alias("lowest"), F.max("high").over(earlier).alias("highest"),
    ).withColumns({"x": F.try_divide("sum_x", "seen"), "y": F.try_divide("sum_y", "seen")})
    # Two groups of rows merge into one whose squares exceed theirs by this much.
    shift = F.when(F.col("seen") > 0, F.col("n") * F.col("seen") / (F.col("n") + F.col("seen")))
    added = lambda value: F.coalesce(shift * (F.col("mx") - F.col("x")) * value, F.lit(0.0))
    varies = F.greatest("high", "highest") > F.least("low", "lowest")
    by_year = before.groupBy("year").agg(
        F.sum(F.col("sxx") + added(F.col("mx") - F.col("x"))).alias("sxx"),
        F.sum(F.col("sxy") + added(F.col("my") - F.col("y"))).alias("sxy"),
        F.max(varies).alias("varies"))
    # One row per calendar year, so a single task can add them up.
    years = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    slopes = by_year.select("year", F.when(F.max("varies").over(years), F.try_divide(
        F.sum("sxy").over(years), F.sum("sxx").over(years))).alias("slope"))
    return (before.join(F.broadcast(slopes), "year")
            .select("ticker", "year", "seen", "slope",
                    (F.col("y") - F.col("slope") * F.col("x")).alias("a")))


def close_model_backtest(complete: DataFrame) -> DataFrame:
    """Errors of the close model in each year but the first, oldest first.

    Takes complete rows (see ``series.complete_rows``), which are read twice.
    Columns: year; scored, the rows of tickers with earlier complete rows; unscored,
    the others; rmse and mae of the model over the scored rows; naive_rmse and
    naive_mae of repeating the previous close. All four are null without scored rows,
    the model's also while no slope can be fitted. Later years never change a row.
    """
    rows = complete.select("ticker", year_text().alias("year"), "close", "previous_close")
    known = F.col("seen") > 0
    off = F.when(known, F.col("close") - F.col("a") - F.col("slope") * F.col("previous_close"))
    naive = F.when(known, F.col("close") - F.col("previous_close"))
    first = Window.orderBy("year")
    return (rows.join(yearly_fits(rows), ["ticker", "year"]).groupBy("year")
            .agg(F.count_if(known).alias("scored"), F.count_if(~known).alias("unscored"),
                 F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(F.abs(off)).alias("mae"),
                 F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
                 F.avg(F.abs(naive)).alias("naive_mae"))
            .withColumn("place", F.row_number().over(first)).where("place > 1").drop("place")
            .orderBy("year"))


# Reference SQL (DuckDB, over a ``bars`` view): a separate fit for every year.
CLOSE_MODEL_BACKTEST_SQL = f"""
WITH c AS (SELECT ticker, year(date) AS y, close, previous_close AS x
           FROM ({DROP_INCOMPLETE_ROWS_SQL})),
years AS (SELECT DISTINCT y FROM c),
t AS (SELECT years.y, ticker, avg(close) AS my, avg(x) AS mx, min(x) < max(x) AS varies,
             regr_sxx(close, x) AS sxx, regr_sxy(close, x) AS sxy
      FROM years JOIN c ON c.y < years.y GROUP BY ALL),
b AS (SELECT y, CASE WHEN bool_or(varies) THEN sum(sxy) / sum(sxx) END AS b FROM t GROUP BY y),
e AS (SELECT c.y, t.ticker IS NOT NULL AS known, close - x AS naive,
             close - (t.my - b.b * t.mx) - b.b * x AS off
      FROM c LEFT JOIN t USING (y, ticker) LEFT JOIN b USING (y))
SELECT CAST(y AS VARCHAR) AS year, count(*) FILTER (known) AS scored,
       count(*) FILTER (NOT known) AS unscored,
       sqrt(avg(off * off) FILTER (known)) AS rmse, avg(abs(off)) FILTER (known) AS mae,
       sqrt(avg(naive * naive) FILTER (known)) AS naive_rmse,
       avg(abs(naive)) FILTER (known) AS naive_mae
FROM e WHERE y > (SELECT min(y) FROM c) GROUP BY y ORDER BY y
"""
