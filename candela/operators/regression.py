"""Least-squares regression of close on previous close, one intercept per ticker.

The model is ``close = a[ticker] + b * previous_close``, which is the linear
regression of close on ``[previous_close, one-hot(ticker)]`` with an
intercept. Its least-squares solution has a closed form (the "within"
estimator):

    b    = sum_t Sxy_t / sum_t Sxx_t      (centred sums per ticker)
    a[t] = mean(close)_t - b * mean(previous_close)_t

so the fit is one map-side-combined aggregation to a K-row ticker table and
one global sum over it - exact for any number of tickers, with no K x K normal
matrix and no iterations. In coefficient form, the intercept is ``a`` of the
last-indexed ticker and ``c[t] = a[t] - intercept``. A ticker without training
rows keeps ``c = 0``, so it is scored with the intercept. When the last-indexed
ticker itself has no training rows the intercept is not determined by the
data; the highest-numbered ticker that has training rows then serves as the
base.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import without_nan
from candela.operators.features import (
    MAX_BROADCAST_TICKERS,
    TICKER_INDEX_SQL,
    TRAIN_TEST_HASH_SPLIT_SQL,
)
from candela.operators.ordering import number_rows
from candela.operators.series import SAME_DAY_ORDER
from candela.session import checkpoint_root

TERM_PREVIOUS_CLOSE = "previous_close"
TERM_INTERCEPT = "intercept"
MODEL_SCHEMA = "slope double, intercept double, ticker_count int, total_iterations int"


@dataclass
class CloseRegressionModel:
    """A fitted close model.

    ``tickers`` has one row per indexed ticker: ticker, rows (its complete
    rows), ticker_index, a (its intercept) and has_train. It is checkpointed, so scoring never re-runs the fit.
    """

    slope: float
    intercept: float
    tickers: DataFrame
    ticker_count: int
    total_iterations: int = 0

    def _ticker_table(self) -> DataFrame:
        table = self.tickers.select("ticker", F.col("a").alias("_a"))
        if self.ticker_count <= MAX_BROADCAST_TICKERS:
            table = F.broadcast(table)
        return table

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` = a[ticker] + slope * previous_close.

        A ticker unknown to the model gets the intercept.
        """
        pred = (F.coalesce(F.col("_a"), F.lit(self.intercept))
                + F.lit(self.slope) * F.col("previous_close"))
        return (rows.join(self._ticker_table(), "ticker", "left")
                .withColumn("prediction", pred).drop("_a"))

    def save(self, path: str) -> None:
        """Write the model to ``path``: its ticker table and one row of numbers."""
        self.tickers.write.parquet(f"{path}/tickers")
        self.tickers.sparkSession.createDataFrame(
            [(self.slope, self.intercept, self.ticker_count, self.total_iterations)],
            MODEL_SCHEMA).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CloseRegressionModel:
        numbers = spark.read.parquet(f"{path}/model").first().asDict()
        return cls(tickers=spark.read.parquet(f"{path}/tickers"), **numbers)

    def coefficients(self) -> DataFrame:
        """(term, coefficient): previous_close, ticker=T in index order, intercept.

        The last-indexed ticker is the base and has no term of its own.
        """
        spark = self.tickers.sparkSession
        last = float(self.ticker_count - 1)
        per_ticker = (self.tickers.where(F.col("ticker_index") < F.lit(last))
                      .select(F.concat(F.lit("ticker="), F.col("ticker")).alias("term"),
                              (F.col("a") - F.lit(self.intercept)).alias("coefficient"),
                              (F.col("ticker_index") + 1).alias("_order")))
        ends = spark.createDataFrame(
            [(TERM_PREVIOUS_CLOSE, float(self.slope), 0.0),
             (TERM_INTERCEPT, float(self.intercept), float(self.ticker_count) + 1)],
            "term string, coefficient double, _order double")
        return ends.unionByName(per_ticker).orderBy("_order").drop("_order")


def fit_close_regression(rows: DataFrame, train_col: str | None = "is_train"
                         ) -> CloseRegressionModel:
    """Fit on rows (ticker, close, previous_close[, is_train]).

    Tickers are numbered over all ``rows`` (most rows first, ties by ticker),
    so the numbering does not depend on which rows are drawn for training;
    the least-squares statistics use the rows where ``train_col`` is true (all
    rows when the column is absent). Both come from one aggregation per
    ticker; the K-row ticker table is numbered by a distributed sort and
    checkpointed on the way.
    """
    spark: SparkSession = rows.sparkSession
    checkpoint_root(spark)
    train = (F.col(train_col) if train_col and train_col in rows.columns
             else F.lit(True))
    y = F.when(train, F.col("close"))
    x = F.when(train, F.col("previous_close"))
    stats = (rows.groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count(y).alias("n"),
                  F.avg(y).alias("my"),
                  F.avg(x).alias("mx"),
                  F.regr_sxx(y, x).alias("sxx"),
                  F.regr_sxy(y, x).alias("sxy")))
    tickers = (number_rows(stats, [F.desc("rows"), F.asc("ticker")], "_position")
               .withColumn("ticker_index", F.col("_position").cast("double"))
               .drop("_position"))
    totals = tickers.agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
                         F.count(F.lit(1)).alias("k"),
                         F.max_by(F.struct("n", "my", "mx"),
                                  F.when(F.col("n") > 0, F.col("ticker_index"))).alias("last"),
                         ).first()
    slope = 0.0
    if totals["sxx"] and totals["sxx"] > 0:
        slope = float(totals["sxy"] / totals["sxx"])
    last = totals["last"]
    intercept = 0.0
    if last is not None and last["n"]:
        intercept = float(last["my"] - slope * last["mx"])
    a = F.when(F.col("n") > 0, F.col("my") - F.lit(slope) * F.col("mx")).otherwise(
        F.lit(intercept))
    table = tickers.select("ticker", "rows", "ticker_index", a.alias("a"),
                           (F.col("n") > 0).alias("has_train"))
    return CloseRegressionModel(slope=slope, intercept=intercept,
                                tickers=table, ticker_count=int(totals["k"] or 0))


def residuals(model: CloseRegressionModel, train: DataFrame) -> DataFrame:
    """(date, ticker, close, prediction, residuals) for each training row."""
    return (model.transform(train)
            .select("date", "ticker", "close", "prediction",
                    (F.col("close") - F.col("prediction")).alias("residuals")))


def forecast_next_close(model: CloseRegressionModel, bars: DataFrame) -> DataFrame:
    """(ticker, last_date, last_close, predicted_close) of each ticker the model trained on.

    The last close is that of the last bar in the order of ``series.with_previous_close``,
    complete or not; a NaN is given as null. It takes the place of the previous close
    in the model. Without a last close there is no forecast.
    """
    last = bars.groupBy("ticker").agg(F.max(F.struct("date", *SAME_DAY_ORDER)).alias("last"))
    last = last.select("ticker", F.col("last.date").alias("last_date"), F.col("last.close"))
    trained = replace(model, tickers=model.tickers.where("has_train"))
    known = last.join(trained.tickers.select("ticker"), "ticker", "left_semi")
    return (trained.transform(known.withColumn("previous_close", without_nan(known, "close")))
            .select("ticker", "last_date", F.col("previous_close").alias("last_close"),
                    F.col("prediction").alias("predicted_close")))


def training_metrics(model: CloseRegressionModel, train: DataFrame) -> DataFrame:
    """One row: total_iterations, rmse, r2, mae, explained_variance.

    All on the training rows, in one aggregation. explained_variance is the
    mean squared deviation of the fitted values from the mean close.
    """
    scored = model.transform(train).withColumn("_e", F.col("close") - F.col("prediction"))
    agg = scored.agg(F.avg(F.col("_e") * F.col("_e")).alias("mse"),
                     F.avg(F.abs("_e")).alias("mae"),
                     F.var_pop("close").alias("var_y"),
                     F.var_pop("prediction").alias("var_p"),
                     (F.avg("prediction") - F.avg("close")).alias("shift"))
    return agg.select(
        F.lit(model.total_iterations).cast("int").alias("total_iterations"),
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var_y"))).alias("r2"),
        F.col("mae"),
        (F.col("var_p") + F.col("shift") * F.col("shift")).alias("explained_variance"))


# Reference SQL (DuckDB, over a ``bars`` view): the closed-form fit on the
# hash split, and what it implies for scores, residuals and metrics.
_FIT_SQL = f"""
split AS ({TRAIN_TEST_HASH_SPLIT_SQL}),
idx AS ({TICKER_INDEX_SQL}),
t AS (SELECT ticker, count(*) AS n, avg(close) AS my, avg(previous_close) AS mx,
             regr_sxx(close, previous_close) AS sxx, regr_sxy(close, previous_close) AS sxy
      FROM split WHERE is_train GROUP BY ticker),
s AS (SELECT coalesce(sum(sxy) / nullif(sum(sxx), 0), 0) AS b FROM t),
a AS (SELECT idx.ticker, idx.ticker_index, CASE WHEN t.n > 0 THEN t.my - s.b * t.mx END AS a
      FROM idx LEFT JOIN t USING (ticker), s),
base AS (SELECT coalesce(max_by(a, CASE WHEN a IS NOT NULL THEN ticker_index END), 0)
                  AS intercept,
                max(ticker_index) AS last_index FROM a),
m AS (SELECT a.ticker, coalesce(a.a, base.intercept) AS a, s.b FROM a, base, s)
"""

CLOSE_REGRESSION_FIT_SQL = f"""
WITH {_FIT_SQL}
SELECT term, coefficient FROM (
  SELECT 'previous_close' AS term, b AS coefficient, -1.0 AS o FROM s
  UNION ALL
  SELECT 'ticker=' || a.ticker, coalesce(a.a - base.intercept, 0), a.ticker_index
  FROM a, base WHERE a.ticker_index < base.last_index
  UNION ALL
  SELECT 'intercept', intercept, 1e18 FROM base)
ORDER BY o
"""

CLOSE_PREDICTION_SQL = f"""
WITH {_FIT_SQL}
SELECT split.date, split.ticker, split.close, split.previous_close,
       m.a + m.b * split.previous_close AS prediction
FROM split JOIN m USING (ticker) WHERE NOT split.is_train
"""

TRAINING_RESIDUALS_SQL = f"""
WITH {_FIT_SQL}
SELECT split.date, split.ticker, split.close, m.a + m.b * split.previous_close AS prediction,
       split.close - (m.a + m.b * split.previous_close) AS residuals
FROM split JOIN m USING (ticker) WHERE split.is_train
"""

TRAINING_METRICS_SQL = f"""
WITH {_FIT_SQL},
p AS (SELECT split.close AS y, m.a + m.b * split.previous_close AS p
      FROM split JOIN m USING (ticker) WHERE split.is_train),
mean AS (SELECT avg(y) AS my FROM p)
SELECT CAST(0 AS INTEGER) AS total_iterations,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) AS r2,
       avg(abs(y - p)) AS mae,
       avg((p - my) * (p - my)) AS explained_variance
FROM p, mean
"""

NEXT_CLOSE_FORECAST_SQL = f"""
WITH {_FIT_SQL},
l AS (SELECT ticker, date, nullif(close, 'nan') AS close FROM bars
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC,
        close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, volume DESC NULLS LAST) = 1)
SELECT l.ticker, l.date AS last_date, l.close AS last_close, m.a + m.b * l.close AS predicted_close
FROM l JOIN m USING (ticker) WHERE ticker IN (SELECT ticker FROM t)
"""


def fit_with_mllib(features: DataFrame, max_iter: int = 100):
    """Fit MLlib's ``LinearRegression`` on ``feature_vector`` rows.

    The same model through MLlib's solver (normal equations up to 4,096
    features, iterative beyond), for callers who want an MLlib model object.
    ``model.coefficients`` come in feature order - previous_close, then one
    per ticker in numbering order, the last-numbered ticker having none - and
    ``model.intercept`` is the base ticker's intercept. The closed form above
    gives the same numbers without a K x K matrix.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    data = features.select("close", array_to_vector("features").alias("features"))
    return LinearRegression(labelCol="close", featuresCol="features",
                            maxIter=max_iter).fit(data)


def mllib_training_metrics(model) -> DataFrame:
    """One-row metrics of an MLlib linear model, from its training summary."""
    summary = model.summary
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(int(summary.totalIterations), float(summary.rootMeanSquaredError),
          float(summary.r2), float(summary.meanAbsoluteError),
          float(summary.explainedVariance))],
        "total_iterations int, rmse double, r2 double, mae double, explained_variance double")
