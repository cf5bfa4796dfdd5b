"""The close model run, end to end.

complete rows -> ticker numbering over all of them -> train/test draw ->
least-squares fit on the training rows -> scores for the held-out rows, plus
coefficients and training diagnostics.

The drawn table is checkpointed to the shared checkpoint folder before the
fit. That cuts the lineage: the lag pipeline is not re-run for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators import features, regression, series
from candela.session import materialize


@dataclass
class ModelRun:
    model: regression.CloseRegressionModel
    split: DataFrame

    @property
    def index(self) -> DataFrame:
        """(ticker, rows, ticker_index) over all complete rows."""
        return self.model.tickers.select("ticker", "rows", "ticker_index")

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.split.where(~F.col("is_train"))

    def predictions(self) -> DataFrame:
        """Held-out rows: date, ticker, close, previous_close, prediction."""
        return self.model.transform(self.test).select(
            "date", "ticker", "close", "previous_close", "prediction")

    def coefficients(self) -> DataFrame:
        return self.model.coefficients()

    def residuals(self) -> DataFrame:
        return regression.residuals(self.model, self.train)

    def metrics(self) -> DataFrame:
        return regression.training_metrics(self.model, self.train)


def run_close_model(bars: DataFrame, split: str = "random",
                    seed: int = features.SPLIT_SEED,
                    fraction: float = features.TRAIN_FRACTION,
                    keep_rows: bool = True) -> ModelRun:
    """Fit the close model on ``bars``.

    ``split`` is ``"random"`` (a seeded draw for every row) or ``"hash"`` (by ticker
    and date, so that all rows of a ticker-day fall on one side). Both give the same
    rows the same side every time. With ``keep_rows`` the drawn rows are
    checkpointed, so scoring and diagnostics read them instead of re-running the
    lag pipeline. Without it (coefficients only) the rows are computed once, by
    the fit.
    """
    if split == "hash":
        drawn = features.train_test_hash_split(series.complete_rows(bars))
    elif split == "random":
        drawn = features.train_test_split(series.complete_rows(bars, features.COPY),
                                          fraction=fraction, seed=seed)
    else:
        raise ValueError(f"unknown split: {split}")
    if keep_rows:
        drawn = materialize(drawn)
    model = regression.fit_close_regression(drawn)
    return ModelRun(model=model, split=drawn)


def export_model_dataset(bars: DataFrame, target: str) -> DataFrame:
    """Write the model's rows as two tables for any learner, and return both together.

    ``training`` and ``test`` under ``target`` have date, ticker, close, is_train and
    the columns of ``features.sparse_features``. The vectors are left out of the result.
    """
    spark = bars.sparkSession
    complete = materialize(series.complete_rows(bars, features.COPY))
    rows = features.sparse_features(complete, features.ticker_index(complete)).select(
        "date", "ticker", "close", "features", "size", "indices", "values", "names",
        features.draws_training(complete).alias("is_train"))
    parts = {"training": F.col("is_train"), "test": ~F.col("is_train")}
    for name, wanted in parts.items():
        rows.where(wanted).write.parquet(f"{target}/{name}")
    return (spark.read.schema(rows.schema).parquet(*[f"{target}/{name}" for name in parts])
            .drop("features"))
