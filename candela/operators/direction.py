"""Model of whether a stock's next close will be higher, from its last daily returns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = 5
FEATURES = [f"x{lag}" for lag in range(1, LAGS + 1)]


def direction_samples(returns: DataFrame) -> DataFrame:
    """(ticker, date, rose, x1 to x5) of each return with five returns before it.

    ``x1`` is the latest of them. A ticker has one return per date, which bounds its window.
    """
    before = Window.partitionBy("ticker").orderBy("date")
    return returns.select(
        "ticker", "date", (F.col("daily_return") > 0).alias("rose"),
        *[F.lag("daily_return", lag).over(before).alias(name)
          for lag, name in enumerate(FEATURES, 1)]).where(F.col(FEATURES[-1]).isNotNull())


@dataclass
class DirectionModel:
    """A fitted logistic regression, and the share of its training samples that rose.

    ``fitted`` and ``share`` are None without training samples.
    """

    fitted: LogisticRegressionModel | None
    share: float | None

    def weights(self) -> list[tuple[str, float]]:
        if self.fitted is None:
            return []
        return [("intercept", float(self.fitted.intercept)),
                *zip(FEATURES, map(float, self.fitted.coefficients), strict=True)]

    def score(self, samples: DataFrame) -> DataFrame:
        """``samples`` with the ``probability`` of a rise; null without a fitted model."""
        weights = dict(self.weights())
        if not weights:
            return samples.withColumn("probability", F.lit(None).cast("double"))
        total = F.lit(weights["intercept"])
        for name in FEATURES:
            total = total + F.lit(weights[name]) * F.col(name)
        return samples.withColumn("probability", 1 / (1 + F.exp(-total)))


def fit_direction(samples: DataFrame) -> DirectionModel:
    """The weights that make the outcomes of ``samples`` likeliest, without penalty."""
    found = samples.agg(F.avg(F.col("rose").cast("double")).alias("share")).first()
    if found["share"] is None:
        return DirectionModel(None, None)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        samples.withColumn("label", F.col("rose").cast("double"))).select("label", "features")
    fitted = LogisticRegression(regParam=0.0, tol=1e-14, maxIter=500).fit(rows)
    return DirectionModel(fitted, found["share"])


def direction_metrics(scored: DataFrame, share: float | None) -> DataFrame:
    """One row: accuracy and log loss of the model, and of always giving ``share``.

    All are null without scored samples or without a model.
    """
    always = F.lit(share).cast("double")
    right = lambda chance: F.avg((F.col("rose") == (chance >= 0.5)).cast("double"))
    loss = lambda chance: -F.avg(F.log(F.greatest(
        F.when(F.col("rose"), chance).otherwise(1 - chance), F.lit(1e-15))))
    model = F.col("probability")
    known = scored.where(model.isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("samples"), right(model).alias("accuracy"),
        loss(model).alias("log_loss"), right(always).alias("share_accuracy"),
        loss(always).alias("share_log_loss"))
