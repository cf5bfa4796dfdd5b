"""The model run on the shared bar table: split shares and the refit law."""

import os

import pytest
from pyspark.sql import functions as F

from candela.operators import regression
from candela.plans import jobs
from candela.plans.model_run import run_close_model
from candela.sources import tables


@pytest.fixture(scope="module")
def bars(spark, tables_root):
    return tables.read_bars(spark, os.path.join(tables_root, "sf0.01"))


def test_random_split_share_and_refit_law(spark, bars):
    run = run_close_model(bars, split="random")
    total = run.split.count()
    held_out = run.predictions()
    share = held_out.count() / total
    assert total >= 10_000 and abs(share - 0.3) <= 0.02
    # Refitting on the complete rows minus the scored rows gives the same model.
    refit = regression.fit_close_regression(run.train.drop("is_train"), train_col=None)
    again = refit.transform(run.test).select("date", "ticker", "close", "previous_close",
                                             F.col("prediction").alias("p2"))
    both = held_out.join(again, ["date", "ticker", "close", "previous_close"])
    worst = both.agg(F.max(F.abs(F.col("prediction") - F.col("p2")))).first()[0]
    assert worst is not None and worst < 1e-6


def test_training_residuals_sum_to_zero_per_ticker(spark, bars):
    run = run_close_model(bars, split="hash")
    sums = run.residuals().groupBy("ticker").agg(F.sum("residuals").alias("s"),
                                                 F.count(F.lit(1)).alias("n"))
    assert sums.where(F.abs(F.col("s")) > 1e-6 * F.col("n") * 1000).count() == 0
    scored = run.model.transform(run.train).withColumn(
        "e", F.col("close") - F.col("prediction"))
    dot, scale = scored.agg(F.sum(F.col("e") * F.col("previous_close")),
                            F.sum(F.abs(F.col("e") * F.col("previous_close")))).first()
    assert abs(dot) <= 1e-9 * scale


def test_daily_totals_add_up_to_all_traded_value(spark, bars):
    from candela.operators import prices, reports

    total = prices.with_traded_value(bars).agg(F.sum("average_return")).first()[0]
    daily = reports.daily_total_traded_value(bars.repartition(7)).agg(
        F.sum("days_avg_trade")).first()[0]
    assert daily == pytest.approx(total, rel=1e-12)


def test_model_run_reports_and_saved_model_scores_the_same(spark, tables_root, scratch_dir):
    folder = os.path.join(tables_root, "sf0.001")
    target = os.path.join(scratch_dir, "run")
    scored = jobs.close_model_run(spark, folder, target)
    model = regression.CloseRegressionModel.load(spark, f"{target}/model")
    terms = {r["term"]: r["coefficient"] for r in
             spark.read.parquet(f"{target}/coefficients").collect()}
    assert terms["previous_close"] == model.slope and terms["intercept"] == model.intercept
    metrics = spark.read.parquet(f"{target}/metrics").first()
    assert metrics["rmse"] > 0 and 0 < metrics["r2"] <= 1 and scored.count() > 0
    rounded = lambda rows: sorted(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)
    path = os.path.join(scratch_dir, "model")
    jobs.close_regression_fit(spark, folder, path)
    for job in (jobs.close_prediction, jobs.training_residuals, jobs.training_metrics):
        fitted, loaded = job(spark, folder).collect(), job(spark, folder, path).collect()
        assert rounded(loaded) == rounded(fitted)
