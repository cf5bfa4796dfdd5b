"""Plan shape guards: scans, shuffles and reuse of the heavier operators."""

import os

from candela.operators import quality, reports, series
from candela.sources import tables


def _final_plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_previous_close_scans_once_and_reuses_its_shuffles(spark, tables_root):
    bars = tables.read_bars(spark, os.path.join(tables_root, "sf0.001"))
    plan = _final_plan(series.with_previous_close(bars))
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    # No shuffle keyed by the ticker alone, which would put a whole ticker in
    # one task.
    assert "hashpartitioning(ticker#" not in plan


def test_validation_quarantine_scans_twice_at_most(spark, tables_root):
    bars = tables.read_bars(spark, os.path.join(tables_root, "sf0.001"))
    plan = _final_plan(quality.quarantine_rows(bars))
    assert plan.count("FileScan") <= 2


def test_reports_prune_columns_and_combine_map_side(spark, tables_root):
    bars = tables.read_bars(spark, os.path.join(tables_root, "sf0.001"))
    df = reports.ticker_total_turnover(bars)
    plan = _final_plan(df)
    assert "ReadSchema: struct<close:double,volume:bigint,ticker:string>" in plan
    assert "partial_sum" in plan
