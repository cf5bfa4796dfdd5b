"""Sparse feature vectors, the random split, and tables that change as a whole."""

import datetime as dt
import os

import pytest

from bar_rows import BAR_SCHEMA
from candela.plans import jobs, upsert
from candela.plans.model_run import export_model_dataset
from candela.sources import tables
from candela.sources.versioned import VersionedTable


def _copies(spark, count):
    row = (dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, "A")
    return spark.createDataFrame([row], BAR_SCHEMA).join(spark.range(count).drop("id"))


@pytest.mark.parametrize("days,size", [(0, 0), (1, 0), (4, 1)])
def test_export_with_at_most_one_ticker(spark, scratch_dir, days, size):
    rows = [(dt.date(2020, 1, day + 1), 1.0, 1.0, 1.0, float(day), 1, "A") for day in range(days)]
    found = export_model_dataset(spark.createDataFrame(rows, BAR_SCHEMA), scratch_dir).collect()
    assert len(found) == max(0, days - 1) and {row["size"] for row in found} == {size} - {0}
    assert sorted(row["values"] for row in found) == [[], [1.0], [2.0]][:len(found)]


def test_a_table_keeps_its_rows_until_a_change_is_complete(spark, scratch_dir, monkeypatch):
    """The job stops between writing the changed months and publishing them."""
    bar = lambda month, close, ticker="A": (dt.date(2020, month, 2), 1.0, 1.0, 1.0, close, 1, ticker)
    upsert.write_bars_table(
        spark.createDataFrame([bar(1, 1.0), bar(2, 1.0)], BAR_SCHEMA), scratch_dir)
    closes = lambda: sorted((row["date"].month, row["ticker"], row["close"])
                            for row in upsert.read_bars_table(spark, scratch_dir).collect())
    before = closes()
    change = spark.createDataFrame([bar(2, 5.0), bar(3, 5.0, "B")], BAR_SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_bars_table(spark, scratch_dir, change)
    assert closes() == before == [(1, "A", 1.0), (2, "A", 1.0)]
    upsert.upsert_bars_table(spark, scratch_dir, change)
    assert closes() == [(1, "A", 1.0), (2, "A", 5.0), (3, "B", 5.0)]


def test_of_two_changes_at_a_time_one_fails(spark, scratch_dir):
    rows = spark.createDataFrame([("x", 1)], "part string, n int")
    table = VersionedTable(spark, scratch_dir, "part")
    table.replace_parts(rows)
    with pytest.raises(RuntimeError, match="run this one again"):
        table._commit(1, {"schema": None, "parts": {}})
    assert [tuple(row) for row in table.read().collect()] == [(1,)]
    assert table.read(["y"]).collect() == []


def test_history_is_the_same_after_the_second_delivery_is_loaded_again(spark, tables_root, scratch_dir):
    folder = os.path.join(tables_root, "sf0.001")
    first = jobs.landed_history_load(spark, folder, scratch_dir).collect()
    again = jobs.landed_csv.accepted_bars(
        jobs.landed_csv.parse_landed(tables.read_bar_resends(spark, folder)))
    upsert.load_delivery(spark, f"{scratch_dir}/history", again)
    second = upsert.read_bars_table(spark, f"{scratch_dir}/history").collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    assert spark.read.parquet(f"{scratch_dir}/rejects/*").columns == ["path", "line_no", "text", "reason"]
