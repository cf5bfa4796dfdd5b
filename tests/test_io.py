"""Sinks, landed CSV parsing and inferred CSV scans."""

import os

import pytest

from candela.operators import prices, reports
from candela.plans import jobs
from candela.sources import csv_files, landed_csv, sinks

from bar_rows import d


def _files(folder):
    return sorted(os.listdir(folder))


def test_single_parquet_file_round_trip(spark, clean_bars, scratch_dir):
    report = reports.daily_total_traded_value(clean_bars)
    target = os.path.join(scratch_dir, "stocks.parquet")
    sinks.write_single_file(report, target, "parquet", sort_by=["date"])
    assert os.path.isfile(target)
    assert [f for f in _files(scratch_dir) if not f.startswith(".")] == ["stocks.parquet"]
    back = spark.read.parquet(target).collect()
    assert [r["days_avg_trade"] for r in back] == [1050, 4350, 12350, 6325]
    with pytest.raises(FileExistsError):
        sinks.write_single_file(report, target, "parquet", sort_by=["date"])
    sinks.write_single_file(report.limit(1), target, "parquet", sort_by=["date"],
                            overwrite=True)
    assert spark.read.parquet(target).count() == 1
    assert [f for f in _files(scratch_dir) if not f.startswith(".")] == ["stocks.parquet"]


def test_single_csv_file_has_no_header_and_is_sorted(spark, clean_bars, scratch_dir):
    report = reports.daily_total_traded_value(clean_bars.repartition(4))
    target = os.path.join(scratch_dir, "stocks.csv")
    sinks.write_single_file(report, target, "csv", sort_by=["date"])
    with open(target) as fh:
        lines = fh.read().splitlines()
    assert lines == ["2023-12-28,1050.0", "2023-12-29,4350.0", "2024-01-02,12350.0",
                     "2024-01-03,6325.0"]


def test_csv_folder_keeps_spaces_and_replaces_contents(spark, scratch_dir):
    rows = [(d("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 10, " AB "),
            (d("2024-01-03"), None, 1.0, 1.0, 1.0, 10, "CD")]
    df = spark.createDataFrame(rows, "date date, open double, high double, low double, "
                                     "close double, volume bigint, ticker string")
    target = os.path.join(scratch_dir, "daily")
    sinks.write_csv_folder(prices.ticker_daily_traded_value(df), target)
    sinks.write_csv_folder(prices.ticker_daily_traded_value(df).limit(1), target)
    back = sinks.read_csv_folder(spark, target,
                                 "date date, average_return double, ticker string").collect()
    assert [(r[0], r[1], r[2]) for r in back] == [(d("2024-01-02"), 10.0, " AB ")]
    for name in _files(target):
        if name.endswith(".csv"):
            with open(os.path.join(target, name)) as fh:
                assert fh.readline().strip() == "date,average_return,ticker"


def _lines(spark, files):
    rows = [(path, i + 1, text) for path, texts in files.items()
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no bigint, text string")


# Made-up landed files: three layouts, a byte-order mark, carriage returns,
# blank lines, a repeated header, bad dates and numbers, and a file whose
# close column is called "last".
LANDED = {
    "a.csv": ["\ufeffdate,open,high,low,close,volume,ticker\r",
              "2024-01-02,1.5,2,1,1.75,100,AB\r",
              "\r",
              "Date, Open,High,Low,Close,Volume,Ticker\r",
              "2024-02-30,1,1,1,1,1,AB\r",
              "2024-01-03, NA ,2,1,null,,AB\r",
              "2024-01-04,$1,2,1,1,1,AB\r",
              "2024-01-05,1,2,1,1,1.5,AB\r",
              "2024-01-08,1,2,1,1,1,\r",
              "2024-01-09,1,2,1\r"],
    "b.csv": ["Ticker,DATE,open,high,low,close,volume",
              "cd,01/31/2024,3,4,2,3,99999999999",
              "cd,20240201,3,4,2,3,-5",
              "cd,20240231,3,4,2,3,5",
              "cd,2024-02-02,N/A,4,2,3,5"],
    "c.csv": ["date,ticker,last,open,high,low,volume,currency",
              "2024-01-02,EF,1,1,1,1,1,USD"],
}


def test_landed_csv_binds_by_header_and_classifies(spark):
    parsed = landed_csv.parse_lines(_lines(spark, LANDED))
    got = {(r["path"], r["line_no"]): r for r in parsed.collect()}
    assert (("a.csv", 3) not in got) and (("a.csv", 4) not in got)
    ok = got[("a.csv", 2)]
    assert ok["reason"] is None and ok["date"] == d("2024-01-02")
    assert (ok["open"], ok["close"], ok["volume"], ok["ticker"]) == (1.5, 1.75, 100, "AB")
    nulls = got[("a.csv", 6)]
    assert nulls["reason"] is None and nulls["open"] is None and nulls["close"] is None
    assert nulls["volume"] is None
    reasons = {k: r["reason"] for k, r in got.items()}
    assert reasons[("a.csv", 5)] == "bad_date"
    assert reasons[("a.csv", 7)] == "bad_number"
    assert reasons[("a.csv", 8)] == "bad_number"
    assert reasons[("a.csv", 9)] == "empty_ticker"
    assert reasons[("a.csv", 10)] == "field_count"
    assert reasons[("b.csv", 2)] is None and got[("b.csv", 2)]["date"] == d("2024-01-31")
    assert got[("b.csv", 2)]["ticker"] == "cd"
    assert reasons[("b.csv", 3)] is None and got[("b.csv", 3)]["volume"] == -5
    assert reasons[("b.csv", 4)] == "bad_date"
    assert reasons[("b.csv", 5)] == "bad_number"
    assert reasons[("c.csv", 2)] == "missing_column"
    rejects = landed_csv.rejected_lines(parsed).collect()
    assert {r["text"] for r in rejects if r["line_no"] == 10} == {"2024-01-09,1,2,1\r"}
    assert landed_csv.accepted_bars(parsed).count() == 4


def test_landed_files_read_with_inferred_types(spark, scratch_dir):
    files = {"x.csv": ["date,open,high,low,close,volume,ticker"]
             + [f"2024-01-{i:02d},1.5,2,1,1.75,{i},AB" for i in range(2, 9)],
             "y.csv": ["ticker,date,close,open,high,low,volume"]
             + [f"CD,2024-02-{i:02d},3.5,3,4,2,{i}" for i in range(1, 6)]}
    target = os.path.join(scratch_dir, "files")
    df = csv_files.read_landed_inferred(spark, _lines(spark, files), target)
    types = dict(df.dtypes)
    assert types["volume"] == "int" and types["close"] == "double"
    rows = {(r["path"], r["volume"]): r for r in df.collect()}
    assert len(rows) == 12
    assert rows[("y.csv", 3)]["ticker"] == "CD" and rows[("y.csv", 3)]["close"] == 3.5


def test_seventy_header_layouts_keep_every_value_as_written(spark, scratch_dir):
    files = {f"f{i}.csv": [f"Ticker,extra{i},date", f"AB, {i}.50 ,20240103", "CD,NA"]
             for i in range(70)}
    files["f0.csv"][1] = "AB,0.50,2024-01-02 00:00"
    df = csv_files.read_landed_inferred(spark, _lines(spark, files),
                                        os.path.join(scratch_dir, "files"))
    assert len(df.columns) == 73
    rows = {(r["path"], r["Ticker"]): r for r in df.collect()}
    assert len(rows) == 140
    assert rows[("f0.csv", "AB")]["date"] == "2024-01-02 00:00"
    assert rows[("f9.csv", "AB")]["date"] == "20240103"
    assert rows[("f9.csv", "AB")]["extra9"] == " 9.50 " and rows[("f9.csv", "AB")]["extra8"] is None


def test_value_report_respects_overwrite(spark, tables_root, scratch_dir):
    folder, target = os.path.join(tables_root, "sf0.001"), os.path.join(scratch_dir, "report")
    first = jobs.csv_daily_value_report(spark, folder, target).collect()
    with pytest.raises(FileExistsError):
        jobs.csv_daily_value_report(spark, folder, target)
    assert jobs.csv_daily_value_report(spark, folder, target, overwrite=True).collect() == first
    other = os.path.join(scratch_dir, "other")
    os.makedirs(other)
    with open(os.path.join(other, "stocks.csv"), "w") as file:
        file.write("kept")
    with pytest.raises(FileExistsError):
        jobs.csv_daily_value_report(spark, folder, other)
    assert os.listdir(other) == ["stocks.csv"]


def test_layouts_with_conflicting_inferred_types_union_as_text(spark, scratch_dir):
    files = {"p.csv": ["date,open,high,low,close,volume,ticker",
                       "2024-01-02,1,1,1,1,5,AB"],
             "q.csv": ["ticker,date,open,high,low,close,volume",
                       "CD,20240103,1,1,1,1,6"]}
    df = csv_files.read_landed_inferred(spark, _lines(spark, files),
                                        os.path.join(scratch_dir, "files"))
    assert dict(df.dtypes)["date"] == "string"
    assert sorted(r["date"] for r in df.collect()) == ["2024-01-02", "20240103"]


def test_command_line_runs_a_job_and_saves_it(spark, tables_root, scratch_dir):
    from candela.__main__ import main

    out = os.path.join(scratch_dir, "report.parquet")
    main(["daily_total_traded_value", os.path.join(tables_root, "sf0.001"),
          "--show", "0", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_reports_over_a_csv_read_with_inferred_types(spark, scratch_dir):
    from candela.operators import reports, series

    # Made-up bars written as a CSV file with a header, then read back the way
    # the reports load their input: header plus inferred column types.
    path = os.path.join(scratch_dir, "stock_prices.csv")
    with open(path, "w") as fh:
        fh.write("date,open,high,low,close,volume,ticker\n")
        fh.write("2023-12-28,10.00,12.00,9.00,11.00,100,AAA\n")
        fh.write("2023-12-29,11.00,13.00,10.00,12.00,200,AAA\n")
        fh.write("2024-01-02,12.00,15.00,11.00,14.00,300,AAA\n")
        fh.write("2024-01-02,50.50,52.00,49.00,51.00,80,CCC\n")
        fh.write("2024-01-03,51.00,53.00,50.00,52.00,50,CCC\n")
    bars = csv_files.read_csv_inferred(spark, path)
    daily = [r[1] for r in reports.daily_total_traded_value(bars).collect()]
    assert daily == [1050, 2300, 3900 + 4050, 2575]
    assert reports.most_traded_stock(spark, bars).first()[0] == "CCC"
    top = reports.most_volatile_stock_year(bars).first()
    assert (top[0], top[1]) == ("CCC", "2024") and top[2] == pytest.approx(1475)
    lagged = series.complete_rows(bars).orderBy("ticker", "date").collect()
    assert [r["previous_close"] for r in lagged] == [11.0, 12.0, 51.0]


def test_single_file_of_an_empty_report(spark, scratch_dir):
    empty = spark.createDataFrame([], "date date, days_avg_trade double")
    for fmt in ("parquet", "csv"):
        target = os.path.join(scratch_dir, f"empty.{fmt}")
        sinks.write_single_file(empty, target, fmt, sort_by=["date"])
        assert os.path.isfile(target)
    assert spark.read.parquet(os.path.join(scratch_dir, "empty.parquet")).count() == 0
