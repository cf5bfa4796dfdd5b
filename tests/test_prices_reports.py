import math

import pytest

from candela.operators import prices, reports

from bar_rows import BAR_SCHEMA, d


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_average_price_rounds_half_up(clean_bars):
    got = _col(prices.with_average_price(clean_bars), "average_price")
    assert got == [10.5, 11.5, 13.0, 14.0, 20.5, 22.0, 23.5, 50.63, 51.5]


def test_average_price_just_below_half_a_cent_rounds_down(spark):
    rows = [(d("2024-01-02"), p, p, p, p, 1, "X") for p in (0.0149999999999, 0.015, -0.015)]
    got = _col(prices.with_average_price(spark.createDataFrame(rows, BAR_SCHEMA)), "average_price")
    assert got == [0.01, 0.02, -0.02]


def test_traded_value_uses_unrounded_mean(clean_bars):
    got = _col(prices.with_traded_value(clean_bars), "average_return")
    assert got == [1050, 2300, 3900, 1400, 2050, 4400, 2350, 4050, 2575]


def test_null_price_is_not_skipped(null_bars):
    assert _col(prices.with_average_price(null_bars), "average_price") == [
        10, None, 30, None, 50, 60]
    assert _col(prices.with_traded_value(null_bars), "average_return") == [
        10000, None, 30000, None, 50000, None]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(d("2024-01-02"), float("nan"), 1.0, 1.0, 2.0, 10, "X")],
                               "date date, open double, high double, low double, "
                               "close double, volume bigint, ticker string")
    row = prices.with_traded_value(prices.with_close_turnover(df).withColumnRenamed(
        "stock_name", "ticker")).first()
    assert row["average_return"] is None
    assert row["average_trade"] == 20.0


def test_close_turnover_and_ranking(clean_bars):
    got = _col(prices.with_close_turnover(clean_bars), "average_trade")
    assert got == [1100, 2400, 4200, 1300, 2100, 4600, 2400, 4080, 2600]
    ranked = prices.bars_by_turnover(clean_bars).collect()
    assert ranked[0]["average_trade"] == 4600 and ranked[0]["stock_name"] == "BBB"
    assert ranked[-1]["average_trade"] == 1100


def test_ticker_daily_report_is_sorted(clean_bars):
    rows = prices.ticker_daily_traded_value(clean_bars).collect()
    keys = [(r["date"], r["ticker"]) for r in rows]
    assert keys == sorted(keys)
    assert rows[0]["average_return"] == 1050


def test_daily_total_is_a_sum(clean_bars, null_bars):
    got = _col(reports.daily_total_traded_value(clean_bars), "days_avg_trade")
    assert got == [1050, 4350, 12350, 6325]
    nulls = _col(reports.daily_total_traded_value(null_bars), "days_avg_trade")
    assert nulls == [10000, None, 30000, None, 50000, None]


def test_ticker_totals_and_means(spark, clean_bars, null_bars):
    totals = [(r[0], r[1]) for r in reports.ticker_total_turnover(clean_bars).collect()]
    assert totals == [("BBB", 9100), ("AAA", 9000), ("CCC", 6680)]
    means = {r[0]: r[1] for r in reports.ticker_mean_turnover(clean_bars).collect()}
    assert means == {"CCC": 3.34, "BBB": 3.03, "AAA": 2.25}
    assert reports.ticker_mean_turnover(null_bars).first()[1] == 22.0
    assert reports.ticker_total_turnover(null_bars).first()[1] == 110000
    best = reports.most_traded_stock(spark, clean_bars).collect()
    assert [(r[0], r[1]) for r in best] == [("CCC", 3.34)]


def test_annual_volatility(clean_bars, null_bars):
    rows = [(r[0], r[1], r[2]) for r in reports.annual_volatility(clean_bars).collect()]
    assert rows[:4] == [("AAA", "2024", pytest.approx(2500)), ("BBB", "2024", pytest.approx(2050)),
                        ("CCC", "2024", pytest.approx(1475)), ("AAA", "2023", pytest.approx(1250))]
    assert rows[4] == ("BBB", "2023", None)
    top = reports.most_volatile_stock_year(clean_bars).collect()
    assert [(r[0], r[1]) for r in top] == [("AAA", "2024")]
    single = reports.annual_volatility(null_bars).first()[2]
    assert single == pytest.approx(math.sqrt(3) * 20000, rel=1e-12)


def test_ties_go_to_smallest_ticker(spark):
    rows = [(d("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 10, t) for t in ("ZZ", "MM", "AA")]
    df = spark.createDataFrame(rows, "date date, open double, high double, low double, "
                                     "close double, volume bigint, ticker string")
    assert reports.most_traded_stock(spark, df).first()[0] == "AA"
    assert reports.most_volatile_stock_year(df).first()[0] == "AA"


def test_report_card_and_answers(spark, clean_bars):
    card = {r["ticker"]: r for r in reports.ticker_report_card(clean_bars).collect()}
    assert card["AAA"]["bars"] == 4
    assert card["AAA"]["first_date"] == d("2023-12-28")
    assert card["AAA"]["avg_trade_by_stock"] == 9000
    assert card["CCC"]["BestTradedStockReduced1000"] == 3.34
    assert card["AAA"]["max_annual_std_deviation"] == pytest.approx(2500)
    assert card["CCC"]["max_annual_std_deviation"] == pytest.approx(1475)
    ans = reports.stock_answers(clean_bars).collect()
    assert len(ans) == 1
    assert ans[0]["best_ticker"] == "CCC" and ans[0]["volatile_ticker"] == "AAA"
    assert ans[0]["volatile_year"] == "2024"


def test_year_totals(clean_bars):
    rows = {(r[0], r[1]): (r[2], r[3])
            for r in reports.ticker_year_traded_value(clean_bars).collect()}
    assert rows[("AAA", "2023")] == (2, 3350)
    assert rows[("CCC", "2024")] == (2, 6625)


def test_volume_above_two_to_the_31(spark):
    rows = [(d("2024-01-02"), 2.0, 2.0, 2.0, 2.0, 3_000_000_000, "BIG"),
            (d("2024-01-03"), 2.0, 2.0, 2.0, 2.0, 5_000_000_000, "BIG")]
    df = spark.createDataFrame(rows, "date date, open double, high double, low double, "
                                     "close double, volume bigint, ticker string")
    assert [r[1] for r in reports.daily_total_traded_value(df).collect()] == [6e9, 1e10]
    assert reports.ticker_mean_turnover(df).first()[1] == 8000000.0


def test_average_of_prices_beyond_the_decimal_type(spark):
    bars = spark.createDataFrame([(d("2024-01-02"), 1e21, 1e21, 1e21, 1e21, 1, "BIG"),
                                  (d("2024-01-02"), 1e21, None, 1e21, 1e21, 1, "GAP")], BAR_SCHEMA)
    got = {r["ticker"]: r["average_price"] for r in prices.with_average_price(bars).collect()}
    assert got == {"BIG": 1e21, "GAP": None}
