import random

import pytest

from candela.operators import regression, series

from bar_rows import BAR_SCHEMA, d


def _brute_previous_close(rows):
    """Brute-force lag computed in plain Python over the same ordering."""

    def key(r):
        def num(v):
            if v is None:
                return (0, 0.0)
            if v != v:
                return (2, 0.0)
            return (1, v)
        day = (0, d("2000-01-01")) if r[0] is None else (1, r[0])
        return (day, num(r[4]), num(r[1]), num(r[2]), num(r[3]), num(r[5]))

    out = []
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r[6], []).append(r)
    for group in by_ticker.values():
        prev = None
        for r in sorted(group, key=key):
            out.append(tuple(r) + (prev,))
            prev = r[4]
    return out


def _norm(rows):
    def f(v):
        if isinstance(v, float) and v != v:
            return "nan"
        return v
    return sorted((tuple(f(v) for v in r) for r in rows), key=repr)


def test_previous_close_clean(clean_bars):
    got = series.complete_rows(clean_bars).orderBy("ticker", "date").collect()
    assert [r["previous_close"] for r in got] == [11, 12, 14, 21, 23, 51]


def test_lag_first_then_drop(null_bars):
    got = series.complete_rows(null_bars).collect()
    assert [(r["date"], r["previous_close"]) for r in got] == [(d("2024-01-04"), 20.0)]


def test_previous_close_matches_brute_force_on_odd_rows(spark):
    # Made-up rows with repeats, restatements, nulls, NaN and spaced tickers.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        t = rng.choice(["AA", "AA ", "aa", "BB"])
        day = d("2024-01-01").replace(day=1 + rng.randrange(10))
        close = rng.choice([None, float("nan"), 1.0, 2.0, float(rng.randrange(5))])
        row = (day, rng.choice([None, 1.0, 2.0]), 3.0, 0.5, close,
               rng.choice([None, 5, 6]), t)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    rows.extend([rows[0]] * 30)
    # Rows without a ticker or a date form their own groups.
    rows.extend([(None, 1.0, 1.0, 1.0, 7.0, 1, "AA"), (None, 1.0, 1.0, 1.0, 8.0, 1, "AA"),
                 (d("2024-01-03"), 1.0, 1.0, 1.0, 9.0, 1, None),
                 (d("2023-05-03"), 1.0, 1.0, 1.0, 6.0, 1, None)])
    df = spark.createDataFrame(rows, BAR_SCHEMA).repartition(5)
    got = series.with_previous_close(df).collect()
    assert _norm(got) == _norm(_brute_previous_close(rows))


def test_expand_copies_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0)], "k string, n bigint")
    out = series.expand_copies(df, "n", chunk_rows=3, num_partitions=4)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 7, "b": 1}


def _fit_all(complete):
    train = complete.select("date", "ticker", "close", "previous_close")
    return regression.fit_close_regression(train), train


def test_closed_form_fit_matches_fixture(clean_bars):
    complete = series.complete_rows(clean_bars)
    model, train = _fit_all(complete)
    coef = [(r[0], r[1]) for r in model.coefficients().collect()]
    assert [t for t, _ in coef] == ["previous_close", "ticker=AAA", "ticker=BBB", "intercept"]
    assert [c for _, c in coef] == pytest.approx([0.3, -27.4, -19.8, 36.7], abs=1e-6)
    preds = (model.transform(train).orderBy("ticker", "date")
             .select("prediction").collect())
    assert [p[0] for p in preds] == pytest.approx([12.6, 12.9, 13.5, 23.2, 23.8, 52.0], abs=1e-6)
    res = regression.residuals(model, train).orderBy("ticker", "date").collect()
    assert [r["residuals"] for r in res] == pytest.approx([-0.6, 1.1, -0.5, -0.2, 0.2, 0.0],
                                                          abs=1e-6)
    m = regression.training_metrics(model, train).first()
    assert m["total_iterations"] == 0
    assert m["rmse"] == pytest.approx(0.562731, abs=1e-6)
    assert m["r2"] == pytest.approx(0.998339, abs=1e-6)
    assert m["mae"] == pytest.approx(0.433333, abs=1e-6)
    assert m["explained_variance"] == pytest.approx(190.35, abs=1e-6)


def test_untrained_last_ticker_uses_highest_trained_ticker_as_base(clean_bars):
    from pyspark.sql import functions as F

    complete = series.complete_rows(clean_bars)
    rows = complete.select("date", "ticker", "close", "previous_close",
                           (F.col("ticker") != "CCC").alias("is_train"))
    model = regression.fit_close_regression(rows)
    coef = {r[0]: r[1] for r in model.coefficients().collect()}
    # CCC (index 2) has no training rows, so BBB (index 1) is the base.
    base_a = {r["ticker"]: r["a"] for r in model.tickers.collect()}
    assert coef["intercept"] == pytest.approx(base_a["BBB"])
    assert coef["ticker=BBB"] == pytest.approx(0.0, abs=1e-9)
    assert coef["intercept"] + coef["ticker=AAA"] == pytest.approx(base_a["AAA"])
    scored = {r["date"]: r["prediction"] for r in model.transform(
        rows.where("ticker = 'CCC'")).collect()}
    assert scored[d("2024-01-03")] == pytest.approx(
        coef["intercept"] + coef["previous_close"] * 51.0)


def test_hot_group_of_copies_is_expanded_exactly(spark, clean_bars):
    from pyspark.sql import functions as F

    # Made-up hot bar: one AAA bar delivered 250,000 times, beyond one chunk.
    hot = spark.range(250_000).select(
        F.lit(d("2024-01-04")).alias("date"), F.lit(15.0).alias("open"),
        F.lit(16.0).alias("high"), F.lit(14.0).alias("low"), F.lit(15.5).alias("close"),
        F.lit(10).cast("bigint").alias("volume"), F.lit("AAA").alias("ticker"))
    lagged = series.with_previous_close(clean_bars.unionByName(hot))
    got = (lagged.where((F.col("ticker") == "AAA") & (F.col("date") == d("2024-01-04")))
           .groupBy("previous_close").count().collect())
    assert {r["previous_close"]: r["count"] for r in got} == {13.0: 1, 15.5: 249_999}
    assert lagged.count() == 9 + 250_000


def test_one_ticker_model_has_slope_and_intercept_only(spark):
    rows = [(d("2024-01-0%d" % i), 1.0, 1.0, 1.0, float(c), 1, "X")
            for i, c in enumerate([10, 12, 11, 13, 12], start=1)]
    complete = series.complete_rows(spark.createDataFrame(rows, BAR_SCHEMA))
    model, _ = _fit_all(complete)
    coef = [(r[0], r[1]) for r in model.coefficients().collect()]
    assert [t for t, _ in coef] == ["previous_close", "intercept"]
    # Least squares of (12, 11, 13, 12) on (10, 12, 11, 13).
    xs, ys = [10, 12, 11, 13], [12, 11, 13, 12]
    mx, my = sum(xs) / 4, sum(ys) / 4
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert coef[0][1] == pytest.approx(b) and coef[1][1] == pytest.approx(my - b * mx)
