"""Feed operators, the in-place bar upsert, and bar validation."""

import math
import os
import pathlib
from collections import Counter
from datetime import datetime, timezone

from candela.operators import feed, quality
from candela.plans import upsert

from bar_rows import BAR_SCHEMA, d

FEED_SCHEMA = ("update_id bigint, received_at timestamp, ticker string, date date, "
               "open double, high double, low double, close double, volume bigint")


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Made-up feed rows: a redelivered id, a placeholder, a tie on received_at
# broken by update_id, a correction arriving after its day, and a lower-case
# ticker with a trailing space.
FEED = [
    (10, ts("2024-07-16 14:00:00"), "AB", d("2024-07-16"), 1.0, 2.0, 0.5, 1.5, 100),
    (10, ts("2024-07-16 14:00:00"), "AB", d("2024-07-16"), 1.0, 2.0, 0.5, 1.5, 100),
    (11, ts("2024-07-16 13:00:00"), "AB", d("2024-07-16"), None, None, None, None, 0),
    (12, ts("2024-07-16 15:00:00"), "ab ", d("2024-07-16"), 1.0, 2.0, 0.5, 1.75, 150),
    (13, ts("2024-07-16 15:00:00"), "AB", d("2024-07-16"), 1.0, 2.0, 0.5, 1.8, 160),
    (14, ts("2024-07-19 23:59:59"), "CD", d("2024-07-18"), 3.0, 3.0, 3.0, 3.0, 10),
    (15, ts("2024-07-18 23:59:59"), "CD", d("2024-07-18"), 4.0, 4.0, 4.0, 4.0, 20),
]


def test_redelivery_dedup_keeps_one_row_per_id(spark):
    df = spark.createDataFrame(FEED, FEED_SCHEMA)
    got = feed.feed_redelivery_dedup(df).collect()
    assert sorted(r["update_id"] for r in got) == [10, 11, 12, 13, 14, 15]


def test_latest_bar_wins_and_ties_go_to_greater_id(spark):
    df = spark.createDataFrame(FEED, FEED_SCHEMA)
    got = {(r["ticker"], r["date"]): r for r in feed.latest_bars(df).collect()}
    assert set(got) == {("AB", d("2024-07-16")), ("CD", d("2024-07-18"))}
    assert got[("AB", d("2024-07-16"))]["update_id"] == 13
    assert got[("CD", d("2024-07-18"))]["update_id"] == 14


def test_late_corrections_use_the_utc_day(spark):
    df = spark.createDataFrame(FEED, FEED_SCHEMA)
    got = [(r["update_id"], r["ticker"], r["days_late"])
           for r in feed.feed_late_corrections(df).collect()]
    assert got == [(14, "CD", 1)]


def test_upsert_replaces_restated_days_in_place_and_is_repeatable(spark, scratch_dir):
    bars = spark.createDataFrame([
        (d("2024-07-16"), 9.0, 9.0, 9.0, 9.0, 1, "ab"),
        (d("2024-07-16"), 9.0, 9.0, 9.0, 9.0, 1, "ab"),
        (d("2024-07-15"), 8.0, 8.0, 8.0, 8.0, 1, "AB"),
        (d("2024-07-15"), 8.0, 8.0, 8.0, 8.0, 1, "AB"),
    ], BAR_SCHEMA)
    table = os.path.join(scratch_dir, "bars")
    upsert.write_bars_table(bars.union(spark.createDataFrame(
        [(d("2023-01-02"), 7.0, 7.0, 7.0, 7.0, 1, "AB")], BAR_SCHEMA)), table)
    old_files = {path: path.stat().st_mtime_ns
                 for path in pathlib.Path(table).rglob("month=2023-01/*")}
    assert old_files
    current = feed.latest_bars(spark.createDataFrame(FEED, FEED_SCHEMA))
    upsert.upsert_bars_table(spark, table, current)
    first = sorted(tuple(r) for r in upsert.read_bars_table(spark, table).collect())
    assert Counter((r[6], r[0]) for r in first) == {
        ("AB", d("2023-01-02")): 1, ("AB", d("2024-07-15")): 2, ("AB", d("2024-07-16")): 1,
        ("CD", d("2024-07-18")): 1}
    upsert.upsert_bars_table(spark, table, current)
    assert sorted(tuple(r) for r in upsert.read_bars_table(spark, table).collect()) == first
    # Files of months without feed bars stay as they were.
    assert old_files == {path: path.stat().st_mtime_ns
                         for path in pathlib.Path(table).rglob("month=2023-01/*")}


def _brute_quality(rows):
    """Rule counts computed row by row in plain Python."""
    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    counts = Counter()
    copies = Counter(key(r) for r in rows)
    versions = Counter()
    for k in copies:
        versions[(k[6], k[0])] += 1
    for r in rows:
        date, o, h, lo, c, v, t = r
        prices = [o, h, lo, c]
        if any(missing(p) for p in prices):
            counts["null_price"] += 1
        if v is None:
            counts["null_volume"] += 1
        if v is not None and v < 0:
            counts["negative_volume"] += 1
        if any(not missing(p) and p <= 0 for p in prices):
            counts["nonpositive_price"] += 1
        if None not in prices:
            # NaN is larger than any number.
            o, h, lo, c = ((p != p, 0 if p != p else p) for p in prices)
            counts["inverted_range"] += h < lo or not lo <= o <= h or not lo <= c <= h
        if date.weekday() >= 5:
            counts["weekend_date"] += 1
        if t != t.strip(" ").upper():
            counts["untidy_ticker"] += 1
        if versions[(t, date)] >= 2:
            counts["conflicting_key"] += 1
    counts["repeated_row"] = sum(n - 1 for n in copies.values())
    return {rule: counts[rule] for rule in quality.RULES}


ODD_BARS = [
    # Made-up bars covering every rule, with copies and a restated day.
    (d("2024-01-06"), 1.0, 2.0, 0.5, 1.5, 10, "AB"),
    (d("2024-01-06"), 1.0, 2.0, 0.5, 1.5, 10, "AB"),
    (d("2024-01-06"), 1.0, 2.0, 0.5, 1.5, 10, "AB"),
    (d("2024-01-06"), 1.0, 2.0, 0.5, 1.6, 10, "AB"),
    (d("2024-01-08"), float("nan"), 2.0, 0.5, 1.5, None, "ab "),
    (d("2024-01-08"), float("nan"), 2.0, 0.5, 1.5, None, "ab "),
    (d("2024-01-09"), 0.0, 2.0, 3.0, 1.5, -4, "CD"),
    (d("2024-01-10"), 5.0, 2.0, 0.5, 1.5, 7, "CD"),
    (d("2024-01-11"), None, None, None, None, 7, "CD"),
]


def test_rule_counts_match_brute_force_and_quarantine(spark):
    df = spark.createDataFrame(ODD_BARS, BAR_SCHEMA).repartition(3)
    counts = {r["rule"]: r["bad_rows"] for r in quality.bar_rule_counts(df).collect()}
    assert counts == _brute_quality(ODD_BARS)
    quarantine = quality.quarantine_rows(df)
    from_q = {r["rule"]: r["bad_rows"]
              for r in quality.rule_counts_from_quarantine(quarantine).collect()}
    assert from_q == counts
    assert len(from_q) == 9


def test_duplicate_keys(spark):
    df = spark.createDataFrame(ODD_BARS, BAR_SCHEMA)
    got = {(r["ticker"], r["date"]): (r["rows"], r["versions"])
           for r in quality.duplicate_bar_keys(df).collect()}
    assert got == {("AB", d("2024-01-06")): (4, 2), ("ab ", d("2024-01-08")): (2, 1)}


def test_latest_bars_and_merge_match_brute_force(spark):
    import random

    # Made-up random feed with redeliveries, placeholders, ties on
    # received_at and tickers differing only in case or spaces.
    rng = random.Random(5)
    feed_rows = []
    for uid in range(300):
        t = rng.choice(["AB", "ab", " AB", "CD", "cd "])
        day = d("2024-07-16").replace(day=16 + rng.randrange(4))
        at = ts(f"2024-07-{16 + rng.randrange(8):02d} 1{rng.randrange(3)}:00:00")
        prices = (None,) * 4 if rng.random() < 0.1 else tuple(
            float(rng.randrange(1, 9)) for _ in range(4))
        row = (uid, at, t, day) + prices + (rng.randrange(100),)
        feed_rows.append(row)
        if rng.random() < 0.2:
            feed_rows.append(row)
    best = {}
    for r in feed_rows:
        if all(p is None for p in r[4:8]):
            continue
        key = (r[2].strip().upper(), r[3])
        if key not in best or (r[1], r[0]) > (best[key][1], best[key][0]):
            best[key] = r
    df = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    got = {(r["ticker"], r["date"]): r["update_id"] for r in feed.latest_bars(df).collect()}
    assert got == {k: v[0] for k, v in best.items()}

    bar_rows = [(d("2024-07-16").replace(day=15 + i % 6), 1.0, 1.0, 1.0, 1.0, i, t)
                for i, t in enumerate(["AB", "ab ", "CD", "EF", "AB", "cd"] * 3)]
    bars = spark.createDataFrame(bar_rows, BAR_SCHEMA)
    merged = feed.merge_current_bars(bars, feed.latest_bars(df)).collect()
    kept = [r for r in bar_rows if (r[6].strip().upper(), r[0]) not in best]
    expected = sorted([tuple(r) for r in kept]
                      + [(v[3], v[4], v[5], v[6], v[7], v[8], k[0]) for k, v in best.items()])
    assert sorted(tuple(r) for r in merged) == expected
