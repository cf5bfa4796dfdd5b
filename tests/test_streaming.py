"""Feed stream: batch-size independence, restart, replay and late corrections."""

import os
from datetime import datetime, timezone

from candela.operators import feed
from candela.streaming import feed_stream, snapshots

from bar_rows import d

FEED_SCHEMA = ("update_id bigint, received_at timestamp, ticker string, date date, "
               "open double, high double, low double, close double, volume bigint")


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Made-up feed snapshots: a placeholder, a redelivery, a lower-case ticker, an
# out-of-order received_at and a correction 5 days late.
SNAPSHOTS = [
    (1, ts("2024-07-16 13:00:00"), "AB", d("2024-07-16"), None, None, None, None, 0),
    (2, ts("2024-07-16 14:00:00"), "AB", d("2024-07-16"), 10.0, 11.0, 9.0, 10.5, 100),
    (2, ts("2024-07-16 14:00:00"), "AB", d("2024-07-16"), 10.0, 11.0, 9.0, 10.5, 100),
    (3, ts("2024-07-16 15:00:00"), "ab ", d("2024-07-16"), 10.0, 12.0, 9.0, 11.5, 300),
    (4, ts("2024-07-16 14:59:59"), "CD", d("2024-07-16"), 5.0, 5.0, 5.0, 5.0, 10),
    (5, ts("2024-07-16 14:59:58"), "CD", d("2024-07-16"), 6.0, 6.0, 6.0, 6.0, 20),
    (6, ts("2024-07-17 14:00:00"), "AB", d("2024-07-17"), 11.0, 11.0, 11.0, 11.0, 50),
    (7, ts("2024-07-22 09:00:00"), "AB", d("2024-07-16"), 10.0, 12.5, 9.0, 12.0, 400),
    (8, ts("2024-07-17 15:00:00"), "EF", d("2024-07-17"), None, None, None, None, 0),
]


def _land(spark, folder, rows, name):
    """Write ``rows`` as one Parquet file ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    staging = os.path.join(os.path.dirname(folder), f"_staging_{name}")
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _run(spark, root, source, files_per_batch):
    tables = feed_stream.FeedTables(root)
    stream = feed_stream.read_feed_stream(spark, source, file_glob="*.parquet",
                                          max_files_per_trigger=files_per_batch)
    feed_stream.start_feed_upsert(spark, stream, tables).awaitTermination()
    return tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _expected(spark):
    batch = spark.createDataFrame(SNAPSHOTS, FEED_SCHEMA)
    return _rows(feed.latest_bars(batch))


def test_stream_equals_batch_in_any_batch_size(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    for i, row in enumerate(SNAPSHOTS):
        _land(spark, source, [row], f"f{i:02d}")
    expected = _expected(spark)
    assert [(r[0], r[1], r[5]) for r in expected] == [
        ("AB", d("2024-07-16"), 12.0), ("AB", d("2024-07-17"), 11.0),
        ("CD", d("2024-07-16"), 5.0)]
    for size in (1, 4, 100):
        root = os.path.join(scratch_dir, f"out{size}")
        tables = _run(spark, root, source, size)
        assert _rows(feed_stream.read_current_bars(spark, tables)) == expected
        daily = {r[0]: r[1] for r in feed_stream.read_daily_value(spark, tables).collect()}
        assert daily[d("2024-07-16")] == 400 * (10 + 12.5 + 9 + 12) / 4 + 10 * 5.0
        assert daily[d("2024-07-17")] == 50 * 11.0


def test_stream_resumes_after_stop_without_double_counting(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "out")
    _land(spark, source, SNAPSHOTS[:4], "part1")
    _run(spark, root, source, 1)
    _land(spark, source, SNAPSHOTS[4:], "part2")
    tables = _run(spark, root, source, 1)
    assert _rows(feed_stream.read_current_bars(spark, tables)) == _expected(spark)
    # A replayed batch rewrites its own version from the version before it.
    versions = snapshots.complete_versions(spark, tables.current)
    last = versions[-1]
    before = _rows(feed_stream.read_current_bars(spark, tables))
    batch = spark.createDataFrame(SNAPSHOTS[4:], FEED_SCHEMA)
    feed_stream.fold_batch(spark, tables, batch, last)
    assert _rows(feed_stream.read_current_bars(spark, tables)) == before
    daily = {r[0]: r[1] for r in feed_stream.read_daily_value(spark, tables).collect()}
    assert daily[d("2024-07-16")] == 400 * (10 + 12.5 + 9 + 12) / 4 + 10 * 5.0


def test_a_batch_rewrites_only_the_days_it_touches(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "out")
    _land(spark, source, SNAPSHOTS[:7], "part1")
    tables = _run(spark, root, source, 1)
    late = [(20, ts("2024-07-23 10:00:00"), "CD", d("2024-07-16"), 7.0, 7.0, 7.0, 7.0, 70)]
    _land(spark, source, late, "part2")
    _run(spark, root, source, 1)
    last = snapshots.complete_versions(spark, tables.current)[-1]
    written = sorted(os.listdir(snapshots.version_path(tables.current, last)))
    assert [w for w in written if w.startswith("day=")] == ["day=2024-07-16"]
    current = {(r["ticker"], r["date"]): r["update_id"]
               for r in feed_stream.read_current_bars(spark, tables).collect()}
    assert current[("CD", d("2024-07-16"))] == 20
    assert current[("AB", d("2024-07-17"))] == 6


def test_jobs_stream_part_files_and_resume(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    source = os.path.join(folder, "bar_updates.parquet")
    os.makedirs(folder)
    _land(spark, source, SNAPSHOTS[:3], "part-0")
    _land(spark, source, SNAPSHOTS[3:5], "part-1")
    named = (feed_stream.feed_to_bars_stream, feed_stream.feed_daily_value_stream,
             feed_stream.feed_ticker_daily_value_stream)
    states = [os.path.join(scratch_dir, f"state{i}") for i in range(3)]
    for job, state in zip(named, states, strict=True):
        job(spark, folder, state=state, max_files_per_trigger=1)
    _land(spark, source, SNAPSHOTS[5:], "part-2")
    bars, daily, by_ticker = (job(spark, folder, state=state)
                              for job, state in zip(named, states, strict=True))
    expected = spark.createDataFrame(SNAPSHOTS, FEED_SCHEMA)
    assert _rows(bars) == _expected(spark)
    assert _rows(by_ticker) == _rows(feed_stream.ticker_daily_value(feed.latest_bars(expected)))
    assert _rows(daily) == _rows(feed_stream._daily_totals(feed.latest_bars(expected)))


def test_compaction_keeps_the_current_bars_and_the_stream_goes_on(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "out")
    for i, row in enumerate(SNAPSHOTS[:7]):
        _land(spark, source, [row], f"f{i:02d}")
    tables = _run(spark, root, source, 1)
    before = _rows(feed_stream.read_current_bars(spark, tables))
    last = snapshots.complete_versions(spark, tables.current)[-1]
    # A version without a day table is unfinished and does not count.
    unfinished = snapshots.version_path(tables.current, last + 1)
    os.makedirs(unfinished)
    needless = snapshots.compact(spark, tables.current, feed_stream.CURRENT_SCHEMA)
    assert unfinished in needless
    table = feed_stream.read_current_bars(spark, tables)
    assert _rows(table) == before
    assert not [path for path in table.inputFiles() if any(f"{x}/" in path for x in needless)]
    assert snapshots.compact(spark, tables.current, feed_stream.CURRENT_SCHEMA) == needless
    # A replay of the last batch merges into the compacted version.
    feed_stream.fold_batch(spark, tables, spark.createDataFrame(SNAPSHOTS[6:7], FEED_SCHEMA), last)
    assert _rows(feed_stream.read_current_bars(spark, tables)) == before
    _land(spark, source, SNAPSHOTS[7:], "late")
    _run(spark, root, source, 1)
    assert _rows(feed_stream.read_current_bars(spark, tables)) == _expected(spark)


def test_compaction_job_leaves_one_version(spark, scratch_dir):
    source = os.path.join(scratch_dir, "tables", "bar_updates.parquet")
    os.makedirs(os.path.dirname(source))
    _land(spark, source, SNAPSHOTS[:4], "part-0")
    _land(spark, source, SNAPSHOTS[4:], "part-1")
    table = feed_stream.feed_current_bars_compaction(spark, os.path.dirname(source))
    assert _rows(table) == _expected(spark)
    assert all("/all=" in path for path in table.inputFiles())
