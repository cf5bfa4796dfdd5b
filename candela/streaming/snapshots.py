"""Date-partitioned, numbered snapshots of a table kept by a streaming job.

Micro-batch ``n`` writes version ``n`` of only the dates it touched:
``<root>/v=<n>/day=<yyyy-MM-dd>/part-*``; the files also carry the ``date``
column itself. Then it writes ``<root>/days/v=<n>``, a small table that names,
for every date seen so far, the folder with its current rows. A version is
complete once Spark has marked that table with ``_SUCCESS``.

Batch ``n`` merges into the newest version *below* ``n``, so replaying a batch
after a failure rewrites the same folder with the same rows: the result is
exactly once although ``foreachBatch`` may run a batch more than once. A batch
costs the dates it touches and one day table, however many versions exist.

``compact`` folds all versions up to ``n`` into ``<root>/all=<n>``. That folder
is never rewritten by a batch. A replay of batch ``n`` merges into it, which
changes nothing because merging is idempotent. Small tables bounded by the
calendar (one row per day) are instead written whole per version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDER = re.compile(r"^(v|all)=(\d+)$")
DAYS_SCHEMA = "day string, folder string"


def _fs(spark: SparkSession, root: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path, jvm


def _folder(version: int, compacted: bool = False) -> str:
    return f"{'all' if compacted else 'v'}={version:012d}"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_folder(version)}"


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, compacted) of every version folder in ``root``, newest first."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = (_FOLDER.match(status.getPath().getName()) for status in fs.listStatus(path))
    return sorted(((int(m[2]), m[1] == "all") for m in names if m), reverse=True)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    fs, path, _ = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def _newest(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, bool] | None:
    """The newest complete version that batch ``below`` may merge into."""
    for number, compacted in _versions(spark, root):
        if below is not None and number >= below + compacted:
            continue
        if _is_complete(spark, f"{root}/{_folder(number, compacted)}"):
            return number, compacted
    return None


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions of a date-partitioned table, ascending."""
    days = f"{root}/days"
    return sorted({number for number, compacted in _versions(spark, days)
                   if _is_complete(spark, f"{days}/{_folder(number, compacted)}")})


def date_index(spark: SparkSession, root: str, below: int | None = None) -> dict[str, str]:
    """For every date, the name of the folder with its rows.

    Read from the day table of one version: the newest complete one, or the
    newest that batch ``below`` may merge into. It has one row per date.
    """
    newest = _newest(spark, f"{root}/days", below)
    if newest is None:
        return {}
    table = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days/{_folder(*newest)}")
    return {row["day"]: row["folder"] for row in table.collect()}


def read_dates(spark: SparkSession, root: str, index: dict[str, str], schema: str,
               dates=None) -> DataFrame:
    """Rows of the given dates (all dates when None) from ``index``."""
    keys = sorted(index) if dates is None else sorted(str(d) for d in dates if str(d) in index)
    if not keys:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{index[k]}/day={k}" for k in keys])


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_dates(spark, root, date_index(spark, root), schema)


def _write(df: DataFrame, root: str, folder: str, index: dict[str, str], days,
           spread_by: tuple[str, ...] = ()) -> None:
    """Write ``df``, one folder per date, and then the day table that completes it.

    Rows are grouped by day first, so each day is written by one task as one
    file rather than as a file from every task. That suits tables with one row per
    ticker and day; ``spread_by`` names columns that deal larger days out to several.
    """
    (df.withColumn("day", F.date_format("date", "yyyy-MM-dd"))
     .repartition("day", *spread_by)
     .write.mode("overwrite").partitionBy("day").parquet(f"{root}/{folder}"))
    rows = sorted((index | {str(day): folder for day in days}).items())
    (df.sparkSession.createDataFrame(rows, DAYS_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/days/{folder}"))


def write_version(df: DataFrame, root: str, version: int, index: dict[str, str], days,
                  spread_by: tuple[str, ...] = ()) -> None:
    """Write ``df``, which holds all rows of ``days``, as ``version``.

    ``index`` tells where the rows of the other dates are. A replay of the same
    batch replaces the folder of that version.
    """
    _write(df, root, _folder(version), index, days, spread_by)


def compact(spark: SparkSession, root: str, schema: str) -> list[str]:
    """Fold all versions into one; returns the folders that are no longer needed.

    These are the older versions and those that a stopped run left unfinished.
    The caller decides whether to remove them. Run it while no batch is being
    written. Compacting a compacted table changes nothing.
    """
    newest = _newest(spark, f"{root}/days")
    if newest is None:
        return []
    number, compacted = newest
    if not compacted:
        index = date_index(spark, root)
        _write(read_dates(spark, root, index, schema), root, _folder(number, True), {}, index)
    return [f"{place}/{_folder(*version)}" for place in (f"{root}/days", root)
            for version in _versions(spark, place) if version != (number, True)]


def write_whole_version(df: DataFrame, root: str, version: int) -> None:
    """Write a small table whole as ``version`` (one file; for tables bounded
    by the calendar, such as one row per day)."""
    df.repartition(1).write.mode("overwrite").parquet(version_path(root, version))


def read_whole(spark: SparkSession, root: str, schema: str,
               below: int | None = None) -> DataFrame:
    """The newest complete whole version below ``below`` (an empty table if none)."""
    newest = _newest(spark, root, below)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{_folder(*newest)}")
