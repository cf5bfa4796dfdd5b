"""Report sinks: one named file, or a folder of CSV parts.

``write_single_file`` is for small, already-aggregated reports (one row per
date, per ticker, ...): the final write runs in one task by design. Large
tables go through ``write_csv_folder`` or ordinary partitioned writes, which
keep every task busy.

File operations use the Hadoop FileSystem of the target path, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def filesystem(spark, path: str):
    """The Hadoop file system of ``path``, the path as its object, and the JVM."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark, path: str) -> bool:
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath))


def rename_into_place(spark, source, target, overwrite: bool) -> None:
    """Rename a staged file onto ``target``; replace a file only if asked.

    With ``overwrite`` the rename itself replaces an existing target file (a
    directory target is refused by the file system), so nothing is deleted
    beforehand.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_enum = jvm.org.apache.hadoop.fs.Options.Rename
    flags = spark.sparkContext._gateway.new_array(rename_enum, 1)
    flags[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
    context.rename(source, target, flags)


def write_single_file(df: DataFrame, target: str, fmt: str = "parquet",
                      sort_by=(), overwrite: bool = False, header: bool = False,
                      options: dict | None = None) -> str:
    """Write ``df`` as exactly one file named ``target`` and return its path.

    Rows are sorted by ``sort_by`` inside the file. The file is staged in a
    unique folder beside the target and then renamed into place, so readers
    never see a half-written target, and the staging folder is removed
    afterwards. Fails if the target exists unless ``overwrite`` is set. CSV is
    written without a header unless ``header`` is set.
    """
    spark = df.sparkSession
    fs, target_path, jvm = filesystem(spark, target)
    if fs.exists(target_path) and not overwrite:
        raise FileExistsError(f"target exists: {target}")
    parent = target_path.getParent()
    staging = jvm.org.apache.hadoop.fs.Path(
        parent, f"_staging-{target_path.getName()}-{uuid.uuid4().hex}")
    writer = df.repartition(1)
    if sort_by:
        writer = writer.sortWithinPartitions(*sort_by)
    out = writer.write.format(fmt).options(**(options or {}))
    if fmt == "csv":
        out = out.option("header", "true" if header else "false")
    try:
        out.save(staging.toString())
        parts = [s.getPath() for s in fs.listStatus(staging)
                 if s.isFile() and s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file, found {len(parts)}")
        rename_into_place(spark, parts[0], target_path, overwrite)
    finally:
        if fs.exists(staging):
            fs.delete(staging, True)
    return target


def write_csv_folder(df: DataFrame, path: str, header: bool = True) -> str:
    """Write ``df`` as a folder of CSV parts, replacing earlier contents.

    Each part carries a header line; leading and trailing spaces of string
    values are kept. Parts are written in parallel, one per partition.
    """
    (df.write.mode("overwrite")
     .option("header", "true" if header else "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def read_csv_folder(spark, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv_folder`` with a known schema."""
    return (spark.read.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "false")
            .schema(schema).csv(path))
