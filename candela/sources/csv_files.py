"""CSV files read with their header and types inferred from the values.

``read_csv_inferred`` is the plain reader for CSV files on storage. Landed
files that arrive as a table of lines, each with its own column order, are
first written back out as files with one common order, and then read at once,
so that types are inferred over the values of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_inferred(spark: SparkSession, paths, **options) -> DataFrame:
    """``spark.read.csv`` with a header line and inferred column types."""
    return spark.read.options(header="true", inferSchema="true", **options).csv(paths)


def _clean(text_col):
    return F.regexp_replace(F.regexp_replace(text_col, "\r$", ""), "^\ufeff", "")


def write_landed_files(lines: DataFrame, target: str) -> bool:
    """Write (path, line_no, text) lines as CSV files with one column order.

    The columns are ``path`` and every name found in a header (line 1 of a
    landed file); names that differ only in case are one column, and a file
    without a column leaves it empty. Every task writes the lines it reads, so
    a large landed file makes no large task. Returns whether there was a header.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("path", F.split(_clean(F.col("text")), ",", -1).alias("header"))
               .withColumn("header", F.transform("header", lambda x: F.trim(x))))
    names = (headers.select(F.posexplode("header").alias("place", "name")).where("name != ''")
             .groupBy(F.lower("name").alias("key"))
             .agg(F.min("place").alias("place"), F.min("name").alias("name"))
             .orderBy("place", "key").collect())
    if not names:
        return False
    widest = headers.agg(F.max(F.size("header"))).first()[0]
    fields = F.from_csv(F.regexp_replace("text", "\r$", ""),
                        ", ".join(f"f{i} string" for i in range(widest)))
    keys = F.transform("header", lambda x: F.lower(x))
    rows = (lines.where((F.col("line_no") > 1) & F.col("text").rlike(r"\S")).join(headers, "path")
            .withColumn("fields", fields).withColumn("keys", keys)
            .withColumn("fields", F.array(*[F.col(f"fields.f{i}") for i in range(widest)])))
    place = lambda key: F.array_position("keys", F.lit(key)).cast("int")
    (rows.select("path", *[F.when(place(row["key"]) > 0, F.get("fields", place(row["key"]) - 1))
                           .alias(row["name"]) for row in names if row["key"] != "path"])
     .write.options(header="true", ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false").csv(target))
    return True


def read_landed_inferred(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Landed lines as rows with ``path`` and inferred types.

    A column whose values fit no common type stays text, with every value as it
    was written.
    """
    if not write_landed_files(lines, target):
        return spark.createDataFrame([], "path string")
    return read_csv_inferred(spark, target)
