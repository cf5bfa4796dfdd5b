"""Landed CSV files of daily bars, stored one text line per row.

Input rows are ``(path, line_no, text)``. Line 1 of each path is its header;
columns bind by header name (trimmed, case ignored), so files with different
column orders - or extra columns - parse the same way. Everything is built-in
column expressions over the lines joined to their file's header: no Python
runs per line, and every line is parsed where it lies.

Lines that are blank, or repeat the header, are skipped. Every other line is
either *accepted* as a typed bar or *rejected* with the first reason that
applies:

* ``missing_column`` - the header lacks one of the seven bar columns
* ``field_count``    - the line splits into a different number of fields
* ``bad_date``       - date is not a real day written yyyy-MM-dd, MM/dd/yyyy
                       or yyyyMMdd
* ``bad_number``     - a price is not a decimal number, or volume not a whole
                       number within 64 bits (empty, NA and null mean null)
* ``empty_ticker``   - ticker is empty
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import BAR_COLUMNS, PRICE_COLUMNS

# Largest header table that is shipped to every task.
MAX_BROADCAST_BYTES = 64 << 20

NULL_MARKERS = ("", "na", "null")
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)
REJECT_REASONS = ("missing_column", "field_count", "bad_date", "bad_number",
                  "empty_ticker")


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: column positions (1-based, 0 if absent) and sizes."""
    first = lines.where(F.col("line_no") == 1).select(
        "path", F.regexp_replace(F.regexp_replace("text", "\r$", ""), "^\ufeff", "")
        .alias("_hdr"))
    names = F.transform(F.split("_hdr", ",", -1), lambda x: F.lower(F.trim(x)))
    return first.select(
        "path",
        F.lower(F.regexp_replace("_hdr", r"\s", "")).alias("_hdr_key"),
        F.size(names).alias("_hdr_n"),
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"_pos_{c}")
          for c in BAR_COLUMNS])


def _field(name: str):
    """Trimmed field bound to column ``name``; null if absent or out of range."""
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.trim(F.try_element_at(F.col("_fields"), pos)))


def _is_null_marker(value):
    return F.lower(value).isin(*NULL_MARKERS)


def _parsed_date(text):
    parsed = F.lit(None).cast("date")
    for pattern, fmt in reversed(DATE_FORMS):
        parsed = F.when(text.rlike(pattern), F.try_to_date(text, fmt)).otherwise(parsed)
    return parsed


def parse_lines(lines: DataFrame, broadcast_headers: bool | None = None) -> DataFrame:
    """Classify every line: bar columns plus ``reason`` (null when accepted).

    Skipped lines (the header, blank lines, header repeats) are dropped. The
    header table has one row per file; it is broadcast when ``broadcast_headers``
    is true, and otherwise left to adaptive execution, which broadcasts it when
    measured small and splits a file's skewed partition when not.

    The work is staged - split, bind fields, convert, classify - so each field
    is extracted and converted once and the generated code stays small.
    """
    headers = _headers(lines)
    if broadcast_headers:
        headers = F.broadcast(headers)
    body = (lines.where(F.col("line_no") > 1)
            .withColumn("_clean", F.regexp_replace("text", "\r$", ""))
            .join(headers, "path", "left"))
    skip = (F.col("_clean").rlike(r"^\s*$")
            | (F.lower(F.regexp_replace("_clean", r"\s", "")) == F.col("_hdr_key")))
    body = body.where(~F.coalesce(skip, F.lit(False)))

    missing = F.col("_hdr_n").isNull()
    for c in BAR_COLUMNS:
        missing = missing | (F.col(f"_pos_{c}") == 0)
    fields = (body.withColumn("_fields", F.split("_clean", ",", -1))
              .select("path", "line_no", "text",
                      missing.alias("_missing"),
                      (F.size("_fields") != F.col("_hdr_n")).alias("_bad_count"),
                      *[_field(c).alias(f"_t_{c}") for c in BAR_COLUMNS]))

    def number(name, pattern, cast):
        text = F.col(f"_t_{name}")
        marker = _is_null_marker(text)
        value = F.when(~marker, text.try_cast(cast))
        ok = marker | (text.rlike(pattern) & value.isNotNull())
        return value.alias(name), ok.alias(f"_ok_{name}")

    converted = []
    for p in PRICE_COLUMNS:
        converted.extend(number(p, DECIMAL_PATTERN, "double"))
    converted.extend(number("volume", WHOLE_PATTERN, "bigint"))
    values = fields.select(
        "path", "line_no", "text", "_missing", "_bad_count",
        _parsed_date(F.col("_t_date")).alias("date"), *converted,
        F.col("_t_ticker").alias("ticker"))

    numbers_ok = F.lit(True)
    for c in list(PRICE_COLUMNS) + ["volume"]:
        numbers_ok = numbers_ok & F.col(f"_ok_{c}")
    reason = (F.when(F.col("_missing"), F.lit("missing_column"))
              .when(F.col("_bad_count"), F.lit("field_count"))
              .when(F.col("date").isNull(), F.lit("bad_date"))
              .when(~numbers_ok, F.lit("bad_number"))
              .when(F.col("ticker") == F.lit(""), F.lit("empty_ticker")))
    return values.select("path", "line_no", "text", *BAR_COLUMNS, reason.alias("reason"))


def accepted_bars(parsed: DataFrame) -> DataFrame:
    """Typed bars: path, line_no, date, open, high, low, close, volume, ticker."""
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", *BAR_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: path, line_no, text as stored, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "text",
                                                            "reason")


def last_lines(bars: DataFrame) -> DataFrame:
    """The accepted bar that counts for each ticker and date: the last one delivered.

    Lines are ordered by file name, then whole path, then line number. Tickers compare
    exactly. Columns: those of a bar, path and line_no.
    """
    place = F.struct(F.substring_index("path", "/", -1), "path", "line_no")
    values = (*PRICE_COLUMNS, "volume", "path", "line_no")
    return (bars.groupBy("ticker", "date").agg(F.max_by(F.struct(*values), place).alias("last"))
            .select("ticker", "date", "last.*"))


def conflicting_days(bars: DataFrame) -> DataFrame:
    """Ticker-days that several landed files hold with different values.

    Takes accepted bars. One row per ticker and date that occurs in two or more files
    and with two or more distinct combinations of prices and volume: versions, the
    number of combinations, and paths, all files that hold the ticker-day, sorted.
    Values compare as parsed, null equals null. A file that was sent again unchanged
    makes no row, nor do versions within one file.
    """
    versions = (bars.groupBy("ticker", "date", *PRICE_COLUMNS, "volume")
                .agg(F.collect_set("path").alias("paths")))
    days = versions.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"), F.collect_list("paths").alias("paths"))
    return (days.where("versions > 1")
            .withColumn("paths", F.array_sort(F.array_distinct(F.flatten("paths"))))
            .where(F.size("paths") > 1))


def header_bytes(lines: DataFrame) -> int:
    """Bytes of all header lines and their paths; a cheap scan of ``line_no`` = 1."""
    size = F.octet_length("text") + F.octet_length("path") + F.lit(100)
    return lines.where(F.col("line_no") == 1).agg(F.sum(size)).first()[0] or 0


def parse_landed(lines: DataFrame) -> DataFrame:
    """``parse_lines`` with the header table broadcast when its size allows."""
    return parse_lines(lines, broadcast_headers=header_bytes(lines) <= MAX_BROADCAST_BYTES)


# Reference SQL (DuckDB, over a ``bar_lines`` view) for the same rules.
_FIELD_SQL = "trim(CASE WHEN p_{c} > 0 THEN f[p_{c}] END)"


def _f(c: str) -> str:
    return _FIELD_SQL.format(c=c)


def _null_marker_sql(x: str) -> str:
    return f"lower({x}) IN ('', 'na', 'null')"


def _number_ok_sql(x: str, pattern: str, cast: str) -> str:
    return (f"({_null_marker_sql(x)} OR (regexp_full_match({x}, '{pattern[1:-1]}')"
            f" AND TRY_CAST({x} AS {cast}) IS NOT NULL))")


def _number_sql(x: str, cast: str) -> str:
    return f"CASE WHEN NOT {_null_marker_sql(x)} THEN TRY_CAST({x} AS {cast}) END"


_DATE_SQL = f"""CASE
  WHEN regexp_full_match({_f('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN CAST(try_strptime({_f('date')}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({_f('date')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN CAST(try_strptime({_f('date')}, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match({_f('date')}, '[0-9]{{8}}')
    THEN CAST(try_strptime({_f('date')}, '%Y%m%d') AS DATE)
END"""

_POSITIONS_SQL = ",\n       ".join(
    f"coalesce(list_position(names, '{c}'), 0) AS p_{c}" for c in BAR_COLUMNS)

_NUMBERS_OK_SQL = " AND ".join(
    [_number_ok_sql(_f(p), DECIMAL_PATTERN, "DOUBLE") for p in PRICE_COLUMNS]
    + [_number_ok_sql(_f("volume"), WHOLE_PATTERN, "BIGINT")])

_MISSING_SQL = " OR ".join(["n IS NULL"] + [f"p_{c} = 0" for c in BAR_COLUMNS])

PARSED_LINES_SQL = f"""
WITH l AS (SELECT path, line_no, text, regexp_replace(text, '\\r$', '') AS clean
           FROM bar_lines),
h AS (SELECT path, regexp_replace(clean, '^\\x{{FEFF}}', '') AS hdr FROM l WHERE line_no = 1),
hp AS (SELECT path, lower(regexp_replace(hdr, '\\s', '', 'g')) AS hdr_key,
              len(string_split(hdr, ',')) AS n,
              {_POSITIONS_SQL}
       FROM (SELECT path, hdr,
                    list_transform(string_split(hdr, ','), lambda x: lower(trim(x))) AS names
             FROM h)),
b AS (SELECT l.path, l.line_no, l.text, string_split(l.clean, ',') AS f, hp.* EXCLUDE (path)
      FROM l LEFT JOIN hp USING (path)
      WHERE l.line_no > 1
        AND NOT coalesce(regexp_full_match(l.clean, '\\s*')
                         OR lower(regexp_replace(l.clean, '\\s', '', 'g')) = hp.hdr_key, false))
SELECT path, line_no, text,
       {_DATE_SQL} AS date,
       {_number_sql(_f('open'), 'DOUBLE')} AS open,
       {_number_sql(_f('high'), 'DOUBLE')} AS high,
       {_number_sql(_f('low'), 'DOUBLE')} AS low,
       {_number_sql(_f('close'), 'DOUBLE')} AS close,
       {_number_sql(_f('volume'), 'BIGINT')} AS volume,
       {_f('ticker')} AS ticker,
       CASE WHEN {_MISSING_SQL} THEN 'missing_column'
            WHEN len(f) <> n THEN 'field_count'
            WHEN ({_DATE_SQL}) IS NULL THEN 'bad_date'
            WHEN NOT ({_NUMBERS_OK_SQL}) THEN 'bad_number'
            WHEN {_f('ticker')} = '' THEN 'empty_ticker'
       END AS reason
FROM b
"""

LANDED_CSV_REJECTS_SQL = f"""
SELECT path, line_no, text, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

LANDED_CSV_INGEST_SQL = f"""
SELECT path, line_no, date, open, high, low, close, volume, ticker
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

CSV_DAILY_VALUE_REPORT_SQL = f"""
SELECT date, CAST(sum(volume * ((open + high + low + close) / 4)) AS DOUBLE) AS days_avg_trade
FROM ({LANDED_CSV_INGEST_SQL}) GROUP BY date ORDER BY date
"""

# Over ``bar_lines`` and ``bar_resends`` views.
LANDED_CSV_DUPLICATES_SQL = f"""
WITH landed AS (SELECT * FROM bar_lines UNION ALL SELECT * FROM bar_resends),
b AS ({LANDED_CSV_INGEST_SQL.replace("FROM bar_lines", "FROM landed")})
SELECT ticker, date, count(DISTINCT (open, high, low, close, volume)) AS versions,
       list_sort(list(DISTINCT path)) AS paths
FROM b GROUP BY ticker, date
HAVING count(DISTINCT path) > 1 AND count(DISTINCT (open, high, low, close, volume)) > 1
"""

# The rows that count when ``bar_resends`` are loaded onto ``bar_lines``.
LANDED_HISTORY_LOAD_SQL = f"""
WITH b AS (SELECT 1 AS delivery, * FROM ({LANDED_CSV_INGEST_SQL})
           UNION ALL
           SELECT 2, * FROM ({LANDED_CSV_INGEST_SQL.replace("FROM bar_lines", "FROM bar_resends")}))
SELECT ticker, date, open, high, low, close, volume, path, line_no
FROM b
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY delivery DESC,
  regexp_extract(path, '[^/]*$') DESC, path DESC, line_no DESC) = 1
"""
