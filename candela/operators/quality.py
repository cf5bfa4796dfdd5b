"""Validation of the daily bar table.

Nine rules, each counted over all rows (a row may break several):

* null_price         - any of open, high, low, close null or NaN
* null_volume        - volume null
* negative_volume    - volume < 0
* nonpositive_price  - a present price <= 0
* inverted_range     - no price null and high < low, or open or close outside
                       [low, high]; NaN is larger than any number
* weekend_date       - date on a Saturday or Sunday
* untidy_ticker      - ticker differs from itself trimmed and upper-cased
* repeated_row       - row identical to an earlier row (n copies give n - 1)
* conflicting_key    - rows whose ticker and date occur in 2+ distinct rows

Row rules are one pass of conditional counts. The two rules about copies work
on distinct *versions* (rows collapsed with their copy count, map-side
combined), so a row delivered millions of times costs one row downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import BAR_COLUMNS, PRICE_COLUMNS, normalized_ticker, without_nan
from candela.operators.series import expand_copies

RULES = ("null_price", "null_volume", "negative_volume", "nonpositive_price",
         "inverted_range", "weekend_date", "untidy_ticker", "repeated_row",
         "conflicting_key")
ROW_RULES = RULES[:7]


def _row_rule_conditions(bars: DataFrame) -> dict:
    o, h, lo, c = (without_nan(bars, p) for p in PRICE_COLUMNS)
    prices = (o, h, lo, c)
    all_present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    any_missing = ~all_present
    nonpositive = F.lit(False)
    for p in prices:
        nonpositive = nonpositive | F.coalesce(p <= 0, F.lit(False))
    # Spark orders NaN after all numbers and compares null to null, so a row
    # with a null price gives null here unless another test already holds.
    o, h, lo, c = (F.col(p) for p in PRICE_COLUMNS)
    none_null = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    inverted = none_null & ((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h))
    volume = F.col("volume")
    return {
        "null_price": any_missing,
        "null_volume": volume.isNull(),
        "negative_volume": F.coalesce(volume < 0, F.lit(False)),
        "nonpositive_price": nonpositive,
        "inverted_range": F.coalesce(inverted, F.lit(False)),
        "weekend_date": F.coalesce(F.dayofweek("date").isin(1, 7), F.lit(False)),
        "untidy_ticker": F.coalesce(F.col("ticker") != normalized_ticker("ticker"),
                                    F.lit(False)),
    }


def _copies(bars: DataFrame) -> DataFrame:
    """Distinct rows with their copy count (map-side combined)."""
    cols = list(BAR_COLUMNS)
    return bars.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _versions(bars: DataFrame) -> DataFrame:
    """Distinct rows with their copy count and their key's version count.

    Both sides of the join come from the same copy-count aggregate (each side
    reads the copy count), and the keys are compared null-safely, so Spark
    computes that aggregate once and reuses its shuffle.
    """
    copies = _copies(bars)
    per_key = (copies.groupBy("ticker", "date")
               .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
               .withColumnRenamed("ticker", "_t").withColumnRenamed("date", "_d"))
    on = F.col("ticker").eqNullSafe(F.col("_t")) & F.col("date").eqNullSafe(F.col("_d"))
    return copies.join(per_key, on, "inner").drop("_t", "_d")


def bar_rule_counts(bars: DataFrame) -> DataFrame:
    """(rule, bad_rows): always all nine rules, 0 when none break it."""
    conds = _row_rule_conditions(bars)
    row_counts = bars.agg(*[F.count_if(cond).alias(rule) for rule, cond in conds.items()])
    copies = (_versions(bars)
              .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"),
                   F.coalesce(F.sum(F.when(F.col("versions") >= 2, F.col("copies"))),
                              F.lit(0)).alias("conflicting_key")))
    # Both sides are single-row aggregates; the union + max merges them into
    # one row without a join.
    wide = (row_counts.select(*[F.col(r) for r in ROW_RULES],
                              *[F.lit(None).cast("bigint").alias(r) for r in RULES[7:]])
            .unionByName(copies.select(*[F.lit(None).cast("bigint").alias(r)
                                         for r in ROW_RULES],
                                       *[F.col(r) for r in RULES[7:]]))
            .agg(*[F.max(r).alias(r) for r in RULES]))
    stacked = F.stack(F.lit(len(RULES)),
                      *[x for r in RULES for x in (F.lit(r), F.col(r).cast("bigint"))])
    return wide.select(stacked.alias("rule", "bad_rows"))


def quarantine_rows(bars: DataFrame) -> DataFrame:
    """Every breaking row with its rule: the bar columns plus ``rule``.

    A row breaking several rules appears once per rule. For repeated_row the
    n - 1 later copies of each row are listed; for conflicting_key every row of
    the key.
    """
    cols = list(BAR_COLUMNS)
    conds = _row_rule_conditions(bars)
    broken = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in conds.items()]),
                      lambda x: x.isNotNull())
    row_level = (bars.select(*cols, broken.alias("_rules"))
                 .where(F.size("_rules") > 0)
                 .select(*cols, F.explode("_rules").alias("rule")))
    repeated = expand_copies(
        _copies(bars).where(F.col("copies") > 1).select(
            *cols, (F.col("copies") - 1).alias("_n")), "_n"
    ).withColumn("rule", F.lit("repeated_row"))
    conflicting = expand_copies(
        _versions(bars).where((F.col("versions") >= 2) & (F.col("rows") >= 2))
        .select(*cols, F.col("copies").alias("_n")),
        "_n").withColumn("rule", F.lit("conflicting_key"))
    return row_level.unionByName(repeated).unionByName(conflicting)


def rule_counts_from_quarantine(quarantine: DataFrame) -> DataFrame:
    """(rule, bad_rows) counted from a quarantine table, all nine rules.

    Every quarantined row is one breach, so counting the stored quarantine
    per rule gives the same numbers as ``bar_rule_counts`` without a second
    pass over the bars.
    """
    spark = quarantine.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)],
                                  "rule string, _order int")
    counts = quarantine.groupBy("rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    return (rules.join(counts, "rule", "left")
            .select("rule", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                    "_order")
            .orderBy("_order").drop("_order"))


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """(ticker, date, rows, versions) for ticker-days delivered 2+ times.

    ``versions`` counts distinct rows over all seven columns (null equals null,
    NaN equals NaN); 1 means exact repeats only.
    """
    return (_copies(bars).groupBy("ticker", "date")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2)
            .select("ticker", "date", "rows", "versions"))


# Reference SQL (DuckDB, over a ``bars`` view).
_VERSIONS_SQL = """
SELECT date, open, high, low, close, volume, ticker, count(*) AS copies
FROM bars GROUP BY ALL
"""

DUPLICATE_BAR_KEYS_SQL = f"""
SELECT ticker, date, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM ({_VERSIONS_SQL}) GROUP BY ticker, date HAVING sum(copies) >= 2
"""

_N = {p: f"CASE WHEN isnan({p}) THEN NULL ELSE {p} END" for p in PRICE_COLUMNS}
_ALL_PRESENT = " AND ".join(f"({_N[p]}) IS NOT NULL" for p in PRICE_COLUMNS)

_NONE_NULL = " AND ".join(f"{p} IS NOT NULL" for p in PRICE_COLUMNS)

BAR_QUALITY_CHECKS_SQL = f"""
WITH r AS (
  SELECT
    count_if(NOT ({_ALL_PRESENT})) AS null_price,
    count_if(volume IS NULL) AS null_volume,
    count_if(volume < 0) AS negative_volume,
    count_if({' OR '.join(f"coalesce(({_N[p]}) <= 0, false)" for p in PRICE_COLUMNS)})
      AS nonpositive_price,
    count_if(({_NONE_NULL}) AND (high < low OR open < low OR open > high
                                   OR close < low OR close > high)) AS inverted_range,
    count_if(dayofweek(date) IN (0, 6)) AS weekend_date,
    count_if(ticker <> upper(trim(ticker))) AS untidy_ticker
  FROM bars),
v AS (SELECT *, count(*) OVER (PARTITION BY ticker, date) AS versions
      FROM ({_VERSIONS_SQL})),
c AS (SELECT coalesce(sum(copies - 1), 0) AS repeated_row,
             coalesce(sum(CASE WHEN versions >= 2 THEN copies END), 0) AS conflicting_key
      FROM v)
SELECT rule, bad_rows::BIGINT AS bad_rows FROM (
  SELECT 'null_price' AS rule, null_price AS bad_rows FROM r
  UNION ALL SELECT 'null_volume', null_volume FROM r
  UNION ALL SELECT 'negative_volume', negative_volume FROM r
  UNION ALL SELECT 'nonpositive_price', nonpositive_price FROM r
  UNION ALL SELECT 'inverted_range', inverted_range FROM r
  UNION ALL SELECT 'weekend_date', weekend_date FROM r
  UNION ALL SELECT 'untidy_ticker', untidy_ticker FROM r
  UNION ALL SELECT 'repeated_row', repeated_row FROM c
  UNION ALL SELECT 'conflicting_key', conflicting_key FROM c)
"""
