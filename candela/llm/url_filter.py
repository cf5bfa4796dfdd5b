"""URL filtering: rules first, then gradient-boosted trees on lexical features.

A rule allows or blocks a host with all its subdomains below a path. URLs that a
rule covers are labelled by it, and those labels train Spark ML's
gradient-boosted trees on what a URL looks like: length, depth, share of
digits, entropy, parameter counts and statistics of its host's suffix. The
trees judge the URLs that no rule covers.

Suffix statistics would give a row's own label away, and no rule may cover the
suffix of a new URL. So the labelled URLs are split in two halves, each row takes
its statistics from the other half, and a part of the rows has none. From these the
trees learn to judge an unknown suffix by the other features.

All of it runs in built-in column expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import small_side, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_ROWS = 20_000
TREES, DEPTH = 10, 4
HIDDEN_PARTS = 3  # one labelled URL in so many has no suffix statistics
FEATURES = ["length", "host_length", "labels", "depth", "digits", "entropy", "parameters",
            "hyphens", "has_fragment", "has_query", "suffix_rows", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """``place`` is host/path: the rule holds for the host, its subdomains and
    all paths that start with the path."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, _, rest = self.place.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{rest}")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null and for text without ://."""
    cut = F.instr(url, "://")
    after = F.when(cut > 0, F.substring(url, cut + 3, F.length(url))).otherwise(F.lit(""))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _labelled_verdict(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Place and verdict of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda rule: len(rule.place), reverse=True)
    fits = [(rule, rule.fits(host, path)) for rule in longest]
    pick = lambda name: F.coalesce(*[F.when(fit, F.lit(getattr(rule, name)))
                                     for rule, fit in fits], F.lit(None).cast("string"))
    return pick("place"), pick("verdict")


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies."""
    size = F.length(text)
    return F.aggregate(
        F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), F.lit(0.0),
        lambda total, c: total - _plogp((size - F.length(F.replace(text, c, F.lit("")))) / size))


def _plogp(share: Column) -> Column:
    return share * F.log2(share)


def _add_features(urls: DataFrame) -> DataFrame:
    """The lexical `FEATURES` but for the suffix statistics, from _url, host and path."""
    url = F.col("_url")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "_length": F.length(url).cast("double"),
        "_host_length": F.length("host").cast("double"),
        "_labels": count(F.col("host"), r"[.]"),
        "_depth": count(F.col("path"), "/[^/]"),
        "_digits": count(url, "[0-9]") / F.greatest(F.lit(1), F.length(url)),
        "_entropy": F.when(url == "", F.lit(0.0)).otherwise(_entropy(url)),
        "_parameters": count(url, "[?&][^=&#]+="),
        "_hyphens": count(F.col("host"), "-"),
        "_has_fragment": url.contains("#").cast("double"),
        "_has_query": url.contains("?").cast("double"),
        "_suffix": F.substring_index("host", ".", -2),
    })


def _suffix_counts(labelled: DataFrame) -> DataFrame:
    """Labelled and blocked URLs of each suffix, in either half."""
    return labelled.groupBy("_suffix").agg(*[
        F.sum(F.when(F.col("_half") == half, value).otherwise(0.0)).alias(f"_{name}_{half}")
        for half in (0, 1) for name, value in (("rows", F.lit(1.0)), ("blocked", F.col("_blocked")))])


def _suffix_features(rows: Column, blocked: Column) -> dict[str, Column]:
    """The suffix statistics from counts over one half; null counts as no URL."""
    rows, blocked = F.coalesce(rows, F.lit(0.0)), F.coalesce(blocked, F.lit(0.0))
    return {"_suffix_rows": F.log1p(rows), "_suffix_blocked": (blocked + 1) / (rows + 2)}


def judge_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url",
               max_rows: int = MAX_ROWS) -> DataFrame:
    """``pages`` plus host, path, rule and verdict (allow or block) of each URL.

    ``rule`` is the longest fitting rule, and null where the trees decide. They
    learn from at most ``max_rows`` URLs with a rule, drawn by a hash and weighted so
    that both verdicts count the same; the suffix statistics count all of them. When the rules label URLs in one way only, that
    is the verdict for all others; without any labelled URL they are allowed. A
    null URL has an empty host and path. Columns of these names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(url_column))
    urls = (pages.withColumn("_url", F.coalesce(F.col(url_column), F.lit("")))
            .withColumns({"host": host, "path": path}))
    place, verdict = _labelled_verdict(rules, F.col("host"), F.col("path"))
    urls = _add_features(urls.withColumns({"rule": place, "_label": verdict}))
    labelled = (urls.where("_label is not null")
                .withColumns({"_blocked": (F.col("_label") == "block").cast("double"),
                              "_half": F.pmod(F.xxhash64("_url"), F.lit(2))}))
    suffixes = small_side(written(_suffix_counts(labelled), "url-suffixes"), 200)
    columns = [f"_{name}" for name in FEATURES]
    other_half = [F.when(F.col("_half") == 0, F.col(f"_{name}_1")).otherwise(F.col(f"_{name}_0"))
                  for name in ("rows", "blocked")]
    hidden = F.pmod(F.xxhash64("_url", F.lit("hidden")), F.lit(HIDDEN_PARTS)) == 0
    sample = written(labelled.join(suffixes, "_suffix", "left")
                     .withColumns(_suffix_features(*[F.when(~hidden, c) for c in other_half]))
                     .select("_blocked", *columns)
                     .orderBy(F.xxhash64(*columns)).limit(max_rows), "url-rows")
    classes = {row["_blocked"]: row["count"]
               for row in sample.groupBy("_blocked").count().collect()}
    if len(classes) < 2:
        other = F.lit("block" if 1.0 in classes else "allow")
        judged = urls
    else:
        assembler = VectorAssembler(inputCols=columns, outputCol="_features")
        even = F.when(F.col("_blocked") == 1, 1 / classes[1.0]).otherwise(1 / classes[0.0])
        weighted = sample.withColumn("_weight", even * sum(classes.values()) / 2)
        trees = GBTClassifier(featuresCol="_features", labelCol="_blocked", maxIter=TREES,
                              maxDepth=DEPTH, seed=7, predictionCol="_prediction",
                              weightCol="_weight").fit(assembler.transform(weighted))
        trees.setRawPredictionCol("_raw").setProbabilityCol("_probability")
        both = [(F.col(f"_{name}_0") + F.col(f"_{name}_1")) / 2 for name in ("rows", "blocked")]
        judged = trees.transform(assembler.transform(
            urls.join(suffixes, "_suffix", "left").withColumns(_suffix_features(*both))))
        other = F.when(F.col("_prediction") == 1, "block").otherwise("allow")
    return judged.select(*kept, "host", "path", "rule",
                         F.coalesce("_label", other).alias("verdict"))
