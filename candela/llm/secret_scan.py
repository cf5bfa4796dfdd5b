"""Secret scan with corpus-wide ownership frequencies.

Three patterns find secrets wherever they stand (`BASE_KINDS`). A fourth finds
long opaque strings, in which capitals, small letters and digits alternate as in
a random key; paths, rules of dashes and long words do not. Many of them are
harmless all the same. What tells them apart is who has them: the hash of each
candidate is counted over the whole corpus by distinct owners and
repositories. A value that several owners or many repositories have was copied
from an example; one that few places of a single owner have looks live. Opaque
strings are reported only when they look live.

Positions come from built-in functions: a text is split at the matches, and the
lengths of gaps and matches add up to offsets. Only hashes of candidates are
kept or shuffled, never texts or secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import written

# Kind, pattern, the group whose length counts, and its least length.
BASE_KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Runs of 16 or more; shorter ones cannot be a match.
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# A whole run of 24 or more with a capital, a small letter, and twice a letter
# right after a digit. A slash ends a run, so that paths fall apart.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+_=-])"
                    r"(?=[a-z0-9+_=-]*[A-Z])(?=[A-Z0-9+_=-]*[a-z])"
                    r"(?=[A-Za-z0-9+_=-]*[0-9][A-Za-z][A-Za-z0-9+_=-]*[0-9][A-Za-z])"
                    r"[A-Za-z0-9+_=-]{24,}", 0, 24)
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, number: int, kind: tuple) -> Column:
    """Matches of one kind as an array of `SPAN`, ``value`` being a hash."""
    _, pattern, group, least = kind
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast(f"array<{SPAN}>")

    def add(held: Column, part: Column) -> Column:
        start = (held["at"] + F.length(part["gap"])).cast("int")
        end = (start + F.length(part["all"])).cast("int")
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        F.md5(part["own"]).alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["own"]) >= least, F.concat(held["spans"], F.array(span)))
            .otherwise(held["spans"]).alias("spans"))

    parts = F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("all"), counted.alias("own")),
                    F.lit(1), F.size(found))
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``."""
    return F.filter(spans, lambda x: ~F.exists(
        others, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def scan_secrets(docs: DataFrame, owner_column: str = "source", repository_column: str = "doc_id",
                 keep: tuple[str, ...] = ("doc_id",),
                 example_owners: int = EXAMPLE_OWNERS,
                 example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Secrets in each text, one row per row of ``docs``.

    Returns the ``keep`` columns, ``base`` and ``spans``: arrays of structs
    (start, kind, end, owners, repositories, live) sorted by start and kind.
    Offsets count code points, the end is exclusive; kinds number `BASE_KINDS`
    and `OPAQUE` from 0. ``live`` is false for values that ``example_owners``
    owners or ``example_repositories`` repositories share. ``base`` has the three
    base kinds, ``spans`` also the opaque strings that look live. A null text has
    no span; rows without an owner count as one owner, and so do those without a
    repository.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.sort_array(F.concat(*[_spans(F.col("_text"), number, kind)
                                   for number, kind in enumerate(BASE_KINDS)]))
    mixed = F.col("_text").rlike(OPAQUE[1])
    found = written(
        docs.select(*keep, F.col(owner_column).alias("_owner"),
                    F.col(repository_column).alias("_repository"), text.alias("_text"))
        .withColumn("_base", base)
        .withColumn("_opaque", F.when(mixed, _spans(F.col("_text"), len(BASE_KINDS), OPAQUE)))
        .select(*keep, "_owner", "_repository", "_base",
                F.coalesce(_apart(F.col("_opaque"), F.col("_base")),
                           F.array().cast(f"array<{SPAN}>")).alias("_opaque"))
        .withColumn("_row", F.monotonically_increasing_id()), "secret-spans")
    candidates = found.select("_row", "_owner", "_repository",
                              F.explode(F.concat("_base", "_opaque")).alias("span"))
    owners = written(
        candidates.groupBy(F.col("span.value").alias("value"),
                           F.coalesce(F.col("_owner").cast("string"), F.lit("")).alias("_owner"))
        .agg(F.countDistinct(F.coalesce(F.col("_repository").cast("string"), F.lit("")))
             .alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"),
                              F.sum("repositories").alias("repositories")), "secret-owners")
    judged = candidates.join(owners, F.col("span.value") == F.col("value"))
    live = ((F.col("owners") < example_owners)
            & (F.col("repositories") < example_repositories))
    spans = judged.where(live | (F.col("span.kind") < len(BASE_KINDS))).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "owners",
                                             "repositories", live.alias("live")))).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,owners:bigint,"
                          "repositories:bigint,live:boolean>>")
    return (found.select(*keep, "_row").join(spans, "_row", "left")
            .withColumn("spans", F.coalesce("spans", none))
            .withColumn("base", F.filter("spans", lambda x: x["kind"] < len(BASE_KINDS)))
            .select(*keep, "base", "spans"))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind[0]) for kind in (*BASE_KINDS, OPAQUE)])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
