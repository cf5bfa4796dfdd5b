"""Document fingerprints: a homomorphic hash of a text's paragraphs.

Every paragraph (line) is hashed to a wide vector of integers, and a document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo a power of
two. Sums do not depend on the order, so texts with the same paragraphs have
the same fingerprint, and a paragraph is inserted or deleted by adding or
subtracting its vector - without reading the rest of the text.

The vector has three parts:

* `EXACT` lanes of the hash of the whole paragraph, which tell texts apart;
* the number of its pieces (up to 32 characters between punctuation marks);
* `PACKED` integers with two 30-bit counters each: how many pieces have a 1
  in each of 60 bits of their hash. The counters of two similar texts rise and
  fall together, so their correlation measures how much the texts share. The
  longest text that a row can hold has about 2^30 pieces, so no counter runs over.

All of it is built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.tables import small_side

EXACT = 4
PACKED = 30
LANE_BITS = 30
MODULUS_MASK = (1 << 60) - 1
COUNTER_MASK = (1 << LANE_BITS) - 1
ONE_PER_COUNTER = 1 | (1 << LANE_BITS)
PIECE = "[^.,;:!?\\n]{1,32}"
BLOCK_DOCS = 500
MAX_BOUNDS = 200
MAX_BLOCKS = 1 << 20


def _sum(hashes: Column, lane) -> Column:
    """Sum of ``lane(hash)`` modulo 2^60."""
    return F.aggregate(hashes, F.lit(0).cast("bigint"),
                       lambda total, x: (total + lane(x)).bitwiseAND(F.lit(MODULUS_MASK)))


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the fingerprint of column ``text`` as array<bigint>.

    A null text counts as empty: one paragraph without a character.
    """
    held = F.coalesce(F.col(text), F.lit(""))
    paragraphs = F.transform(F.split(held, "\n", -1), lambda x: F.xxhash64(x))
    pieces = F.transform(F.regexp_extract_all(held, F.lit(PIECE), F.lit(0)),
                         lambda x: F.xxhash64(x))
    hashed = df.withColumn("_paragraphs", paragraphs).withColumn("_pieces", pieces)
    exact = [_sum(F.col("_paragraphs"), lambda x, seed=seed: F.xxhash64(F.lit(seed), x)
                  .bitwiseAND(F.lit(MODULUS_MASK))) for seed in range(EXACT)]
    packed = [_sum(F.col("_pieces"), lambda x, bit=bit: F.shiftrightunsigned(x, bit)
                   .bitwiseAND(F.lit(ONE_PER_COUNTER))) for bit in range(PACKED)]
    return (hashed.withColumn(name, F.array(*exact, F.size("_pieces").cast("bigint"), *packed))
            .drop("_paragraphs", "_pieces"))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint after adding (or with -1 removing) the paragraphs of ``right``."""
    return F.zip_with(left, right, lambda a, b: (a + F.lit(sign) * b)
                      .bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint's integers as hexadecimal text, 15 digits each."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def _centred(fingerprint: Column) -> Column:
    """The 60 counters minus their expected value."""
    half = F.element_at(fingerprint, EXACT + 1) / 2
    counters = F.flatten(F.transform(
        F.slice(fingerprint, EXACT + 2, PACKED), lambda x: F.array(*[
            F.shiftright(x, LANE_BITS * place).bitwiseAND(F.lit(COUNTER_MASK))
            for place in range(2)])))
    return F.transform(counters, lambda x: x - half)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, about 0 for unrelated texts."""
    a, b = _centred(left), _centred(right)
    norm = F.sqrt(_total(F.transform(a, lambda x: x * x)) * _total(F.transform(b, lambda x: x * x)))
    shared = _total(F.zip_with(a, b, lambda x, y: x * y)) / F.when(norm > 0, norm)
    return (F.when(left == right, F.lit(1.0))
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0))))))


def _block(ids: DataFrame, id_column: str, block_docs: int) -> Column:
    """Block number of each id: ranges of ids with about as many documents each.

    The ranges come from quantiles, each cut evenly, so gaps in the ids do no harm.
    """
    count = ids.count()
    parts = max(1, min(MAX_BOUNDS, count // block_docs))
    cuts = max(1, min(MAX_BLOCKS // parts, count // (parts * block_docs)))
    shares = F.array(*[F.lit(part / parts) for part in range(parts + 1)])
    bounds = ids.agg(F.percentile_approx(id_column, shares, 10_000)).first()[0] or [0]
    bounds = sorted(set(bounds))
    held = F.array(*[F.lit(bound).cast("bigint") for bound in bounds])
    above = F.greatest(F.lit(1), F.size(F.filter(held, lambda x: x <= F.col(id_column))))
    low = F.element_at(held, above)
    wide = F.coalesce(F.get(held, above), low + 1) - low
    inside = F.floor((F.col(id_column) - low).cast("double") * cuts / wide)
    return F.coalesce(above * cuts + F.greatest(F.lit(0), F.least(F.lit(cuts - 1), inside)),
                      F.lit(0)).cast("bigint")


def with_next(docs: DataFrame, columns: list[str], id_column: str = "doc_id",
              block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` plus ``next_<column>``: values of the document with the next lower id.

    After the lowest id comes the highest. Documents are shuffled once, by blocks
    of ids; the first document of a block is also sent to the block before it.
    Repeated ids follow each other in the order of the columns' values.
    """
    ids = docs.select(id_column)
    docs = docs.withColumn("_block", _block(ids, id_column, block_docs))
    tops = docs.groupBy("_block").agg(F.max(id_column).alias("_top"))
    order = Window.orderBy(F.desc("_block"))  # at most MAX_BLOCKS rows
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = tops.select(F.coalesce(F.lag("_block").over(order), F.min("_block").over(whole))
                         .alias("_host"), "_top", F.col("_block").alias("_own"))
    sent = (docs.join(small_side(guests, 24), (F.col("_block") == F.col("_own"))
                      & F.col(id_column).eqNullSafe(F.col("_top")))
            .withColumn("_block", F.col("_host")).drop("_host", "_top", "_own"))
    rows = docs.withColumn("_guest", F.lit(0)).unionByName(sent.withColumn("_guest", F.lit(1)))
    inside = Window.partitionBy("_block").orderBy(
        "_guest", F.desc_nulls_last(id_column), *[F.col(column) for column in columns])
    following = reduce(lambda df, column: df.withColumn(
        f"next_{column}", F.lead(column).over(inside)), columns, rows)
    return following.where("_guest = 0").drop("_guest", "_block")
