"""Ranked lexical search: the best documents for each query, exactly.

A document is a vector of term impacts, a query one of term weights, and the score
is their inner product, computed in integers:

* weight of a term: floor(1000 * ln((2 N + 2) / (2 df + 1)));
* impact of a term in a document: 10^9 tf div (1000 tf + 8 m), with
  m = 25 + (75 n N) div L.

N counts the documents with a term, df those with this term, L all terms, n the
document's terms and tf this term's occurrences in it.

The search follows LEMP. Only terms of the queries are kept in the vectors, which
changes no score. The documents with the most of these terms, whose vectors are
among the longest, are searched first; the scores found there are thresholds for
all others. These are searched where they lie: ordered by length and cut into
buckets. By the Cauchy-Schwarz inequality a
query can skip a bucket whose longest vector cannot reach its threshold. Otherwise
it reads its heaviest terms, as many as it takes until the rest cannot reach the
threshold alone, and bounds every document that has one of them by what these terms
give plus the product of the remaining lengths. The survivors are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, written

# Everything that is no term character becomes a space; A-Z become lower case. A term
# is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()

TOP = 10
QUERY_CHARS = 2_000_000     # characters of queries searched at once
HEAD_DOCS = 2_000           # documents searched first, for the thresholds
BUCKET_DOCS = 8_192
CHUNK_PAIRS = 4_000_000     # (document, term) pairs held by a task
SLACK = 1 + 1e-9            # bounds are computed in doubles, scores in integers


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """A block of queries and the numbers of their terms."""

    numbers: dict[bytes, int]
    ids: list
    terms: list[np.ndarray]      # distinct term numbers of each query
    repeats: list[np.ndarray]    # how often the query has each

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        numbers: dict[bytes, int] = {}
        ids, terms, repeats = [], [], []
        for query, text in rows:
            held = [numbers.setdefault(term, len(numbers)) for term in terms_of(text)]
            if held:
                found, times = np.unique(held, return_counts=True)
                ids.append(query)
                terms.append(found)
                repeats.append(times)
        return cls(numbers, ids, terms, repeats)


def _count_terms(docs: DataFrame, id_column: str, queries: Queries) -> DataFrame:
    """Each document's id, its number of terms, and how often it has each query term."""
    numbers = queries.numbers
    added = "n_terms bigint, terms array<int>, times array<int>"
    schema, arrow = output_schema(docs.select(id_column), added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = [terms_of(text or "") for text in batch.column("text").to_pylist()]
            sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
            found = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)),
                                dtype=np.int64, count=sizes.sum())
            places = np.repeat(np.arange(len(split)), sizes) * len(numbers) + found
            pairs, times = np.unique(places[found >= 0], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(len(split) + 1) * len(numbers))
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(sizes),
                 pa.ListArray.from_arrays(offsets, pa.array(pairs % len(numbers), pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], schema=arrow)

    return docs.select(id_column, "text").mapInArrow(run, schema)


@dataclass
class Corpus:
    """Counts over all documents that the scores need."""

    docs: int
    terms: int
    weights: np.ndarray  # by term number

    @classmethod
    def of(cls, counted: DataFrame, size: int) -> Corpus:
        totals = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        docs, terms = totals[0], totals[1] or 0
        held = np.zeros(size)
        for term, number in counted.select(F.explode("terms").alias("term")).groupBy(
                "term").count().collect():
            held[term] = number
        weights = np.floor(1000 * np.log((2.0 * docs + 2) / (2 * held + 1)))
        return cls(docs, terms, weights.astype(np.int64))


@dataclass
class Vectors:
    """Impact vectors of some documents, as (document, term, impact) pairs."""

    ids: pa.Array
    starts: np.ndarray   # offsets of each document's pairs
    terms: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch], corpus: Corpus) -> Vectors:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, n_terms, terms, times = (table.column(i).combine_chunks() for i in range(4))
        sizes = terms.value_lengths().to_numpy()
        # In Python integers, as the products can pass 64 bits in huge corpora.
        lengths = [25 + 75 * n * corpus.docs // max(1, corpus.terms) for n in n_terms.to_pylist()]
        times = times.flatten().to_numpy().astype(np.int64)
        impacts = 10**9 * times // (1000 * times + 8 * np.repeat(np.array(lengths, np.int64), sizes))
        return cls(ids, np.r_[0, np.cumsum(sizes)], terms.flatten().to_numpy(), impacts)

    def lengths(self) -> np.ndarray:
        """The Euclidean length of each vector."""
        sums = np.r_[0, np.cumsum(self.impacts.astype(np.float64) ** 2)]
        return np.sqrt(np.diff(sums[self.starts])) * SLACK


class Bucket:
    """Documents of similar length, with their pairs ordered by term."""

    def __init__(self, vectors: Vectors, docs: np.ndarray, lengths: np.ndarray, size: int):
        self.docs, self.lengths = docs, lengths
        starts, sizes = vectors.starts[docs], np.diff(vectors.starts)[docs]
        pairs = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        order = np.argsort(vectors.terms[pairs], kind="stable")
        self.rows = np.repeat(np.arange(len(docs)), sizes)[order]
        self.impacts = vectors.impacts[pairs][order]
        self.starts = np.searchsorted(vectors.terms[pairs][order], np.arange(size + 1))

    def holders(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that have the term, and its impacts there."""
        held = slice(self.starts[term], self.starts[term + 1])
        return self.rows[held], self.impacts[held]

    def search(self, terms: np.ndarray, weights: np.ndarray,
               least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score ``least`` or more, and their scores.

        ``terms`` come with the largest weights first.
        """
        rest = np.sqrt(np.cumsum((weights.astype(np.float64) ** 2)[::-1])[::-1]) * SLACK
        read = int(np.count_nonzero(rest * self.lengths[0] >= least))
        if not read:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        size = len(self.docs)
        scores, squares = np.zeros(size, np.int64), np.zeros(size)
        for term, weight in zip(terms[:read], weights[:read], strict=True):
            rows, impacts = self.holders(term)
            scores[rows] += weight * impacts
            squares[rows] += impacts.astype(np.float64) ** 2
        alive = scores > 0
        if read < len(terms):
            left = np.sqrt(np.maximum(self.lengths ** 2 - squares, 0))
            alive &= scores * SLACK + rest[read] * left >= least
            for term, weight in zip(terms[read:], weights[read:], strict=True):
                rows, impacts = self.holders(term)
                kept = alive[rows]
                scores[rows[kept]] += weight * impacts[kept]
        rows = np.flatnonzero(alive & (scores >= least))
        return rows, scores[rows]


def _place(found: tuple) -> tuple:
    """Highest score first, then the lowest id, a null one before all others."""
    return found[0], found[1] is not None, found[1]


def _search(counted: DataFrame, id_column: str, queries: Queries, corpus: Corpus,
            least: np.ndarray, top: int) -> DataFrame:
    """The best documents of each part of ``counted``: query number, id and score.

    ``least`` has the score that each query's results must reach.
    """
    schema, arrow = output_schema(counted.select(id_column), "query int, score bigint")
    asked = []
    for terms, repeats in zip(queries.terms, queries.repeats, strict=True):
        weights = corpus.weights[terms] * repeats
        order = np.argsort(-weights, kind="stable")
        order = order[weights[order] > 0]
        asked.append((terms[order], weights[order]))

    def best_of(batches: list[pa.RecordBatch], least: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Search some documents; raises ``least`` to the scores found."""
        vectors = Vectors.of(batches, corpus)
        lengths = vectors.lengths()
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        found: list[list[tuple]] = [[] for _ in asked]
        for start in range(0, len(order), BUCKET_DOCS):
            docs = order[start:start + BUCKET_DOCS]
            bucket = Bucket(vectors, docs, lengths[docs], len(queries.numbers))
            for query, (terms, weights) in enumerate(asked):
                rows, scores = bucket.search(terms, weights, least[query])
                if len(rows):
                    ids = vectors.ids.take(pa.array(docs[rows])).to_pylist()
                    found[query] = sorted(
                        chain(found[query], zip((-scores).tolist(), ids, strict=True)),
                        key=_place)[:top]
                    if len(found[query]) == top:
                        least[query] = max(least[query], -found[query][-1][0])
        numbers = np.repeat(np.arange(len(asked)), list(map(len, found)))
        if len(numbers):
            scores, ids = zip(*chain.from_iterable(found), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, arrow.field(0).type), pa.array(numbers, pa.int32()),
                 pa.array([-score for score in scores], pa.int64())], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs, reached = [], 0, least.copy()
        for batch in batches:
            held.append(batch)
            pairs += len(batch.column("terms").flatten())
            if pairs >= CHUNK_PAIRS:
                yield from best_of(held, reached)
                held, pairs = [], 0
        if held:
            yield from best_of(held, reached)

    return counted.select(id_column, "n_terms", "terms", "times").mapInArrow(run, schema)


def _head(counted: DataFrame) -> DataFrame:
    """The documents with the most query terms: `HEAD_DOCS`, and those equal to the last."""
    sizes = counted.groupBy(F.size("terms").alias("size")).count().collect()
    held = least = 0
    for size, docs in sorted(map(tuple, sizes), reverse=True):
        held, least = held + docs, size
        if held >= HEAD_DOCS:
            break
    return counted.where(F.size("terms") >= least)


def _ranked(found: DataFrame, id_column: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _blocks(queries: DataFrame, query_column: str, limit: int) -> Iterator[Queries]:
    """The queries in blocks of about ``limit`` characters."""
    rows = queries.select(query_column, "text").where("text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // limit)
    if blocks > 1:
        # Numbers by row, so that copies of one query spread over the blocks.
        rows = written(rows.withColumn(
            "block", F.monotonically_increasing_id() % blocks), "queries")
    for block in range(blocks):
        part = rows if blocks == 1 else rows.where(F.col("block") == block)
        yield Queries.of([tuple(row)[:2] for row in part.collect()])


def rank_documents(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id",
                   query_column: str = "item_id", top: int = TOP,
                   query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``top`` documents with the highest positive scores for each query.

    Both tables have a ``text``. Result: the query's id, rank from 1, the document's
    id and score; equal scores are ranked by ascending document id. Fewer rows come
    back where fewer documents score. Null texts and those without a term match
    nothing, and are no part of the counts. Queries that repeat are ranked each by
    itself, repeated documents too.
    """
    spark = docs.sparkSession
    kinds = dict(docs.dtypes)[id_column], dict(queries.dtypes)[query_column]
    parts = []
    for block in _blocks(queries, query_column, query_chars):
        if not block.ids:
            continue
        counted = written(_count_terms(docs, id_column, block), "term_counts")
        corpus = Corpus.of(counted, len(block.numbers))
        least = np.ones(len(block.ids), dtype=np.int64)
        for row in _ranked(_search(_head(counted), id_column, block, corpus, least, top), id_column,
                           top).where(F.col("rank") == top).collect():
            least[row["query"]] = row["score"]
        found = _ranked(_search(counted, id_column, block, corpus, least, top), id_column, top)
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"query int, `{query_column}` {kinds[1]}")
        parts.append(found.join(F.broadcast(ids), "query")
                     .select(query_column, "rank", id_column, "score"))
    if not parts:
        return spark.createDataFrame(
            [], f"`{query_column}` {kinds[1]}, rank int, `{id_column}` {kinds[0]}, score bigint")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionAll(part)
    return result
