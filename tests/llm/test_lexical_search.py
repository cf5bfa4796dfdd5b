"""Ranked search against a plain scan of all documents."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {capital: capital + 32 for capital in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def _scan(docs, queries, top=10):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    counts = [(doc, held, sum(held.values())) for doc, held in counts if held]
    total, df = sum(size for *_, size in counts), Counter()
    for _, held, _ in counts:
        df.update(held.keys())
    weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
              for _, text in queries for t in _terms(text)}
    rows = []
    for query, text in queries:
        scores = []
        for doc, held, size in counts:
            m = 100 - 75 + 75 * size * len(counts) // total
            score = sum(weight[t] * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                        for t in _terms(text))
            if score > 0:
                scores.append((-score, doc))
        rows += [(query, rank, doc, -score)
                 for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def _random_texts(count, seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A1", "a1", "🙂x"]
    marks = [" ", ", ", "\n", "_", "\x7f"]
    return [(number, "".join(draw.choice(words[:draw.randint(1, len(words))]) + draw.choice(marks)
                             for _ in range(draw.randint(0, 40)))) for number in range(count)]


def test_equals_a_scan_of_all_documents(spark, monkeypatch):
    """Small buckets, few first documents and several blocks of queries."""
    docs, queries = _random_texts(700, 1), _random_texts(30, 2)
    monkeypatch.setattr(lexical_search, "HEAD_DOCS", 20)
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id int, text string").repartition(5),
        spark.createDataFrame(queries, "item_id int, text string"), query_chars=1500)
    assert sorted(map(tuple, found.collect())) == _scan(docs, queries)


def test_buckets_leave_out_nothing_that_reaches_the_threshold():
    """The pruned search of every bucket equals full scores, at any threshold."""
    texts = [text for _, text in _random_texts(500, 3)]
    queries = lexical_search.Queries.of(_random_texts(20, 4))
    size = len(queries.numbers)
    counts = [Counter(queries.numbers[t] for t in lexical_search.terms_of(text)
                      if t in queries.numbers) for text in texts]
    batch = pa.RecordBatch.from_pydict({
        "doc_id": range(500), "n_terms": [len(lexical_search.terms_of(t)) for t in texts],
        "terms": pa.array([list(c) for c in counts], pa.list_(pa.int32())),
        "times": pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))})
    corpus = lexical_search.Corpus(500, 10_000, np.arange(1, size + 1) * 50)
    vectors = lexical_search.Vectors.of([batch], corpus)
    lengths = vectors.lengths()
    order = np.argsort(-lengths)
    skipped = 0
    for docs in np.array_split(order, 10):
        bucket = lexical_search.Bucket(vectors, docs, lengths[docs], size)
        for terms, repeats in zip(queries.terms, queries.repeats, strict=True):
            weights = corpus.weights[terms] * repeats
            heavy = np.argsort(-weights)
            rows, scores = bucket.search(terms[heavy], weights[heavy], 1)
            every = dict(zip(rows.tolist(), scores.tolist(), strict=True))
            for least in sorted(every.values())[::7]:
                rows, scores = bucket.search(terms[heavy], weights[heavy], least)
                assert dict(zip(rows.tolist(), scores.tolist(), strict=True)) == {
                    row: score for row, score in every.items() if score >= least}
            skipped += not len(bucket.search(terms[heavy], weights[heavy], 10**15)[0])
    assert skipped


def test_odd_rows(spark):
    """Nulls, ties, copies, long texts, and tables without rows or terms."""
    docs = [(None, "apple"), (1, None), (2, ""), (3, "apple pie"), (3, "apple pie"),
            (4, "apple pie"), (5, "b" * 300_000 + " apple"), (6, "?!")]
    kinds = "doc_id int, text string, score string"
    docs = spark.createDataFrame([(*row, "x") for row in docs], kinds)
    queries = spark.createDataFrame([(1, "pie"), (1, "pie"), (2, None), (3, "!"), (None, "none")],
                                    "item_id int, text string")
    found = lexical_search.rank_documents(docs, queries, top=3)
    assert sorted((row["item_id"], row["rank"], row["doc_id"]) for row in found.collect()) == [
        (1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3), (1, 3, 4), (1, 3, 4)]
    assert lexical_search.rank_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_search_over_a_table_folder(spark, tables_root, folder):
    folder = os.path.join(tables_root, folder)
    docs, items = (
        [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = jobs.benchmark_search(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _scan(docs, items)
