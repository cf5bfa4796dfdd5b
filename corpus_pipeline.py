"""A pipeline that turns a folder of raw documents into training tokens.

Stages run in order. Each takes (spark, docs, folder) and returns a DataFrame,
which is written as Parquet and read again for the next stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, jaccard_join, language_id, line_dedup, pieces
from candela.llm.tables import small_side, written
from candela.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages; label the others."""
    model = language_id.train(docs)
    found = language_id.identify_languages(docs, model).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share."""
    kept = line_dedup.drop_repeated_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
                           ).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the lowest id, of each group of near copies."""
    groups = jaccard_join.near_duplicates(docs, shingle=5, percent=80)
    copies = written(groups.where("doc_id != component_id").select("doc_id"), "copies")
    return docs.join(small_side(copies, 8), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with the tokenizer in the folder named by TOKENIZER_DIR."""
    model = pieces.PieceModel.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, model).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_repeated_lines),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmarks),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
