"""The corpus operators applied to a folder of tables.

Each job reads whole tables, calls one operator and returns its rows with the
digests that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    language_id,
    lexical_search,
    line_dedup,
    pieces,
    quality,
    secret_scan,
    suffix_dedup,
    toxicity,
    url_filter,
)
from candela.sources.tables import read_table


URL_RULES = [
    url_filter.Rule("com/", "allow"),
    url_filter.Rule("example.com/en/", "block"),
    url_filter.Rule("www.example.com/en/", "allow"),
    url_filter.Rule("net/es/", "block"),
    url_filter.Rule("net/fr/", "block"),
]


def _part(column: str, parts: int) -> Column:
    """A repeatable part number (0 to parts - 1) of each id, for held-out rows."""
    return F.crc32(F.col(column).cast("string")) % parts


def _digest(column: str) -> Column:
    return F.sha2(F.coalesce(F.col(column), F.lit("")), 256)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again to show that nothing is lost.

    ``tokenizer_dir`` holds piece_bpe_32k.model; by default it is the folder
    named by the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = pieces.PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(_part("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_part("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    weights = quality.train(docs, labels.where(_part("doc_id", 5) != 0))
    return quality.score(docs, weights).select(
        "doc_id", (_part("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lexical_search.rank_documents(docs, read_table(spark, folder, "benchmark"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    In the copy, the last third of the text gives way to the start of the
    document with the next lower id.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = fingerprints.add_fingerprint(docs, "text", "lanes")
    rows = fingerprints.with_next(hashed, ["text", "lanes"])
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (rows.withColumn("n_chars", F.length("text").cast("bigint"))
              .withColumn("edited", F.concat(
                  F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")),
                  F.substring("next_text", F.lit(1), third)))
              .select("doc_id", "n_chars", "lanes", "next_lanes", "edited"))
    edited = fingerprints.add_fingerprint(edited, "edited", "edited_lanes")
    return edited.select(
        "doc_id", "n_chars", _digest("edited").alias("edited_sha256"),
        fingerprints.as_text(F.col("lanes")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        fingerprints.likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the rules or by what its URL looks like."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with how many sources share them."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    count = lambda number: F.size(F.filter("base", lambda x: x["kind"] == number)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).alias("n_live"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicates(docs, shingle=4, percent=85)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_passages(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
