"""Toxicity scores: gradient-boosted trees over dense text features.

The lexicon is learnt from the labelled texts: words that are found much more
often in toxic ones. Each text then gets a few dense features (`FEATURES`):
densities of lexicon words, how many of them stand near a second-person
pronoun, and rates of capitals, punctuation and obfuscated words. Spark ML's
gradient-boosted trees score the features, and an isotonic regression on
labelled rows that the trees have not seen turns their scores into
probabilities.

The lexicon is counted over all labelled texts. The trees are fitted on at most
``max_rows`` of them, drawn by a hash of their id; scoring reads every text in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, small_side, with_columns, written

MAX_ROWS = 20_000
# A lexicon word is in at least so many toxic texts, so many times as often as in
# others, and so many standard deviations more often than chance would have it.
MIN_DOCS, MIN_RATIO, MIN_DEVIATIONS = 5, 4.0, 5.0
TREES, DEPTH = 20, 3
NEAR_WORDS = 4

FEATURES = ("lexicon share", "lexicon words", "lexicon words near a second person",
            "obfuscated lexicon share", "capitals", "exclamation and question marks",
            "other punctuation", "obfuscated words", "length")

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine "
    "ihr euch euer eure tú ti tus usted ustedes vosotros".split())

# Characters that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
                            "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None,
                            "_": None})

LETTERS = re.compile(r"[^\W\d_]+")
# Starts at the first letter of a run, so that a long run is read once.
OBFUSCATED = re.compile(r"(?<![^\W\d_])[^\W\d_]+[\d@$!*._-]+[^\W\d_]\S*")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
LOUD = re.compile(r"[!?]")
OTHER_MARKS = re.compile(r"[^\w\s!?]")


def _count(pattern: re.Pattern, text: str) -> int:
    return len(pattern.findall(text))


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of `FEATURES` for one text; all 0 for an empty one."""
    words = LETTERS.findall(text.lower())
    if not text:
        return [0.0] * len(FEATURES)
    n_words, n_chars = max(1, len(words)), len(text)
    hits = [place for place, word in enumerate(words) if word in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR_WORDS):at + NEAR_WORDS + 1])
               for at in hits)
    hidden = OBFUSCATED.findall(text)
    plain = sum(word.lower().translate(LOOKALIKES).strip(",;:?\"'()") in lexicon
                for word in hidden)
    return [len(hits) / n_words, np.log1p(len(hits)), np.log1p(near), plain / n_words,
            _count(CAPITAL, text) / n_chars, _count(LOUD, text) / n_chars,
            _count(OTHER_MARKS, text) / n_chars, len(hidden) / n_words, np.log1p(n_chars)]


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Words found much more often in toxic texts than in others, from text and toxic."""
    words = labelled.select(
        "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    totals = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    toxic, clean = (totals["t"] or 0) + 1, (totals["c"] or 0) + 1
    ratio = ((F.col("t") + 0.5) / toxic) / ((F.col("c") + 0.5) / clean)
    expected = (F.col("t") + F.col("c")) * (toxic / (toxic + clean))
    found = (words.where("word != ''").groupBy("word")
             .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
             .where((F.col("t") >= MIN_DOCS) & (ratio >= MIN_RATIO)
                    & (F.col("t") - expected >= MIN_DEVIATIONS * F.sqrt(expected))))
    return frozenset(row["word"] for row in found.collect())


def add_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``docs`` without text, plus ``features`` (array<double>)."""
    schema, arrow = output_schema(docs.drop("text"), "features array<double>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield with_columns(batch, arrow, features=[
                text_features(text or "", lexicon) for text in batch.column("text").to_pylist()])

    return docs.mapInArrow(run, schema)


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``.

    All labels count for the lexicon. At most ``max_rows`` are used for the rest;
    every fourth of them calibrates. Rows without a label or text are left out. When only one class is left, the model gives
    the share of toxic labels as every score.
    """
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
              .select(id_column, F.col("toxic").cast("double").alias("toxic")))
    drawn = usable.orderBy(F.xxhash64(id_column), "toxic").limit(max_rows)
    texts = docs.select(id_column, "text").where("text is not null")
    labelled = written(texts.join(F.broadcast(drawn), id_column), "toxicity-rows")
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = learn_lexicon(texts.join(small_side(usable, 16), id_column))
    if rate in (0.0, 1.0):
        return ToxicityModel(lexicon, None, None, rate)
    rows = written(add_features(labelled, lexicon), "toxicity-features").select(
        "toxic", array_to_vector("features").alias("features"),
        (F.pmod(F.xxhash64(F.lit(1), id_column), F.lit(4)) == 0).alias("calibrates"))
    fitted = rows.where("not calibrates")
    if fitted.select("toxic").distinct().count() < 2:
        fitted = rows
    trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(fitted)
    scored = _margin(trees.transform(rows.where("calibrates")))
    if scored.isEmpty():
        scored = _margin(trees.transform(rows))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic",
                                     predictionCol="score").fit(scored)
    return ToxicityModel(lexicon, trees, calibration, rate)


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "probability", "prediction", "features")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without ``text``, plus ``score``: the probability of being toxic.

    Null and empty texts are scored as texts without any of the features.
    Columns named features, margin, score, rawPrediction, probability and
    prediction are replaced or dropped.
    """
    docs = docs.drop("score", "margin", "rawPrediction", "probability", "prediction")
    if model.trees is None:
        return docs.drop("text", "features").withColumn("score", F.lit(float(model.base_rate)))
    rows = add_features(docs, model.lexicon).withColumn("features", array_to_vector("features"))
    scored = model.calibration.transform(_margin(model.trees.transform(rows)))
    return scored.drop("margin").withColumn(
        "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))
