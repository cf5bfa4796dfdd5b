"""Quality scores: logistic regression over hashed word n-grams.

A text is cut into words and runs of other marks. Each token and each pair of
neighbours is hashed to one of 2^18 slots; a slot's value is its share of the
text's n-grams. A token that repeats one of the two before it counts as the same
special token whatever it says, so that the model can tell stuttering texts.

The weights come from follow-the-regularised-leader updates (FTRL-proximal).
Several learners pass over their own labelled rows from a common start, and their
states are averaged before the next pass. A text's score is the sparse dot product
of its slots with the weights, put through the logistic function.

The fit uses at most ``max_rows`` labelled rows, drawn by a hash of their id;
scoring reads every text in full.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, with_columns, written
from candela.session import cached

MAX_ROWS = 20_000
ROWS_PER_LEARNER = 2_500
PASSES = 4

SLOT_BITS = 18
BIAS = 1 << SLOT_BITS  # the slot after the hashed ones, 1 in every text
SCALE = 10.0           # a slot's value is this times its share of the n-grams

# Learning rate, its smoothing, and the two penalties of FTRL-proximal.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-3

TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEATED = np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd 64-bit multipliers
KNOWN_TOKENS, KNOWN_CHARS = 300_000, 40


class TokenHashes(dict):
    """Hashes of tokens; remembers short ones, up to `KNOWN_TOKENS`."""

    def __missing__(self, token: str) -> int:
        number = zlib.crc32(token.encode("utf-8", "replace"))
        if len(token) <= KNOWN_CHARS:
            if len(self) >= KNOWN_TOKENS:
                self.clear()
            self[token] = number
        return number


def text_slots(text: str, hashes: TokenHashes) -> np.ndarray:
    """The slot of every token and of every pair of neighbours, with repeats."""
    tokens = TOKEN.findall(text.lower())
    codes = np.fromiter(map(hashes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    again = np.zeros(len(codes), dtype=bool)
    again[1:] |= codes[1:] == codes[:-1]
    again[2:] |= codes[2:] == codes[:-2]
    codes[again] = REPEATED
    mixed = codes * MIX[0]
    pairs = mixed[:-1] + codes[1:] * MIX[1]
    return (np.concatenate([mixed, pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class Learner:
    """FTRL-proximal state: the adjusted gradient sum and the squared one by slot."""

    gradients: np.ndarray
    squares: np.ndarray

    @classmethod
    def fresh(cls) -> Learner:
        return cls(np.zeros(BIAS + 1), np.zeros(BIAS + 1))

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.gradients[slots]
        rate = (BETA + np.sqrt(self.squares[slots])) / ALPHA + L2
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / rate

    def learn(self, slots: np.ndarray, values: np.ndarray, label: float) -> None:
        """One update from a text's distinct slots."""
        held = self.weights(slots)
        slope = (_logistic(held @ values) - label) * values
        before = self.squares[slots]
        after = before + slope * slope
        self.gradients[slots] += slope - (np.sqrt(after) - np.sqrt(before)) / ALPHA * held
        self.squares[slots] = after


def _logistic(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _training_rows(labelled: DataFrame) -> DataFrame:
    """Distinct slots of each labelled text, and how often it has them."""
    kinds = "place bigint, label double, slots array<int>, times array<int>"
    _, arrow = output_schema(labelled.select(), kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TokenHashes()
        for batch in slices(batches):
            counted = [np.unique(text_slots(text or "", hashes), return_counts=True)
                       for text in batch.column("text").to_pylist()]
            yield with_columns(batch, arrow, slots=[slots for slots, _ in counted],
                               times=[times for _, times in counted])

    return labelled.mapInArrow(run, kinds)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
          max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights by slot, learnt from ``text`` of ``docs`` and 0 or 1 in ``labels``.

    At most ``max_rows`` labels are used. Labels that are null or neither 0 nor 1,
    and those without a document, are left out; a null text counts as an empty one.
    Without any label all weights are 0, which scores every text 0.5.
    """
    place = F.xxhash64(F.lit(13), id_column)
    usable = (labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column), F.col(label).cast("double").alias("label"),
                      place.alias("place")))
    # About twice the rows needed are sorted, however many labels there are.
    share = F.pmod("place", F.lit(max(1, usable.count()))) < 2 * max_rows
    drawn = usable.where(share).orderBy("place", "label").limit(max_rows)
    texts = docs.select(id_column, "text").join(F.broadcast(drawn), id_column)
    rows = written(_training_rows(texts.select("place", "label", "text")), "quality_rows")
    learners = -(-rows.count() // ROWS_PER_LEARNER)
    state = Learner.fresh()
    if learners:
        with cached(_dealt(rows, learners)) as lessons:
            for _ in range(PASSES):
                state = _next_pass(lessons, state, learners)
    return state.weights()


def _dealt(rows: DataFrame, learners: int) -> DataFrame:
    """``rows`` by learner, each learner's in order and in one partition."""
    return (rows.withColumn("learner", F.pmod("place", F.lit(learners)))
            .repartition(learners, "learner").sortWithinPartitions("learner", "place", "label"))


def _moves(lessons: DataFrame, start: Learner) -> DataFrame:
    """(slot, gradient, square): how each learner's rows change the ``start`` state.

    Learners read their rows where `_dealt` put them, so that a pass moves no texts.
    """

    def moved(state: Learner) -> pa.RecordBatch:
        changed = np.flatnonzero(state.squares != start.squares)
        return pa.RecordBatch.from_pydict({
            "slot": pa.array(changed, pa.int32()),
            "gradient": (state.gradients - start.gradients)[changed],
            "square": (state.squares - start.squares)[changed]})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = state = None
        for batch in batches:
            for number, label, slots, times in zip(
                    batch["learner"].to_pylist(), batch["label"].to_pylist(), batch["slots"],
                    batch["times"], strict=True):
                if number != learner:
                    if state:
                        yield moved(state)
                    learner, state = number, Learner(start.gradients.copy(), start.squares.copy())
                times = times.values.to_numpy()
                state.learn(np.append(slots.values.to_numpy(), BIAS),
                            np.append(times * (SCALE / max(1, times.sum())), 1.0), label)
        if state:
            yield moved(state)

    return lessons.mapInArrow(learn, "slot int, gradient double, square double")


def _next_pass(lessons: DataFrame, start: Learner, learners: int) -> Learner:
    """Every learner goes through its rows once; the mean of their states."""
    moved = (_moves(lessons, start).groupBy("slot")
             .agg(F.sum("gradient").alias("gradient"), F.sum("square").alias("square")).toPandas())
    after = Learner(start.gradients.copy(), start.squares.copy())
    after.gradients[moved["slot"]] += moved["gradient"] / learners
    after.squares[moved["slot"]] += moved["square"] / learners
    return after


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` without ``text``, plus ``score``: the probability of label 1.

    Null and empty texts, and texts of white space alone, get the score that the
    model gives to a text without any n-gram. An existing score column is replaced.
    """
    schema, arrow = output_schema(docs.drop("text"), "score double")
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TokenHashes()
        for batch in slices(batches):
            margins = np.full(batch.num_rows, weights[BIAS], dtype=np.float64)
            for row, text in enumerate(batch.column("text").to_pylist()):
                slots = text_slots(text or "", hashes)
                if len(slots):
                    margins[row] += SCALE * weights[slots].mean(dtype=np.float64)
            yield with_columns(batch, arrow, score=_logistic(margins))

    return docs.mapInArrow(run, schema)
