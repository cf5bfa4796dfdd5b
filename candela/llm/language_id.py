"""Language ID with interpolated Kneser-Ney character models.

Each language has a character 4-gram model over white-space-separated words,
learnt from all labelled texts. The models lie in sorted arrays, in which a task
looks up the n-grams of every new word that it meets.

The arrays are sent to every task if their measured size allows it (`MODEL_BYTES`).
Otherwise the n-gram table stays in the shared folder. An n-gram's probability needs
only the n-grams with the same last character but one, so the arrays are then built
for one such character at a time. Distinct words get their scores by a join with
them, and texts by a join with their words. Both ways give the same results.

A text gets the language whose model gives the lowest cross-entropy per
character. It is rejected when that cross-entropy lies far above what texts of
the language have; the limit is calibrated on all labelled texts and is wider for
short texts, whose cross-entropy varies more.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, small_side, with_columns, written
from candela.llm.words import Numbers

ORDER = 4
DISCOUNT = 0.75
START, END = 2, 3  # control characters that mark a word's start and end
LETTER = re.compile(r"[^\W\d_]")
FEW_DOCS = 30
REJECT_DEVIATIONS = 16.0
FLUSH_WORDS = 200_000
# Size of the sorted arrays that may be sent to every task, and of the word scores
# that a task remembers.
MODEL_BYTES = 64 << 20
KNOWN_BYTES = 96 << 20
WORD_OVERHEAD = 160
# Words sent to every task: each is at least one in so many of the corpus, so there
# are at most as many. Longer ones are left to the join.
COMMON_WORDS = 1_000_000
COMMON_CHARS = 64
UNKNOWN = "und"


def word_windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """4-gram codes of marked words, and how many each word has.

    A word of n characters has n + 1 codes: one for each character and one for
    its end, with START filling the places before the word. Characters beyond the
    basic plane take the codes of surrogates and private characters in turn, so that
    neighbours in a script differ.
    """
    pad = chr(START) * (ORDER - 1)
    text = pad + (chr(END) + pad).join(words) + chr(END)
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    chars = np.where(chars > 0xFFFF, 0xD800 + chars % 0x2100, chars)
    codes = np.zeros(len(chars) - ORDER + 1, dtype=np.uint64)
    for place in range(ORDER):
        codes = (codes << np.uint64(16)) | chars[place:len(codes) + place]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    starts = np.cumsum(lengths + ORDER - 1) - (lengths + ORDER - 1)
    first = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return codes[first + np.arange(lengths.sum())], lengths


def _find(held: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``asked`` in the sorted ``held``, and which of them it has."""
    at = np.searchsorted(held, asked)
    known = at < len(held)
    known[known] = held[at[known]] == asked[known]
    return at, known


@dataclass
class LanguageModel:
    """Sorted codes and log-probabilities by order."""

    languages: list[str]
    grams: list[np.ndarray]      # by order, sorted
    scores: list[np.ndarray]     # log2 probability, one column per language
    contexts: list[np.ndarray]   # by context length from 1, sorted
    backoffs: list[np.ndarray]   # log2 weight of the next lower order
    floor: float

    @classmethod
    def fit(cls, languages: list[str], codes: np.ndarray, counts: np.ndarray,
            letters: tuple[np.ndarray, np.ndarray] | None = None) -> LanguageModel:
        """From the distinct 4-gram codes and their counts (a column per language).

        ``codes`` can be all those with one last character but one; ``letters`` then
        has the characters of the whole table and how many others each follows.
        """
        order = np.argsort(codes)
        levels = [(codes[order].astype(np.uint64), counts[order].astype(np.float64))]
        for length in range(ORDER - 1, 0, -1):
            above, held = levels[0]
            suffix = above & np.uint64((1 << (16 * length)) - 1)
            grams, at = np.unique(suffix, return_inverse=True)
            kinds = np.zeros((len(grams), len(languages)))
            np.add.at(kinds, at, held > 0)  # continuation counts
            levels.insert(0, (grams, kinds))
        levels[0] = letters or levels[0]
        size = max(2, len(levels[0][0]))
        scores, contexts, backoffs = [], [], []
        lower = None
        for length, (grams, held) in enumerate(levels, start=1):
            before, at = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.zeros((len(before), len(languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, at, held)
            np.add.at(kinds, at, held > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if lower is None:
                below = np.full((len(grams), len(languages)), 1.0 / (4 * size))
            else:
                suffix = grams & np.uint64((1 << (16 * (length - 1))) - 1)
                below = lower[np.searchsorted(levels[length - 2][0], suffix)]
            seen = np.maximum(held - DISCOUNT, 0) / np.maximum(total, 1)[at]
            lower = seen + weight[at] * below
            scores.append(np.log2(lower).astype(np.float32))
            contexts.append(before)
            backoffs.append(np.log2(weight).astype(np.float32))
        return cls(languages, [level[0] for level in levels], scores, contexts, backoffs,
                   floor=float(np.log2(DISCOUNT / (4 * size))))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Summed log2 probability of each word, one column per language."""
        codes, lengths = word_windows(words)
        return np.add.reduceat(self.code_scores(codes), np.cumsum(lengths) - lengths, axis=0)

    def code_scores(self, codes: np.ndarray) -> np.ndarray:
        """Log2 probability of each 4-gram's last character, one column per language."""
        total = np.zeros((len(codes), len(self.languages)), dtype=np.float32)
        rows = np.arange(len(codes))
        for order in range(ORDER, 0, -1):
            codes = codes & np.uint64((1 << (16 * order)) - 1) if order < ORDER else codes
            at, known = _find(self.grams[order - 1], codes)
            total[rows[known]] += self.scores[order - 1][at[known]]
            rows, codes = rows[~known], codes[~known]
            if not len(rows):
                break
            at, held = _find(self.contexts[order - 1], codes >> np.uint64(16))
            total[rows[held]] += self.backoffs[order - 1][at[held]]
        else:
            total[rows] += self.floor
        return total


class MetWords:
    """Words that a task has met, with their scores and lengths."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.bytes = 0
        self.scores = np.zeros((0, len(self.model.languages) + 1), dtype=np.float32)

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Summed scores of each text, one column per language, then its characters."""
        if self.bytes > KNOWN_BYTES:
            self.forget()
        split = [text.lower().split() for text in texts]
        sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)),
                         dtype=np.int64, count=sizes.sum())
        if new := self.numbers.take_new():
            lengths = np.fromiter(map(len, new), dtype=np.float32, count=len(new)) + 1
            found = np.column_stack([self.model.word_scores(new), lengths]).astype(np.float32)
            self.scores = np.vstack([self.scores, found])
            self.bytes += int(lengths.sum()) + found.nbytes + WORD_OVERHEAD * len(new)
        sums = np.zeros((len(texts), self.scores.shape[1]))
        if len(filled := np.flatnonzero(sizes)):
            sums[filled] = np.add.reduceat(self.scores[at], (np.cumsum(sizes) - sizes)[filled],
                                           axis=0, dtype=np.float64)
        return sums


@dataclass
class Languages:
    """The n-gram models of all languages and the limits of the rejection."""

    names: list[str]
    grams: DataFrame | None  # lang, code, count
    letters: tuple[np.ndarray, np.ndarray]
    arrays: LanguageModel | None = None  # of the whole table, if its size allows
    usual: np.ndarray = field(default_factory=lambda: np.zeros(0))
    spread: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def columns(self) -> list[str]:
        """The column with the scores of each language."""
        return [f"s{i}" for i in range(len(self.names))]

    def deviations(self, entropy: np.ndarray, chars: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How far each text's cross-entropy lies above its language's usual one."""
        return ((entropy - self.usual[best]) * np.sqrt(np.minimum(chars, 400))
                / np.maximum(self.spread[best], 1e-3))

    def judge(self, scores: np.ndarray, chars: np.ndarray, known: np.ndarray,
              deviations: float) -> dict[str, pa.Array]:
        """lang_pred, score and rejected from summed scores, a column per language.

        ``known`` tells which texts have a letter.
        """
        chars = np.maximum(chars, 1)
        entropy = -scores / chars[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(chars)), best]
        share = 1 / np.exp2((lowest[:, None] - entropy)
                            * np.minimum(chars, 20)[:, None]).sum(axis=1)
        far = self.deviations(lowest, chars, best) > deviations
        names = np.array([*self.names, UNKNOWN], dtype=object)
        return {"lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
                "score": pa.array(np.where(known, share, 0.0)), "rejected": pa.array(~known | far)}


def _key(column: str) -> Column:
    return F.unhex(F.md5(F.col(column)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, Counter[str]]]:
    """Word counts by language, given out whenever many words are held."""
    held: dict[str | None, Counter[str]] = defaultdict(Counter)
    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(),
                              strict=True):
            held[lang].update(text.lower().split())
        if sum(map(len, held.values())) > FLUSH_WORDS:
            yield from held.items()
            held.clear()
    yield from held.items()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """4-gram counts by language; words are counted first, then cut up once each."""
    for lang, words in _word_counts(batches):
        if words:
            codes, lengths = word_windows(list(words))
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), lengths)
            grams, at = np.unique(codes, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                 pa.array(np.bincount(at, times).astype(np.int64))], names=["lang", "code", "count"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _word_counts(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
            names=["word", "count"])


def _counted_words(texts: DataFrame) -> DataFrame:
    counts = texts.select("lang", "text").mapInArrow(_count_words, "word string, count bigint")
    return written(counts.groupBy("word").agg(F.sum("count").alias("count")), "words")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 4-gram codes of each word, with its other columns."""
    for batch in slices(batches, "word"):
        codes, lengths = word_windows(batch.column("word").to_pylist())
        rows = pa.array(np.repeat(np.arange(batch.num_rows), lengths))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), pa.array(codes.view(np.int64)),
             batch.column("count").take(rows)], names=[batch.schema.names[0], "code", "count"])


def _code_scores(codes: DataFrame, model: Languages) -> DataFrame:
    """``codes`` with their score in each language."""
    names, letters, columns = model.names, model.letters, model.columns

    def score(table: pa.Table) -> pa.Table:
        own = pc.fill_null(pc.index_in(table["lang"], pa.array(names)), -1).to_numpy()
        codes = table["code"].to_numpy().view(np.uint64)
        asked, held = codes[own < 0], own >= 0
        scores = np.zeros((0, len(names)), dtype=np.float32)
        if len(asked):
            grams, at = np.unique(codes[held], return_inverse=True)
            counts = np.zeros((len(grams), len(names)))
            counts[at, own[held]] = table["count"].to_numpy()[held]
            scores = LanguageModel.fit(names, grams, counts, letters).code_scores(asked)
        return pa.table([pa.array(asked.view(np.int64)), *map(pa.array, scores.T.copy())],
                        names=["code", *columns])

    asked = codes.select(F.lit(None).cast("string").alias("lang"), "code",
                         F.lit(0).cast("bigint").alias("count"))
    letter = F.shiftrightunsigned("code", 16).bitwiseAND(0xFFFF)
    return (model.grams.select("lang", "code", "count").unionAll(asked)
            .groupBy(letter.alias("letter")).applyInArrow(
                score, "code bigint, " + ", ".join(f"{c} float" for c in columns)))


def _joined_scores(texts: DataFrame, model: Languages) -> DataFrame:
    """Summed scores of each distinct text and language label, with its characters.

    ``texts`` has lang and text. Equal texts make one row; ``copies`` has their number,
    and ``letter`` tells if they have one. Nothing but common words is sent to all tasks.
    """
    columns, words = model.columns, _counted_words(texts)
    places = words.select(_key("word").alias("word_key"), "word", F.lit(1).alias("count")).mapInArrow(
        _cut, "word_key binary, code bigint, count int")
    scored = written(
        places.join(_code_scores(places.select("code").distinct(), model), "code")
        .groupBy("word_key").agg(*[F.sum(c).alias(c) for c in columns]), "word_scores")
    total = words.agg(F.sum("count")).first()[0] or 0
    common = (words.where((F.col("count") * COMMON_WORDS >= total)
                          & (F.length("word") <= COMMON_CHARS))
              .withColumn("word_key", _key("word")).join(scored, "word_key")
              .select("word", *columns).toPandas())
    numbers = {word: number for number, word in enumerate(common["word"])}
    lengths = np.fromiter(map(len, numbers), dtype=np.float64, count=len(numbers)) + 1
    # The last row stands for all other words, whose scores are joined.
    table = np.vstack([np.column_stack([common[columns].to_numpy(np.float64), lengths]),
                       np.zeros((1, len(columns) + 1))]).astype(np.float32)
    kinds = ("key binary, lang string, word string, copies int, chars double, letter boolean, "
             + ", ".join(f"{c} double" for c in columns))
    _, arrow = output_schema(texts.select(), kinds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            split = [text.lower().split() for text in texts]
            sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
            at = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)),
                             dtype=np.int64, count=sizes.sum())
            sums = np.zeros((len(texts), len(columns) + 1))
            if len(filled := np.flatnonzero(sizes)):
                sums[filled] = np.add.reduceat(table[at], (np.cumsum(sizes) - sizes)[filled],
                                               axis=0, dtype=np.float64)
            other = np.flatnonzero(np.bincount(np.repeat(np.arange(len(texts)), sizes)[at < 0],
                                               minlength=len(texts)))
            rows, found, times = [], [], []
            for row in other.tolist():
                met = Counter(word for word in split[row] if word not in numbers)
                sums[row, -1] += sum((len(word) + 1) * n for word, n in met.items())
                rows += [row] * len(met)
                found += met.keys()
                times += met.values()
            letters = [bool(LETTER.search(text)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("lang"), pa.nulls(len(texts), pa.string()),
                 pa.array(np.ones(len(texts), np.int32)), pa.array(sums[:, -1]), pa.array(letters),
                 *map(pa.array, sums[:, :-1].T.copy())], schema=arrow)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(rows), batch.column("lang").take(rows),
                 pa.array(found, pa.string()), pa.array(times, pa.int32()),
                 *[pa.nulls(len(rows), kind.type) for kind in list(arrow)[4:]]], schema=arrow)

    parts = written(texts.select(_key("text").alias("key"), "lang", "text").mapInArrow(score, kinds),
                    "text_words")
    own = parts.where("word is null").drop("word")
    joined = (parts.where("word is not null")
              .select("key", "lang", _key("word").alias("word_key"), F.col("copies").alias("times"))
              .join(scored, "word_key")
              .select("key", "lang", F.lit(0).alias("copies"), F.lit(0.0).alias("chars"),
                      F.lit(False).alias("letter"), *[(F.col(c) * F.col("times")).alias(c)
                                                      for c in columns]))
    copies = F.sum("copies")
    return own.unionAll(joined).groupBy("key", "lang").agg(
        copies.alias("copies"), (F.sum("chars") / copies).alias("chars"),
        F.max("letter").alias("letter"), *[(F.sum(c) / copies).alias(c) for c in columns])


def _limits(scored: DataFrame, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Usual cross-entropy of each language and how far its texts spread around it.

    Takes the columns own, entropy and chars of the labelled texts. The few texts
    of a rare language say little about its spread, and its model knows them by
    heart, so its limits are at least those of all texts together.
    """
    weight = F.least("chars", F.lit(400.0))
    sums = [F.percentile_approx("entropy", 0.5).alias("usual"), F.count("*").alias("docs"),
            F.sum(weight).alias("w"), F.sum(weight * F.col("entropy")).alias("we"),
            F.sum(weight * F.col("entropy") ** 2).alias("wee")]
    found = scored.rollup("own").agg(*sums).toPandas()
    around = found["wee"] - 2 * found["usual"] * found["we"] + found["usual"] ** 2 * found["w"]
    found["spread"] = np.sqrt(np.maximum(around, 0) / found["docs"])
    pooled = found[found["own"].isna()]
    if pooled.empty or not pooled["docs"].iloc[0]:
        return np.full(languages, np.inf), np.ones(languages)
    usual = np.full(languages, pooled["usual"].iloc[0])
    spread = np.full(languages, pooled["spread"].iloc[0])
    found = found[found["own"].notna()]
    own, few = found["own"].to_numpy(int), found["docs"].to_numpy() < FEW_DOCS
    for limit, values in (usual, found["usual"]), (spread, found["spread"]):
        limit[own] = np.where(few, np.maximum(values, limit[own]), values)
    return usual, spread


def _in_arrays(grams: DataFrame, names: list[str]) -> LanguageModel | None:
    """The models in sorted arrays, unless these would be too large to send around."""
    if grams.count() * (8 + 4 * len(names)) > MODEL_BYTES:
        return None
    table = grams.toPandas()
    codes, at = np.unique(table["code"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(codes), len(names)))
    counts[at, np.searchsorted(names, table["lang"].to_numpy(str))] = table["count"]
    return LanguageModel.fit(names, codes, counts)


def _own_entropies(labelled: DataFrame, model: Languages) -> DataFrame:
    """(own, entropy, chars) of every labelled text, by the model of its own language."""
    names, arrays = model.names, model.arrays
    if arrays is None:
        own = F.array_position(F.array(*map(F.lit, names)), F.col("lang")).cast("int")
        return _joined_scores(labelled, model).where("chars > 1").select(
            (own - 1).alias("own"), "chars", F.explode(F.sequence(F.lit(1), "copies")),
            (-F.element_at(F.array(*model.columns), own) / F.col("chars")).alias("entropy"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = MetWords(arrays)
        for batch in slices(batches):
            sums = met.text_scores(batch.column("text").to_pylist())
            own = np.searchsorted(names, batch.column("lang").to_pylist())
            entropy = -sums[np.arange(len(own)), own] / np.maximum(sums[:, -1], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), pa.array(entropy), pa.array(sums[:, -1])],
                names=["own", "entropy", "chars"])

    return labelled.mapInArrow(score, "own int, entropy double, chars double").where("chars > 1")


def train(labelled: DataFrame) -> Languages:
    """Fit one model per value of ``lang`` on ``text``.

    All rows with both columns are counted and calibrate the rejection. The number
    of languages is taken to be small. Without labelled words there is no language.
    """
    labelled = labelled.select("lang", "text").where("text is not null and lang is not null")
    grams = written(labelled.mapInArrow(_count_grams, "lang string, code bigint, count bigint")
                    .groupBy("lang", "code").agg(F.sum("count").alias("count")), "grams")
    pairs = grams.select("lang", F.col("code").bitwiseAND(0xFFFFFFFF).alias("pair")).distinct()
    follows = pairs.groupBy("lang", F.col("pair").bitwiseAND(0xFFFF).alias("letter")).agg(
        F.count("*").alias("kinds")).toPandas()
    names = sorted(follows["lang"].unique())
    letters, at = np.unique(follows["letter"].to_numpy(np.uint64), return_inverse=True)
    kinds = np.zeros((len(letters), len(names)))
    if not names:
        return Languages([], None, (letters, kinds))
    kinds[at, np.searchsorted(names, follows["lang"].to_numpy(str))] = follows["kinds"]
    model = Languages(names, grams, (letters, kinds), _in_arrays(grams, names))
    labelled = labelled.where(F.col("lang").isin(names))
    model.usual, model.spread = _limits(_own_entropies(labelled, model), len(names))
    return model


def identify_languages(docs: DataFrame, model: Languages,
                       deviations: float = REJECT_DEVIATIONS) -> DataFrame:
    """``docs`` plus lang_pred, score and rejected, from ``text`` alone.

    ``lang_pred`` is the language with the lowest cross-entropy per character,
    or ``und`` for a null text and one without a letter, which are rejected with
    score 0; so is every text if the model knows no language. ``score`` (0 to 1) is
    the share of the chosen language when the cross-entropies of the first characters
    are turned into probabilities. ``rejected`` marks texts more than ``deviations``
    above the usual cross-entropy. Ties go to the first language by name. Columns of
    these names are replaced, all others are kept.
    """
    added = "lang_pred string, score double, rejected boolean"
    schema, arrow = output_schema(docs, added)
    kept = [F.col(f"`{name}`") for name in schema.names[:-3]]
    if not model.names:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    arrays, limits = model.arrays, replace(model, grams=None, arrays=None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = MetWords(arrays)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            sums = met.text_scores(texts)
            known = np.array([bool(LETTER.search(text)) for text in texts], dtype=bool)
            yield with_columns(batch, arrow, **limits.judge(sums[:, :-1], sums[:, -1], known,
                                                            deviations))

    if arrays is not None:
        return docs.mapInArrow(predict, schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.column_stack([batch.column(c).to_numpy() for c in limits.columns])
            found = limits.judge(scores, batch.column("chars").to_numpy(),
                                 batch.column("letter").to_numpy(zero_copy_only=False), deviations)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found.values()],
                                             names=["text_key", *found])

    texts = docs.select(F.lit(None).cast("string").alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    found = written(_joined_scores(texts, model).mapInArrow(judge, f"text_key binary, {added}"),
                    "languages")
    keyed = docs.select(*kept, F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    return keyed.join(small_side(found, 48), "text_key", "left").select(schema.names)
