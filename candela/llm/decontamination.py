"""Find benchmark items in documents by SimHash of item-sized windows.

The benchmark is the small, stated set of queries: it is sent to every task in
blocks of bounded size, and each document is read where it lies.

1. Words that no item has, and places where no word shingle of an item occurs,
   cannot be part of a copy. They are left out first, exactly.
2. Around the other places, every window as long as an item gets a 64-bit
   SimHash of its words.
3. Fingerprints are compared by a multi-index: they are cut into radius + 1
   blocks of bits, so two fingerprints within the radius agree in at least one
   block. Looking up each block finds all of them.
4. Each candidate is verified by the exact weighted Jaccard similarity of its
   word shingles with the item's; a shingle that many items have weighs less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, with_columns

WORD = re.compile(r"[^\W_]+")
SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 14
BLOCK_CHARS = 8_000_000
BITS = 64


def _mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _shingles(numbers: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word numbers."""
    if len(numbers) < size:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.zeros(len(numbers) - size + 1, dtype=np.uint64)
    words = _mix(numbers)
    for place in range(size):
        hashed = hashed * np.uint64(0x100000001B3) + words[place:place + len(hashed)]
    return hashed


def _signs(numbers: np.ndarray) -> np.ndarray:
    """+1 or -1 for each word and bit."""
    bits = np.unpackbits(_mix(numbers + 0x51ED).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Fingerprints by each of radius + 1 blocks of bits."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, BITS, radius + 2).astype(int)
        self.blocks = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            values = self._cut(prints, low, high)
            order = np.argsort(values, kind="stable")
            self.blocks.append((low, high, values[order], order))

    @staticmethod
    def _cut(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (row of ``prints``, own row) within the radius."""
        pairs = []
        for low, high, values, order in self.blocks:
            cut = self._cut(prints, low, high)
            first = np.searchsorted(values, cut, "left")
            count = np.searchsorted(values, cut, "right") - first
            rows = np.repeat(np.arange(len(prints)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            own = order[np.repeat(first, count) + place]
            near = np.bitwise_count(prints[rows] ^ self.prints[own]) <= self.radius
            pairs.append(rows[near] * len(self.prints) + own[near])
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.prints)))


class LeakFinder:
    """Benchmark items prepared for the search. Items without a word are left out."""

    def __init__(self, items: list[tuple], shingle: int = SHINGLE,
                 similarity: float = SIMILARITY, radius: int = RADIUS):
        self.similarity = similarity
        split = [(item, WORD.findall((text or "").lower())) for item, text in items]
        split = [(item, words) for item, words in split if words]
        self.items = [item for item, _ in split]
        self.vocabulary = {word: number for number, word in enumerate(
            dict.fromkeys(chain.from_iterable(words for _, words in split)), start=1)}
        numbers = [np.array([self.vocabulary[word] for word in words]) for _, words in split]
        self.widths = [min(shingle, len(words)) for words in numbers]
        self.sets = [np.unique(_shingles(words, width))
                     for words, width in zip(numbers, self.widths, strict=True)]
        held = Counter(chain.from_iterable(found.tolist() for found in self.sets))
        self.weights = {key: float(np.log1p(len(self.items) / count))
                        for key, count in held.items()}
        self.highest = float(np.log1p(len(self.items)))
        self.known = {width: np.unique(np.concatenate(
            [found for found, own in zip(self.sets, self.widths, strict=True) if own == width]))
            for width in set(self.widths)}
        self.longest = max(map(len, numbers), default=0)
        sizes = np.array([len(words) for words in numbers], dtype=int)
        self.by_size = {}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            prints = _fingerprints(np.stack([_signs(numbers[i]).sum(axis=0) for i in own]))
            self.by_size[int(size)] = (own, MultiIndex(prints, radius))

    def _regions(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Word ranges (low, high) around all places with a shingle of an item.

        Each range lies within one text.
        """
        places = []
        for width, known in self.known.items():
            hashed = _shingles(numbers, width)
            at = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
            places.append(np.flatnonzero(known[at] == hashed))
        places = np.unique(np.concatenate(places)) if places else np.zeros(0, dtype=int)
        text = np.searchsorted(ends, places, "right")
        low = np.maximum(places - self.longest, np.r_[0, ends][text])
        high = np.minimum(places + self.longest, ends[text])
        apart = (low[1:] > high[:-1]) | (text[1:] != text[:-1])
        joined = np.flatnonzero(np.r_[True, apart]) if len(low) else low
        return np.column_stack([low[joined], np.maximum.reduceat(high, joined)
                                if len(low) else high])

    def _similarity(self, window: np.ndarray, item: int) -> float:
        own = self.sets[item]
        found = np.unique(_shingles(window, self.widths[item]))
        weigh = lambda keys: sum(self.weights.get(key, self.highest) for key in keys.tolist())
        return weigh(np.intersect1d(own, found)) / max(weigh(np.union1d(own, found)), 1e-12)

    def search(self, texts: list[str]) -> list[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, words) of each item found in each text."""
        if not self.items:
            return []
        split = [WORD.findall(text.lower()) for text in texts]
        ends = np.cumsum([len(words) for words in split])
        numbers = np.fromiter(map(self.vocabulary.get, chain.from_iterable(split), repeat(0)),
                              dtype=np.int64, count=ends[-1])
        regions = self._regions(numbers, ends)
        if not len(regions):
            return []
        lengths = regions[:, 1] - regions[:, 0]
        offsets = np.cumsum(lengths) - lengths
        near = np.concatenate([numbers[low:high] for low, high in regions])
        sums = np.vstack([np.zeros((1, BITS), dtype=np.int32),
                          np.cumsum(_signs(near), axis=0, dtype=np.int32)])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size, (own, index) in self.by_size.items():
            windows = np.maximum(lengths - size, 0) + 1
            starts = np.repeat(offsets - (np.cumsum(windows) - windows), windows) \
                + np.arange(windows.sum())
            region = np.repeat(np.arange(len(regions)), windows)
            stops = np.minimum(starts + size, (offsets + lengths)[region])
            rows, items = index.within(_fingerprints(sums[stops] - sums[starts]))
            for row, item in zip(rows.tolist(), own[items].tolist(), strict=True):
                alike = self._similarity(near[starts[row]:stops[row]], item)
                first = int(regions[region[row], 0] + starts[row] - offsets[region[row]])
                text = int(np.searchsorted(ends, first, "right"))
                if alike >= self.similarity and alike > best.get((text, item), (0.0,))[0]:
                    first -= int(np.r_[0, ends][text])
                    best[text, item] = (alike, first, int(stops[row] - starts[row]))
        return [(text, item, *found) for (text, item), found in sorted(best.items())]


def _finders(benchmark: DataFrame, item_column: str, block_chars: int,
             options: dict) -> Iterator[LeakFinder]:
    """The benchmark in blocks of about ``block_chars`` characters."""
    items = benchmark.select(item_column, "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield LeakFinder([tuple(row) for row in part.collect()], **options)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               item_column: str = "item_id", block_chars: int = BLOCK_CHARS,
               **options) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item.

    Columns: the document's and the item's id, the similarity of the best
    window, and its first word and length in words. ``options`` are shingle,
    similarity and radius of `LeakFinder`. Null texts and texts without a word
    match nothing; equal items are all reported.
    """
    kinds = dict(docs.dtypes)[id_column], dict(benchmark.dtypes)[item_column]
    schema, arrow = output_schema(docs.limit(0).select(F.col(id_column)),
                                  f"`{item_column}` {kinds[1]}, similarity double, "
                                  "first_word int, n_words int")

    def search_with(finder: LeakFinder):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = finder.search([text or "" for text in batch.column("text").to_pylist()])
                if found:
                    texts, items, alike, first, size = zip(*found, strict=True)
                    ids = batch.column(id_column).take(pa.array(texts))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([finder.items[i] for i in items], arrow.field(1).type),
                         pa.array(alike), pa.array(first, pa.int32()), pa.array(size, pa.int32())],
                        schema=arrow)
        return search

    texts = docs.select(id_column, "text")
    parts = [texts.mapInArrow(search_with(finder), schema)
             for finder in _finders(benchmark, item_column, block_chars, options)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, item_column: str = "item_id",
                block_chars: int = BLOCK_CHARS, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns are kept."""
    schema, arrow = output_schema(docs)

    def drop_with(finder: LeakFinder):
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = finder.search([text or "" for text in batch.column("text").to_pylist()])
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[text for text, *_ in found]] = False
                yield with_columns(batch, arrow).filter(pa.array(clean))
        return drop

    for finder in _finders(benchmark, item_column, block_chars, options):
        docs = docs.mapInArrow(drop_with(finder), schema)
    return docs
