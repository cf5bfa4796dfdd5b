"""Removal of long repeated passages with a logarithmic family of suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else in the corpus, in the same document or another.

*Suffixes.* Indexing a suffix for every byte is not needed. In each string of
``length`` bytes one place is chosen by the smallest hash of the `PREFIX` bytes
that start there. Equal strings choose the same place, so it is enough to index
the suffixes at chosen places, one for about 70 bytes. An entry holds the hash of
the suffix's first `PREFIX` bytes, its document, the range of strings that chose
it, and a hash of all the text they cover.

*Family.* Each batch of documents becomes a table of entries sorted by suffix
hash. It is scanned against the tables of earlier batches for entries with the
same prefix, and tables of equal size are merged, so n batches leave about
log2(n) tables and each entry is rewritten about log2(n) times.

*Matches.* Entries with a common prefix and the same covered text are repeated
as a whole. For the rest, at the borders of repeated passages, the covered bytes
are fetched and every string of ``length`` bytes in them is compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, small_side, with_columns, written

LENGTH = 200
PREFIX = 64  # a power of two
BATCHES = 4  # enough for two levels to merge
GROUP_ROWS = 50_000
PLACE_BITS = 34
TEXT_SLICE = 1 << 20
ENTRY = "prefix bigint, covered bigint, id {id}, low int, high int"


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes that start at each place."""
    hashed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    total, done, size = None, 0, 1
    while True:
        if length & size:
            part = hashed[done:]
            total = part if total is None else \
                (total[:len(part)] * np.uint64(0xD6E8FEB86659FD93)) ^ part
            done += size
        if done == length:
            return total[:max(0, len(data) - length + 1)]
        ahead = hashed[size:]
        hashed = hashed[:len(ahead)] * np.uint64(0xBF58476D1CE4E5B9) + ahead
        hashed ^= hashed >> np.uint64(29)
        size *= 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def chosen_suffixes(data: np.ndarray, starts: np.ndarray, length: int,
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hash, first and last string start of each chosen place.

    ``starts`` are the places where strings may start, in ascending order.
    """
    if not len(starts):
        return (np.zeros(0, dtype=np.uint64),) * 3
    prefixes = _hashes(data, PREFIX)
    place = np.arange(len(prefixes), dtype=np.uint64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    mixed = (prefixes ^ (prefixes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    chosen = _lowest((mixed & ~low) | place, length - PREFIX + 1)[starts] & low
    first = np.flatnonzero((np.diff(chosen.astype(np.int64), prepend=-1) != 0)
                           | (np.diff(starts, prepend=-2) != 1))
    last = np.r_[first[1:], len(starts)] - 1
    return prefixes[chosen[first].astype(np.int64)], starts[first], starts[last]


def _joined(texts: list[bytes | None], length: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts end to end, their offsets, and where a string of ``length`` can start."""
    texts = [text or b"" for text in texts]
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    offsets = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    starts = np.repeat(offsets - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return b"".join(texts), offsets, starts


def suffix_entries(docs: DataFrame, id_column: str, length: int) -> DataFrame:
    """Entries of all chosen suffixes of ``text``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_SLICE):
            text, offsets, starts = _joined(batch.column("text").to_pylist(), length)
            prefix, low, high = chosen_suffixes(np.frombuffer(text, np.uint8), starts, length)
            covered = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                       zip(low.tolist(), (high + length).tolist(), strict=True)]
            row = np.searchsorted(offsets, low, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.int64)),
                 pa.array(np.array(covered, dtype=np.uint64).view(np.int64)),
                 batch.column("id").take(pa.array(row)),
                 pa.array((low - offsets[row]).astype(np.int32)),
                 pa.array((high - offsets[row]).astype(np.int32))],
                names=["prefix", "covered", "id", "low", "high"])

    kind = dict(docs.dtypes)[id_column]
    return (docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(index, ENTRY.format(id=kind)))


class SuffixFamily:
    """Sorted tables of suffix entries, with the number of batches in each.

    ``tables`` can be kept between runs: they are Parquet tables below the
    shared checkpoint folder.
    """

    def __init__(self, tables: list[tuple[int, DataFrame]] | None = None):
        self.tables = tables or []

    def add(self, entries: DataFrame) -> DataFrame:
        """Add a batch; returns the prefixes it shares with itself or with the index."""
        while len(self.tables) > 1 and self.tables[-1][0] == self.tables[-2][0]:
            (size, new), (_, old) = self.tables.pop(), self.tables.pop()
            self.tables.append((2 * size, self._stored(old.unionByName(new))))
        entries = self._stored(entries)
        own = entries.groupBy("prefix").count()
        found = own.where("count > 1").select("prefix")
        for _, table in self.tables:
            found = found.unionByName(
                own.select("prefix").join(table.select("prefix").distinct(), "prefix"))
        self.tables.append((1, entries))
        return found

    @staticmethod
    def _stored(entries: DataFrame) -> DataFrame:
        return written(entries.sortWithinPartitions("prefix"), "suffixes")

    def entries(self) -> DataFrame:
        found = self.tables[0][1]
        for _, table in self.tables[1:]:
            found = found.unionByName(table)
        return found


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables in which no group of equal ``column`` is cut, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        if held and values[0] != held[-1].column(column)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        start = int(np.searchsorted(values, values[-1], "left"))
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of every string of ``length`` bytes in the texts."""
    text, offsets, starts = _joined(texts, length)
    row = np.searchsorted(offsets, starts, "right") - 1
    return _hashes(np.frombuffer(text, np.uint8), length)[starts], row, starts - offsets[row]


def _border_spans(docs: DataFrame, borders: DataFrame, id_column: str, length: int,
                  group_rows: int) -> DataFrame:
    """Repeated strings (id, low, high) where only part of the covered text is repeated."""
    kind = dict(docs.dtypes)[id_column]
    wanted = written(borders.groupBy("id").agg(F.collect_list(
        F.struct("prefix", "low", "high", "single")).alias("places")), "border-places")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(place["prefix"], row, place["low"], place["single"],
                     text[place["low"]:place["high"] + length])
                    for row, (text, places) in enumerate(zip(
                        batch.column("text").to_pylist(), batch.column("places").to_pylist(),
                        strict=True)) for place in places]
            prefix, row, low, single, held = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix, pa.int64()), batch.column("id").take(pa.array(row)),
                 pa.array(low, pa.int32()), pa.array(single), pa.array(held, pa.binary())],
                names=["prefix", "id", "low", "single", "held"])

    texts = docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    held = written(texts.join(wanted, "id")
                   .mapInArrow(fetch, f"prefix bigint, id {kind}, low int, single boolean, "
                                      "held binary"), "border-texts")
    large = written(held.groupBy("prefix").count().where(F.col("count") > group_rows)
                    .select("prefix"), "frequent-prefixes")
    large = small_side(large, 8)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "prefix"):
            hashed, row, place = _strings(table["held"].to_pylist(), length)
            _, at, count = np.unique(hashed, return_inverse=True, return_counts=True)
            hit = (count[at] > 1) & table["single"].to_numpy()[row]
            row, place = row[hit], place[hit]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0)
                                   | (np.diff(place, prepend=-2) != 1))
            last = np.r_[first[1:], len(row)][:len(first)] - 1
            low = table["low"].to_numpy()[row[first]]
            yield pa.RecordBatch.from_arrays(
                [table["id"].combine_chunks().take(pa.array(row[first])),
                 pa.array((low + place[first]).astype(np.int32)),
                 pa.array((low + place[last]).astype(np.int32))], names=["id", "low", "high"])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "held", TEXT_SLICE):
            hashed, row, place = _strings(batch.column("held").to_pylist(), length)
            low = batch.column("low").to_numpy()[row] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed.view(np.int64)), batch.column("id").take(pa.array(row)),
                 pa.array(low.astype(np.int32)), batch.column("single").take(pa.array(row))],
                names=["string", "id", "low", "single"])

    few = (held.join(large, "prefix", "left_anti").repartition("prefix")
           .sortWithinPartitions("prefix").mapInArrow(compare, f"id {kind}, low int, high int"))
    many = held.join(large, "prefix").select("id", "low", "single", "held").mapInArrow(
        explode, f"string bigint, id {kind}, low int, single boolean")
    repeated = many.groupBy("string").count().where("count > 1").select("string")
    return few.unionByName(many.where("single").join(repeated, "string")
                           .select("id", "low", F.col("low").alias("high")))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                             batches: int = BATCHES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove all bytes covered by a string of ``length`` bytes that occurs elsewhere.

    ``docs`` plus ``kept`` (binary: the remaining bytes of the UTF-8 text),
    n_bytes, n_removed and n_spans (runs removed), each bigint. Strings are
    judged on the texts as given; overlapping occurrences count. The documents
    are indexed in ``batches`` parts. Null texts count as empty. Ids must be
    unique; ``length`` must be over `PREFIX`. Columns of these names are replaced.
    """
    family = SuffixFamily()
    prefixes = None
    for number in range(batches):
        part = docs.where(F.pmod(F.xxhash64(id_column), F.lit(batches)) == number)
        found = family.add(suffix_entries(part, id_column, length))
        prefixes = found if prefixes is None else prefixes.unionByName(found)
    prefixes = written(prefixes.distinct(), "shared-prefixes")
    met = written(family.entries().join(prefixes, "prefix"), "shared-suffixes")
    covers = written(met.groupBy("prefix", "covered").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "low", "high")).alias("one")),
        "covered-texts")
    mixed = covers.groupBy("prefix").count().where("count > 1").select("prefix")
    borders = written(covers.join(mixed, "prefix").select(
        "prefix", "one.*", (F.col("times") == 1).alias("single")), "borders")
    whole = met.join(covers.where("times > 1").select("prefix", "covered"),
                     ["prefix", "covered"]).select("id", "low", "high")
    spans = whole.unionByName(_border_spans(docs, borders, id_column, length, group_rows))
    packed = F.shiftleft(F.col("low").cast("bigint"), 32) + F.col("high")
    lost = written(spans.groupBy(F.col("id").alias("_id")).agg(
        F.collect_list(packed).alias("_spans")), "repeated-spans")
    added = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    schema, arrow = output_schema(docs, added)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            results = [_cut(text or b"", spans, length) for text, spans in
                       zip(texts, batch.column("_spans").to_pylist(), strict=True)]
            kept, sizes, removed, runs = zip(*results, strict=True)
            yield with_columns(batch, arrow, kept=list(kept), n_bytes=list(sizes),
                               n_removed=list(removed), n_spans=list(runs))

    return (docs.join(lost, F.col(id_column) == F.col("_id"), "left")
            .drop("_id").mapInArrow(cut, schema))


def _cut(text: bytes, spans: list[int] | None, length: int) -> tuple[bytes, int, int, int]:
    """The text without its spans; its size, the bytes removed, and the runs."""
    kept, at, runs, removed = [], 0, 0, 0
    end = -1
    for packed in sorted(spans or ()):
        low, high = packed >> 32, (packed & 0xFFFFFFFF) + length
        if low > end:
            kept.append(text[at:low])
            runs += 1
            removed += high - low
        elif high > end:
            removed += high - end
        end = max(end, high)
        at = end
    kept.append(text[at:])
    return b"".join(kept), len(text), removed, runs
