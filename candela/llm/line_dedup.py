"""Reversible line dedup: sharded cuckoo filters over exact reference counts.

The index of a corpus has two parts:

* the *reference table*: for every line key (a 128-bit hash) the exact number
  of documents that hold it. Adding documents adds counts, deleting them
  subtracts the same counts, so the table always equals one built afresh;
* one *cuckoo filter* per shard of keys, holding the keys that are repeated
  (found in at least ``min_docs`` documents). A cuckoo filter supports
  deletion, so a key that falls below the limit leaves it again.

Texts never move: each task tests the lines it reads against the filters. A
filter can answer yes for a key that is not in it; those keys are looked up in
the reference table beforehand and sent along as exceptions, so the answer is
exact. When the filters outgrow ``filter_bytes``, the lines are joined with the
reference table instead, with the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, slices, with_columns, written

FILTER_BYTES = 64 << 20
KEYS_PER_SHARD = 50_000
KEY_BYTES = 16


def line_keys(text: bytes) -> list[bytes]:
    """Keys of a text's lines: ASCII white space stripped, A-Z lower-cased."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (
        min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars)


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)


class CuckooFilter:
    """Buckets of four 32-bit fingerprints; keys are pairs of 64-bit hashes.

    ``slots`` can be stored as bytes and loaded again. Adding the same key
    twice stores it twice, and each removal takes one copy out.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / 3.2))))
        return cls(np.zeros((buckets, 4), dtype=np.uint32))

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of all ``keys``; doubled until every key has found a place."""
        size = len(keys)
        while True:
            made = cls.sized(size)
            if all(made.add(*key) for key in zip(*made._places(keys), strict=True)):
                return made
            size = max(8, size * 2)

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint32).reshape(-1, 4).copy())

    def _other(self, bucket, print_):
        mixed = (np.uint64(print_) if np.isscalar(print_) else print_.astype(np.uint64))
        return bucket ^ ((mixed * np.uint64(0x5BD1E995)) & np.uint64(len(self.slots) - 1))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bucket and fingerprint (never 0) of each key."""
        hashed = keys.astype(np.int64, copy=False).view(np.uint64).reshape(-1, 2)
        prints = (hashed[:, 0] >> np.uint64(32)).astype(np.uint32)
        prints[prints == 0] = 1
        return hashed[:, 0] & np.uint64(len(self.slots) - 1), prints

    def add(self, bucket: np.uint64, print_: np.uint32) -> bool:
        """Store a fingerprint, moving others if needed; False if there is no room."""
        for turn in range(500):
            for at in (bucket, self._other(bucket, print_)):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = print_
                    return True
            bucket = self._other(bucket, print_)
            out = turn % 4
            print_, self.slots[bucket, out] = self.slots[bucket, out], print_
            bucket = self._other(bucket, print_)
        return False

    def insert(self, keys: np.ndarray) -> bool:
        return all(self.add(*key) for key in zip(*self._places(keys), strict=True))

    def delete(self, keys: np.ndarray) -> None:
        for bucket, print_ in zip(*self._places(keys), strict=True):
            for at in (bucket, self._other(bucket, print_)):
                held = np.flatnonzero(self.slots[at] == print_)
                if len(held):
                    self.slots[at, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        first, prints = self._places(keys)
        second = self._other(first, prints)
        return ((self.slots[first] == prints[:, None])
                | (self.slots[second] == prints[:, None])).any(axis=1)


class ShardedFilter:
    """One cuckoo filter per shard, and the keys they wrongly hold."""

    def __init__(self, filters: dict[int, bytes], shards: int):
        self.filters = {shard: CuckooFilter.load(data) for shard, data in filters.items()}
        self.shards = shards
        self.exceptions: set[tuple[int, int]] = set()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        shard = keys[:, 1] & (self.shards - 1)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for number, held in self.filters.items():
            rows = order[edges[number]:edges[number + 1]]
            if len(rows):
                found[rows] = held.contains(keys[rows])
        if self.exceptions:
            for row in np.flatnonzero(found):
                found[row] = (int(keys[row, 0]), int(keys[row, 1])) not in self.exceptions
        return found


def line_references(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """The reference table (h1, h2, refs): documents holding each line key.

    A row of ``docs`` is one document; a key counts once for it however often
    it is repeated there. Null and empty texts hold no key.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            refs: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                if text:
                    refs.update({key for key in line_keys(text) if _long_enough(key, min_chars)})
            if refs:
                keys = _hashes([xxhash.xxh3_128_digest(key) for key in refs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                     pa.array(list(refs.values()), pa.int64())], names=["h1", "h2", "refs"])

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "h1 bigint, h2 bigint, refs bigint")
    return parts.groupBy("h1", "h2").agg(F.sum("refs").alias("refs"))


def change_references(references: DataFrame, added: DataFrame | None = None,
                      deleted: DataFrame | None = None, min_chars: int = 1) -> DataFrame:
    """The reference table after documents were added or deleted."""
    parts = references
    if added is not None:
        parts = parts.unionByName(line_references(added, min_chars))
    if deleted is not None:
        parts = parts.unionByName(line_references(deleted, min_chars)
                                  .withColumn("refs", -F.col("refs")))
    return (parts.groupBy("h1", "h2").agg(F.sum("refs").alias("refs"))
            .where(F.col("refs") > 0))


def shard_count(repeated_keys: int) -> int:
    """Shards (a power of two) that keep every filter near KEYS_PER_SHARD keys."""
    return 1 << max(0, int(np.ceil(np.log2(max(1, repeated_keys) / KEYS_PER_SHARD))))


def _shard(shards: int):
    return F.col("h2").bitwiseAND(F.lit(shards - 1)).cast("int")


def build_filters(references: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """Cuckoo filters (shard, slots) of the keys in at least ``min_docs`` documents."""
    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(keys[["h1", "h2"]].to_numpy())
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "slots": [made.slots.tobytes()]})

    return (references.where(F.col("refs") >= min_docs)
            .select("h1", "h2", _shard(shards).alias("shard"))
            .groupBy("shard").applyInPandas(build, "shard int, slots binary"))


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame,
                   min_docs: int, shards: int) -> DataFrame:
    """Filters after the reference table changed from ``before`` to ``after``.

    Only keys that crossed ``min_docs`` are inserted or deleted. A filter
    without room for its new keys is rebuilt from the reference table.
    """
    was = before.where(F.col("refs") >= min_docs).select("h1", "h2", F.lit(True).alias("was"))
    now = after.where(F.col("refs") >= min_docs).select("h1", "h2", F.lit(True).alias("now"))
    keys = (was.join(now, ["h1", "h2"], "full")
            .select("h1", "h2", F.col("was").isNotNull().alias("was"),
                    F.col("now").isNotNull().alias("now"), _shard(shards).alias("shard")))

    def change(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        values = keys[["h1", "h2"]].to_numpy()
        was, now = keys["was"].to_numpy(dtype=bool), keys["now"].to_numpy(dtype=bool)
        held = CuckooFilter.load(old["slots"].iloc[0]) if len(old) else CuckooFilter.sized(0)
        held.delete(values[was & ~now])
        if not held.insert(values[now & ~was]):
            held = CuckooFilter.of(values[now])
        shard = old["shard"].iloc[0] if len(old) else keys["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "slots": [held.slots.tobytes()]})

    return (filters.groupBy("shard").cogroup(keys.groupBy("shard"))
            .applyInPandas(change, "shard int, slots binary"))


def _gather(references: DataFrame, min_docs: int, filter_bytes: int) -> ShardedFilter | None:
    """The filters with their exceptions, or None if they exceed ``filter_bytes``."""
    repeated = references.where(F.col("refs") >= min_docs).count()
    if repeated * KEY_BYTES > filter_bytes:
        return None
    shards = shard_count(repeated)
    rows = build_filters(references, min_docs, shards).collect()
    filters = ShardedFilter({row["shard"]: bytes(row["slots"]) for row in rows}, shards)

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            yield batch.filter(pa.array(filters.contains(keys)))

    single = references.where(F.col("refs") < min_docs).select("h1", "h2")
    found = written(single.mapInArrow(wrong, "h1 bigint, h2 bigint"), "line-exceptions")
    if found.count() * 200 > filter_bytes:
        return None
    filters.exceptions = {(row["h1"], row["h2"]) for row in found.collect()}
    return filters


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        id_column: str = "doc_id", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Drop every line whose key is found in at least ``min_docs`` documents.

    Texts are split at line feeds. Lines are compared without the ASCII white
    space at both ends and with A-Z lower-cased; keys shorter than
    ``min_chars`` code points are never dropped. All other columns are kept;
    ``text`` has the remaining lines, ``n_lines`` the lines before, and
    ``n_dropped`` the lines lost. A null text stays null and counts as one empty
    line. Columns named n_lines or n_dropped are replaced. An empty table gives
    an empty one.
    """
    references = written(line_references(docs, min_chars), "line-references")
    filters = _gather(references, min_docs, filter_bytes)
    if filters is None:
        return _drop_by_join(docs, references, min_docs, min_chars, id_column)
    schema, arrow = output_schema(docs, "n_lines bigint, n_dropped bigint")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            keys = [line_keys(text or b"") for text in texts]
            tested = [_long_enough(key, min_chars) for of_text in keys for key in of_text]
            digests = [xxhash.xxh3_128_digest(key) for of_text in keys for key in of_text]
            lost = filters.contains(_hashes(digests)) & np.array(tested)
            ends = np.cumsum([len(of_text) for of_text in keys])
            dropped = np.add.reduceat(lost.astype(np.int64), np.r_[0, ends[:-1]])
            for row in np.flatnonzero(dropped):
                gone = lost[ends[row] - len(keys[row]):ends[row]]
                texts[row] = b"\n".join(line for line, out in
                                        zip(texts[row].split(b"\n"), gone, strict=True) if not out)
            yield with_columns(batch, arrow, text=pa.array(texts, pa.binary()).cast(pa.string()),
                               n_lines=[len(of_text) for of_text in keys], n_dropped=dropped)

    return docs.mapInArrow(drop, schema)


def _drop_by_join(docs: DataFrame, references: DataFrame, min_docs: int, min_chars: int,
                  id_column: str) -> DataFrame:
    """The same result by joining the lines with the reference table.

    Documents are joined back by ``id_column``, which must be unique here.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, places, digests = [], [], []
            for row, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                for place, key in enumerate(line_keys(text or b"")):
                    if _long_enough(key, min_chars):
                        rows.append(row)
                        places.append(place)
                        digests.append(xxhash.xxh3_128_digest(key))
            keys = _hashes(digests)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, batch.schema.field(0).type), pa.array(places, pa.int32()),
                 pa.array(keys[:, 0]), pa.array(keys[:, 1])], names=["_id", "_line", "h1", "h2"])

    kind = dict(docs.dtypes)[id_column]
    lines = docs.select(F.col(id_column).alias("_id"),
                        F.col("text").cast("binary").alias("text")).mapInArrow(
        explode, f"_id {kind}, _line int, h1 bigint, h2 bigint")
    repeated = references.where(F.col("refs") >= min_docs).select("h1", "h2")
    lost = (lines.join(repeated, ["h1", "h2"]).groupBy("_id")
            .agg(F.collect_set("_line").alias("_lost")))
    schema, arrow = output_schema(docs, "n_lines bigint, n_dropped bigint")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            counts = [(text or b"").count(b"\n") + 1 for text in texts]
            gone = [set(places or ()) for places in batch.column("_lost").to_pylist()]
            for row, places in enumerate(gone):
                if places:
                    texts[row] = b"\n".join(line for place, line in enumerate(
                        texts[row].split(b"\n")) if place not in places)
            yield with_columns(batch, arrow, text=pa.array(texts, pa.binary()).cast(pa.string()),
                               n_lines=counts, n_dropped=[len(places) for places in gone])

    return (docs.join(lost, F.col(id_column) == F.col("_id"), "left")
            .drop("_id").mapInArrow(drop, schema))
