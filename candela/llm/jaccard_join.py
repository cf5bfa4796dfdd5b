"""N-gram Jaccard join with count-vector R-trees.

Finds all documents whose sets of word shingles have a Jaccard similarity of at
least ``percent`` / 100, and the groups that those links form. Documents with
equal sets count as one node, so copies cost nothing further.

1. *Where to look.* Shingles are hashed into groups, more of them for longer
   texts, and neighbouring groups form a region of about a hundred shingles. Two
   linked sets have a region with no more than its share of their differences, and
   these are so few that at least one of its groups holds exactly the same shingles
   in both. Nodes that agree in a group meet there; no link is lost.
2. *Candidates.* In each meeting place the nodes are points: how many shingles of
   the region they have on each of `AXES` axes. An R-tree over the points bounds the
   overlap of a node with a whole branch by the sum of the smaller coordinates, and
   leaves out branches that must differ by more than the region's share. As regions
   are small, the bound is as sharp for long texts as for short ones.
3. *Verification.* Nodes connected by candidates are brought together with their
   shingle sets, and the same tree search now compares sets exactly.

Only links that connect something new are passed on, so a large group of near
copies gives a link for each member and not for each pair. Meeting places and
candidate groups with more than a block of members are split into blocks that
are compared pair by pair in different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import UnionFind, connected_components
from candela.llm.tables import slices, small_side, written
from candela.llm.words import Numbers

SHINGLE = 5
PERCENT = 80
AXES = 32
REGION_GROUPS = 30
LEAF = 16
LEVEL_RATIO = 1.5
PLACE_BLOCK = 20_000
SET_BLOCK = 2_000
KNOWN_WORDS = 500_000
KEY_SHARE = 10_000
SAMPLE_EVERY = 100


def _mix(values: np.ndarray) -> np.ndarray:
    x = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sorted arrays of shingle hashes; words are hashed once in a task."""

    def __init__(self, size: int):
        self.size = size
        self._reset()

    def _reset(self) -> None:
        self.numbers = Numbers()
        self.hashes = np.zeros(0, dtype=np.uint64)

    def sets(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """The set of each text; a text with fewer words is one shingle."""
        if len(self.numbers) > KNOWN_WORDS:
            self._reset()
        for text in texts:
            words = text.lower().split() if text else []
            at = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64,
                             count=len(words))
            if new := self.numbers.take_new():
                self.hashes = self._grown(new)
            yield self._shingles(self.hashes[at])

    def _grown(self, new: list[bytes]) -> np.ndarray:
        """The word hashes with room for twice as many as needed."""
        total = len(self.numbers)
        held = self.hashes
        if total > len(held):
            held = np.zeros(2 * total, dtype=np.uint64)
            held[:len(self.hashes)] = self.hashes
        held[total - len(new):total] = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64,
                                                   len(new))
        return held

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        size = min(self.size, len(words))
        if not size:
            return words
        found = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for place in range(size):
            found = _mix(found * np.uint64(0x100000001B3) + words[place:place + len(found)])
        return np.unique(found)


@dataclass(frozen=True)
class Level:
    """How sets of ``low`` to ``beyond`` shingles are cut up.

    Two linked sets below ``beyond`` differ in at most ``differ`` shingles. ``widths``
    has the groups of each region, ``same`` how many of them agree at least in a
    region with no more than its share of the differences, ``most`` that share.
    """

    low: int
    beyond: int
    differ: int
    groups: int
    widths: np.ndarray
    same: np.ndarray
    most: np.ndarray


@cache
def _level(number: int, percent: int) -> Level:
    low = 1 if number == 0 else _level(number - 1, percent).beyond
    beyond = max(low + 1, int(low * LEVEL_RATIO))
    differ = (100 - percent) * 2 * (beyond - 1) // (100 + percent)
    groups = differ + 2 + differ // 4 if differ else 0
    regions = min(-(-groups // REGION_GROUPS), REGION_MASK + 1)
    widths = np.bincount(np.arange(groups) * regions // max(1, groups), minlength=regions)
    return Level(low, beyond, differ, groups, widths,
                 -(-widths * (groups - differ) // max(1, groups)),
                 widths * differ // max(1, groups))


# A key's last bits tell its level and region. The last level stands for whole sets.
REGION_MASK, WHOLE = (1 << 16) - 1, 127 << 16
PLACE_MASK = (1 << 23) - 1


def _marked(keys: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    return (keys & np.uint64(~PLACE_MASK & (1 << 64) - 1)) | np.asarray(place).astype(np.uint64)


@dataclass
class Meetings:
    """Keys under which a shingle set meets every set that it may link with.

    ``places`` and ``points`` describe the set in each region that a key is of.
    """

    keys: np.ndarray
    places: list[int]
    points: list[bytes]

    @classmethod
    def of(cls, found: np.ndarray, percent: int) -> Meetings:
        keys, places, points, size = [], [], [], len(found)
        axes = (found % np.uint64(AXES)).astype(np.int64)

        def describe(place: int, counts: np.ndarray, shares: np.ndarray) -> None:
            """Each region's point, after what it must have in common with another."""
            needs = counts.sum(axis=1) - shares * (size * (100 - percent) / (100 + percent))
            held = np.column_stack([needs, counts]).astype("<f4")
            places.extend(range(place, place + len(counts)))
            points.extend(map(bytes, held))

        whole, number = False, 0
        while 100 * size >= percent * (level := _level(number, percent)).low:
            mark, number = number << 16, number + 1
            if size >= level.beyond or not level.groups:
                continue
            regions = len(level.widths)
            group = ((found >> np.uint64(20)) % np.uint64(level.groups)).astype(np.int64)
            region = group * regions // level.groups
            describe(mark, np.bincount(region * AXES + axes, minlength=regions * AXES)
                     .reshape(regions, AXES), level.widths / level.groups)
            order = np.argsort(group, kind="stable")
            first = np.flatnonzero(np.diff(group[order], prepend=-1))
            filled = group[order][first]
            sums = np.add.reduceat(_mix(found[order]), first) + _mix(filled.astype(np.uint64))
            inside = filled * regions // level.groups
            keys.append(_marked(_mix(sums), mark + inside))
            # Where all groups that agree may be empty, two sets still share one of
            # the region's first shingles in hash order, unless it has hardly any.
            empty = level.widths - np.bincount(inside, minlength=regions)
            for weak in np.flatnonzero(empty >= level.same).tolist():
                held = found[region == weak]
                if regions == 1 or len(held) <= level.most[weak]:
                    whole = True
                else:
                    keys.append(_marked(_mix(held[:level.most[weak] + 1]), mark + weak))
        if whole:
            keys.append(_marked(_mix(found[:size - -(-percent * size // 100) + 1]), WHOLE))
            describe(WHOLE, np.bincount(axes, minlength=AXES)[None, :], np.ones(1))
        return cls(np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64), places, points)


def as_points(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole sets as points, and what each must have in common with another."""
    points = np.stack([np.bincount((found % np.uint64(AXES)).astype(np.int64), minlength=AXES)
                       for found in sets])
    return points, points.sum(axis=1) * (2 * percent / (100 + percent))


class CountTree:
    """R-tree over count vectors, packed level by level.

    The overlap of two sets is at most the sum of their smaller coordinates, and
    twice that must reach the sum of their ``needs``. A box keeps the largest
    coordinates and the smallest need below it.
    """

    def __init__(self, points: np.ndarray, needs: np.ndarray):
        self.points = points
        self.needs = needs - 1e-6 * np.abs(needs) - 0.01  # they come rounded
        widest = np.argsort(-points.var(axis=0))[:2]
        self.order = np.lexsort((*points[:, widest].T, self.needs))
        self.levels = [(points[self.order], self.needs[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            boxes, needs = self.levels[-1]
            starts = np.arange(0, len(boxes), LEAF)
            self.levels.append((np.maximum.reduceat(boxes, starts),
                                np.minimum.reduceat(needs, starts)))

    def near(self, row: int, alive: np.ndarray) -> np.ndarray:
        """Alive rows whose overlap with ``row`` may reach what both need."""
        point, need = self.points[row], self.needs[row]
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, needs = self.levels[depth]
            if depth == 0:
                at = at[alive[self.order[at]]]
            bound = np.minimum(boxes[at], point).sum(axis=1)
            at = at[2 * bound >= need + needs[at]]
            if depth:
                below = len(self.levels[depth - 1][0])
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < below]
        return self.order[at]

    def links(self, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
        """Links that connect all rows which ``linked`` connects.

        A search starts from each row found. Rows already connected are not
        looked at again.
        """
        alive = np.ones(len(self.points), dtype=bool)
        for seed in range(len(self.points)):
            if not alive[seed]:
                continue
            alive[seed] = False
            reached = [seed]
            while reached and alive.any():
                row = reached.pop()
                found = linked(row, self.near(row, alive))
                alive[found] = False
                for other in found.tolist():
                    yield row, other
                    reached.append(other)


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of the rows that agree in the first ``keys`` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.column_stack([batch.column(i).to_numpy() for i in range(keys)])
        edges = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        starts = [0, *edges.tolist(), batch.num_rows]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end == start:
                continue
            key = tuple(values[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(members: DataFrame, key: str, block: int, name: str) -> DataFrame:
    """``members`` sorted into groups (``key``, i, j), so that any two meet in one.

    A key with up to ``block`` members is one group. A larger one is cut into
    blocks, and each pair of blocks is a group.
    """
    members = written(members, name)
    large = (members.groupBy(key).count().where(F.col("count") > block)
             .select(key, F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    rest = [c for c in members.columns if c != key]
    return (members.join(small_side(written(large, "large-groups"), 16), key, "left")
            .fillna(1, ["blocks"]).withColumn("pair", F.explode(pairs))
            .select(key, "pair.i", "pair.j", *rest)
            .repartition(key, "i", "j").sortWithinPartitions(key, "i", "j"))


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                      names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT,
                    id_column: str = "doc_id", place_block: int = PLACE_BLOCK,
                    set_block: int = SET_BLOCK) -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles and component_id.

    Words are separated by ASCII white space, and A-Z is lower-cased. A text with
    fewer than ``shingle`` words is one shingle; a null text and one without words
    have none and link with nothing. Documents link when 100 * intersection >=
    ``percent`` * union. ``component_id`` is the smallest id that links lead to.
    Ids must be unique and not null. Sets are told apart by a 64-bit hash.
    """
    id_type = dict(docs.dtypes)[id_column]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, met = Shingler(shingle), set()
        for batch in slices(batches):
            nodes, sizes, keys, places, points = [], [], [], [], []
            for found in shingler.sets(batch.column("text").to_pylist()):
                node = xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
                new = len(found) and node not in met
                met.add(node)
                nodes.append(node if len(found) else None)
                sizes.append(len(found))
                met_at = Meetings.of(found, percent) if new else None
                keys.append(met_at and met_at.keys.view(np.int64))
                places.append(met_at and met_at.places)
                points.append(met_at and met_at.points)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
                 pa.array(points, pa.list_(pa.binary()))],
                names=["id", "node", "n_shingles", "keys", "places", "points"])

    signed = written(
        docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(sign, f"id {id_type}, node bigint, n_shingles bigint, keys array<bigint>, "
                          "places array<int>, points array<binary>"), "shingle-sets")
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    links = _verified(docs, nodes, _candidates(signed, percent, place_block), shingle, percent,
                      id_column, set_block)
    groups = connected_components(links)
    own = nodes.join(small_side(groups, 16), "node", "left")
    lowest = own.where("component is not null").groupBy("component").agg(
        F.min("id").alias("component_id"))
    named = written(own.where("component is not null or copies > 1")
                    .join(small_side(written(lowest, "lowest-ids"), 16), "component", "left")
                    .select("node", F.coalesce("component_id", "id").alias("component_id")),
                    "near-duplicates")
    return (signed.select("id", "node", "n_shingles").join(small_side(named, 16), "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id")))


def _searched(groups: DataFrame, prepare: Callable) -> DataFrame:
    """Links (a, b) found in sorted groups of nodes, without those already implied.

    ``prepare`` turns the payloads of a group into its tree and a function that
    says which candidates of a row are linked.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, links = UnionFind(), []
        for table in _grouped(batches, 3):
            nodes = table["node"].to_pylist()
            if len({joined.find(node) for node in nodes}) < 2:
                continue
            tree, linked = prepare(table["held"].to_pylist())
            for row, other in tree.links(linked):
                if joined.join(nodes[row], nodes[other]):
                    links.append((nodes[row], nodes[other]))
        yield _links_batch(links)

    return groups.mapInArrow(search, "a bigint, b bigint")


def shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (node, key) rows whose key has another node; input sorted by key, node.

    Only the last row of a batch is held, until the next row shows whether its
    key goes on.
    """
    nodes, keys = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    met = False  # the key of the held row has another node before it
    for batch in batches:
        nodes = np.concatenate([nodes, batch.column(0).to_numpy()])
        keys = np.concatenate([keys, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        nodes, keys = nodes[new], keys[new]
        same = keys[1:] == keys[:-1]
        shared = np.append(same, False) | np.insert(same, 0, met)
        yield _members_batch(nodes[:-1][shared[:-1]], keys[:-1][shared[:-1]])
        nodes, keys, met = nodes[-1:], keys[-1:], bool(shared[-1])
    if met:
        yield _members_batch(nodes, keys)


def _members_batch(nodes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys)], names=["node", "key"])


def _sharing(signed: DataFrame) -> DataFrame:
    """Distinct (node, key) for the keys that more than one node has.

    One shuffle by key brings the nodes together. Keys that hold more than one
    in `KEY_SHARE` of the rows, found in a sample, would crowd one task: they
    skip that shuffle and count as shared. The sample changes only the way.
    """
    met = signed.select("node", F.explode("keys").alias("key"))
    sample = signed.sample(1 / SAMPLE_EVERY, seed=1).select(F.explode("keys").alias("key"))
    counts = written(sample.groupBy("key").count().where("count >= 20"), "frequent-keys")
    total = signed.agg(F.sum(F.size("keys"))).first()[0] or 0
    crowded = counts.where(F.col("count") * (SAMPLE_EVERY * KEY_SHARE) >= total).select("key")
    few = crowded.isEmpty()
    others = met if few else met.join(F.broadcast(crowded), "key", "left_anti")
    shared = (others.select("node", "key").repartition("key").sortWithinPartitions("key", "node")
              .mapInArrow(shared_rows, "node bigint, key bigint"))
    if few:
        return shared
    return shared.unionAll(met.join(F.broadcast(crowded), "key").select("node", "key").distinct())


def _candidates(signed: DataFrame, percent: int, block: int) -> DataFrame:
    """(node, component) of all nodes that candidate links connect."""
    members = _sharing(signed.where("keys is not null").select("node", "keys"))
    points = (signed.select("node", F.explode(F.arrays_zip("places", "points")).alias("at"))
              .select("node", F.col("at.places").alias("place"), F.col("at.points").alias("held"))
              .dropDuplicates(["node", "place"]))

    def prepare(held: list[bytes]):
        rows = np.frombuffer(b"".join(held), "<f4").reshape(-1, AXES + 1)
        return CountTree(rows[:, 1:], rows[:, 0]), lambda row, found: found

    place = F.col("key").bitwiseAND(PLACE_MASK).cast("int")
    places = _in_blocks(members.withColumn("place", place).join(points, ["node", "place"])
                        .drop("place"), "key", block, "meeting-members")
    return connected_components(_searched(places, prepare))


def _verified(docs: DataFrame, nodes: DataFrame, candidates: DataFrame, shingle: int,
              percent: int, id_column: str, block: int) -> DataFrame:
    """Links between nodes of the same candidate group, by their exact sets."""
    wanted = written(nodes.join(small_side(candidates, 16), "node")
                     .select("id", "node", "component"), "candidates")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(shingle)
        for batch in slices(batches):
            held = [found.tobytes() for found in shingler.sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("component"), batch.column("node"), pa.array(held, pa.binary())],
                names=["component", "node", "held"])

    def prepare(held: list[bytes]):
        sets = [np.frombuffer(found, dtype=np.uint64) for found in held]

        def linked(row: int, found: np.ndarray) -> np.ndarray:
            own = sets[row]
            shared = np.array([len(np.intersect1d(own, sets[i], assume_unique=True))
                               for i in found.tolist()], dtype=np.int64)
            union = len(own) + np.array([len(sets[i]) for i in found.tolist()], dtype=np.int64)
            return found[100 * shared >= percent * (union - shared)]

        return CountTree(*as_points(sets, percent)), linked

    sets = (docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
            .join(small_side(wanted, 24), "id")
            .mapInArrow(gather, "component bigint, node bigint, held binary"))
    return _searched(_in_blocks(sets, "component", block, "candidate-sets"), prepare)
