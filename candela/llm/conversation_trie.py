"""Prefix trie over conversations: what they share, and what sharing saves.

Conversations that start with the same turns share nodes of a trie. The trie shows
where an assistant's dialogues branch, and how much text a prefix cache would save.

Each conversation becomes a path of turn digests. The paths are sorted and cut into
shards at splitter paths taken from a sample. A node whose conversations lie in
several shards starts a splitter path, so the trie of the splitter paths, the
skeleton, holds every such node. It is sent to all tasks. Each shard is walked in
order and finishes all its other nodes by itself; for the skeleton nodes it gives
partial sums, which are added up over the shards and then along the skeleton.
Copies of one conversation may fill many shards, because ids are part of the order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import output_schema, small_side, with_columns, written

DIGEST = 16                 # bytes of a turn's digest
TURNS_PER_SHARD = 500_000
SAMPLES_PER_SHARD = 8
IDS_PER_PART = 50_000       # ids of equal conversations that a skeleton node sends at once
ROWS_PER_BATCH = 20_000
LOWEST = -(1 << 63)
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
PART = NODE + ", parent_node int, node int, chars bigint, shard int, part int, ids string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (digests end to end) and chars by turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), "turn",
                 F.substring(digest, 1, 2 * DIGEST).alias("digest"),
                 F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        kind = rows.schema["turn"].dataType
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(kind).alias("turn")))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                    F.col("turns.chars").alias("chars")))


@dataclass
class Skeleton:
    """The splitters, and the trie of their paths with the root as node 0."""

    splitters: list[tuple[bytes, int]]
    children: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        for path, _ in self.splitters:
            node = 0
            for place in range(0, len(path), DIGEST):
                turn = path[place:place + DIGEST]
                if turn not in self.children[node]:
                    self.children[node][turn] = len(self.parents)
                    self.children.append({})
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.children[node][turn]

    @classmethod
    def of(cls, paths: DataFrame, shards: int) -> Skeleton:
        """Cuts ``paths`` into about ``shards`` equal parts, by a sample of them.

        A splitter is no longer than it takes to tell its path from the one before
        it in the sample. The id is added where the two are equal.
        """
        drawn = (paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id")
                 .limit(shards * SAMPLES_PER_SHARD).collect())
        drawn = sorted((bytes(path), conv) for path, conv in drawn)
        splitters = set()
        for shard in range(1, shards):
            at = shard * len(drawn) // shards
            if at:
                (before, _), (path, conv) = drawn[at - 1], drawn[at]
                shared = shared_turns(before, path)
                splitters.add((path, conv) if before == path
                              else (path[:(shared + 1) * DIGEST], LOWEST))
        return cls(sorted(splitters))


def shared_turns(left: bytes, right: bytes) -> int:
    """How many first turns two paths have in common."""
    size = min(len(left), len(right))
    if left[:size] == right[:size]:
        return size // DIGEST
    place = 0
    while left[place:place + DIGEST] == right[place:place + DIGEST]:
        place += DIGEST
    return place // DIGEST


class _Node:
    """A node on the path being walked, with the sums of its finished children."""

    __slots__ = ("chars", "skeleton", "conv_id", "n_convs", "n_children", "n_leaves", "saved",
                 "ends", "ids", "waiting")

    def __init__(self, chars: int, skeleton: int | None):
        self.chars, self.skeleton = chars, skeleton
        self.conv_id = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = None     # running hash of the ids that end here
        self.ids = []        # for skeleton nodes, the ids themselves
        self.waiting = []    # finished children, which still need this node's conv_id


class ShardWalk:
    """Walks one shard's sorted paths and collects rows of `PART`."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self.skeleton, self.shard = skeleton, shard
        self.rows: list[tuple] = []
        self.parts = 0
        self.path = b""
        self.open = [_Node(0, 0)]

    def add(self, path: bytes, conv_id: int, chars: list[int]) -> None:
        shared = shared_turns(self.path, path)
        while len(self.open) > shared + 1:
            self._close()
        for place in range(shared, len(chars)):
            above = self.open[-1].skeleton
            turn = path[place * DIGEST:(place + 1) * DIGEST]
            self.open.append(_Node(
                chars[place], None if above is None else self.skeleton.children[above].get(turn)))
        self.path = path
        node = self.open[-1]
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        if node.skeleton is not None:
            node.ids.append(conv_id)
            if len(node.ids) == IDS_PER_PART:
                self._send_ids(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def finish(self) -> None:
        while self.open:
            self._close()

    def _send_ids(self, node: _Node) -> None:
        self.rows.append((None,) * 9 + (node.skeleton, None, self.shard, self.parts,
                                        ",".join(map(str, node.ids))))
        self.parts += 1
        node.ids = []

    def _close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        if node.skeleton is not None:
            if node.ids:
                self._send_ids(node)
            self.rows.append((node.conv_id, depth, None, node.n_convs, node.n_children,
                              node.n_leaves, node.saved, None, None, node.skeleton,
                              node.chars, self.shard, None, None))
            return
        node.n_leaves = node.n_leaves or 1
        node.saved += (node.n_convs - 1) * node.chars
        for row in node.waiting:
            self.rows.append((*row[:2], node.conv_id, *row[3:]))
        above = self.open[-1]
        above.n_convs += node.n_convs
        above.conv_id = (node.conv_id if above.conv_id is None
                         else min(above.conv_id, node.conv_id))
        above.n_children += 1
        above.n_leaves += node.n_leaves
        above.saved += node.saved
        row = (node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
               node.ends.hexdigest() if node.ends else NO_ENDS, above.skeleton,
               None, None, None, None, None)
        (self.rows if above.skeleton is not None else above.waiting).append(row)


def _walk(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The nodes and partial sums of every shard, as rows of `PART`."""
    kinds, dealt = output_schema(paths, "shard int")
    _, parts = output_schema(paths.select(), PART)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(),
                       strict=True)
            yield with_columns(batch, dealt,
                               shard=[bisect_right(skeleton.splitters, key) for key in keys])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind.type) for values, kind in zip(columns, parts, strict=True)],
            schema=parts)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for shard, path, conv_id, chars in zip(
                    *(batch.column(name).to_pylist()
                      for name in ("shard", "path", "conv_id", "chars")), strict=True):
                if at is None or at.shard != shard:
                    if at is not None:
                        at.finish()
                        yield packed(at.rows)
                    at = ShardWalk(skeleton, shard)
                at.add(path, conv_id, chars)
                if len(at.rows) >= ROWS_PER_BATCH:
                    yield packed(at.rows)
                    at.rows = []
        if at is not None:
            at.finish()
            yield packed(at.rows)

    shards = len(skeleton.splitters) + 1
    return (paths.mapInArrow(deal, kinds).repartitionById(shards, "shard")
            .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(walk, PART))


def _ends(parts: DataFrame) -> DataFrame:
    """The hash of all ids that end in each skeleton node, read in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ends = None
        for batch in batches:
            for number, ids in zip(batch.column("node").to_pylist(),
                                   batch.column("ids").to_pylist(), strict=True):
                if number == node:
                    ends.update(b"," + ids.encode())
                    continue
                if ends:
                    yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()),
                                                      "ends": [ends.hexdigest()]})
                node, ends = number, hashlib.sha256(ids.encode())
        if ends:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()),
                                              "ends": [ends.hexdigest()]})

    return (parts.where("ids is not null").select("node", "shard", "part", "ids")
            .repartition("node").sortWithinPartitions("node", "shard", "part")
            .mapInArrow(run, "node int, ends string"))


def _skeleton_nodes(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Finished rows of the skeleton nodes, each led by the node's number."""
    sums = {row["node"]: row for row in parts.where("node is not null and ids is null")
            .groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
                                 *[F.sum(name).alias(name) for name in
                                   ("n_convs", "n_children", "n_leaves", "saved_tokens")])
            .collect()}
    ends = dict(map(tuple, _ends(parts).collect()))
    size = len(skeleton.parents)
    least: list[int | None] = [None] * size
    convs, children, leaves, saved = ([0] * size for _ in range(4))
    for node in range(size - 1, -1, -1):  # children have higher numbers than their parents
        chars = 0
        if node in sums:
            own = sums[node]
            chars = own["chars"]
            convs[node] += own["n_convs"]
            children[node] += own["n_children"]
            leaves[node] += own["n_leaves"]
            saved[node] += own["saved_tokens"]
            least[node] = min((x for x in (least[node], own["conv_id"]) if x is not None),
                              default=None)
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * chars
        above = skeleton.parents[node]
        if above >= 0:
            convs[above] += convs[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            least[above] = min(x for x in (least[above], least[node]) if x is not None)
    return [(node, least[node], skeleton.depths[node],
             None if node == 0 else least[skeleton.parents[node]], convs[node], children[node],
             leaves[node], saved[node], ends.get(node, NO_ENDS)) for node in range(size)]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      shards: int | None = None) -> DataFrame:
    """The nodes of the trie over all conversations, one row each.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are ordered by
    ``turn``, nulls first; equal numbers are put in an order that depends on their
    content only. A null role or text counts as an empty one, other columns are
    ignored, and so are rows without a conv_id. ``conversations`` may name further
    ones by conv_id, which have no turns unless ``turns`` holds some.

    A node stands for a sequence of first turns (role and text), the root for the
    empty one; its members are the conversations that start with it. Columns:
    conv_id, the smallest member; depth; parent_conv_id, the smallest member of the
    parent; n_convs, the members; n_children; n_leaves, the childless nodes in the
    subtree; saved_tokens, the characters of text that the subtree's nodes save by
    being stored once; ends_sha256, a hash of the ascending ids of the members that
    have no further turn. Without conversations there is no row.

    ``shards`` defaults to one per `TURNS_PER_SHARD` turns and at least two per core.
    The digests of one conversation, about 20 bytes a turn, lie in one row.
    """
    spark = turns.sparkSession
    paths = written(conversation_paths(turns, conversations), "conversation_paths")
    size = paths.agg(F.count("*").alias("convs"), F.sum(F.size("chars")).alias("turns")).first()
    if not size["convs"]:
        return spark.createDataFrame([], NODE)
    shards = shards or max(2 * spark.sparkContext.defaultParallelism,
                           (size["convs"] + size["turns"]) // TURNS_PER_SHARD)
    skeleton = Skeleton.of(paths, shards)
    parts = written(_walk(paths, skeleton), "conversation_nodes")
    shared = spark.createDataFrame(_skeleton_nodes(parts, skeleton), "skeleton int, " + NODE)
    above = shared.select(F.col("skeleton").alias("parent_node"), F.col("conv_id").alias("above"))
    names = shared.columns[1:]
    own = (parts.where("node is null").select(*names, "parent_node")
           .join(small_side(above, 12), "parent_node", "left")
           .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return own.select(names).unionAll(shared.select(names))
