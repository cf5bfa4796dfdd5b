"""The conversation trie against a plain recount of every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from candela.llm.conversation_trie import Skeleton, conversation_trie, shared_turns

TURNS = "conv_id bigint, turn int, role string, text string"


def _recount(paths):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  len(children[node]), sum(not children[n] for n in below(node)),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def _random_paths(seed, conversations):
    """Made-up chats over few turns, so that many start alike and some are equal."""
    draw = random.Random(seed)
    turns = [("user", "hi"), ("user", "hello 🙂"), ("bot", "hi"), ("bot", ""), ("", "")]
    paths = {draw.randint(-50, 10_000): draw.choices(turns, k=draw.randint(0, 6))
             for _ in range(conversations)}
    copied = draw.choices(turns, k=3)
    return paths | {20_000 + i: copied for i in range(conversations // 2)}


def _rows(paths):
    return [(conv, place, *turn) for conv, path in paths.items() for place, turn in enumerate(path)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_equals_a_recount_at_any_number_of_shards(spark, shards):
    paths = _random_paths(shards, 300)
    rows = _rows(paths)
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in paths], "conv_id bigint")
    found = conversation_trie(spark.createDataFrame(rows, TURNS), ids, shards=shards)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _recount(paths)


def test_long_conversations_and_many_copies(spark):
    """One chat of 3,000 turns, another that leaves it late, and 500 copies of a third."""
    long = [("user", f"turn {i}") for i in range(3000)]
    paths = {1: long, 2: [*long[:2900], ("bot", "no")]} | dict.fromkeys(range(10, 510), long[:2])
    found = conversation_trie(spark.createDataFrame(_rows(paths), TURNS), shards=16)
    rows = {(row["conv_id"], row["depth"]): row for row in found.collect()}
    assert len(rows) == 1 + 3000 + 1
    assert rows[1, 0]["n_convs"] == 502 and rows[1, 0]["n_leaves"] == 2
    ends = ",".join(map(str, range(10, 510)))
    assert rows[1, 2]["ends_sha256"] == hashlib.sha256(ends.encode()).hexdigest()
    assert rows[2, 2901]["parent_conv_id"] == 1


def test_odd_rows(spark):
    """Null turn numbers come first; null roles and texts are empty ones."""
    rows = [(1, None, None, "a", 0), (1, 3, "user", None, 0), (2, 1, "", "a", 0),
            (2, 2, "user", "", 0), (None, 1, "user", "lost", 0)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS + ", depth int")).collect()
    assert {tuple(row) for row in found} == _recount({c: [("", "a"), ("user", "")] for c in (1, 2)})
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_skeleton_holds_every_prefix_of_its_splitters():
    a, b, c = (bytes([n]) * 16 for n in range(3))
    assert shared_turns(a + b, a + c) == 1 and shared_turns(a, a + c) == 1
    skeleton = Skeleton([(a + b, 5), (a + c, 0)])
    assert skeleton.parents == [-1, 0, 1, 1] and skeleton.depths == [0, 1, 2, 2]
