"""Operators that compare texts with each other, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import components, jaccard_join, suffix_dedup


@pytest.fixture(scope="module")
def near_copies():
    """Made-up texts: groups of copies with a few words changed, and odd ones."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one two", "One  two", "x"]
    for size in (8, 12, 40, 150, 400):
        base = rng.choices(words, k=size)
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for at in rng.sample(range(size), min(changes, size // 2)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_groups(docs, shingle, percent):
    sets = {}
    for doc, text in docs:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + shingle]) for i in
                     range(max(1, len(words) - shingle + 1))} if words else set()
    joined = components.UnionFind()
    for a, one in sets.items():
        for b, two in sets.items():
            if a < b and one and 100 * len(one & two) >= percent * len(one | two):
                joined.join(a, b)
    return {doc: (len(found), joined.find(doc)) for doc, found in sets.items()}


@pytest.mark.parametrize("shingle,percent,blocks", [(4, 85, {}), (2, 60, {}), (
    3, 70, {"place_block": 2, "set_block": 3})])
def test_groups_match_brute_force(spark, near_copies, shingle, percent, blocks):
    docs = spark.createDataFrame(near_copies, "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, shingle, percent, **blocks).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(
        near_copies, shingle, percent)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(docs).count() == 0
    assert suffix_dedup.remove_repeated_passages(docs).count() == 0


@pytest.mark.parametrize("rows_in_batch", [1, 2, 3, 50])
def test_shared_rows_across_batches(rows_in_batch):
    rng = np.random.default_rng(rows_in_batch)
    rows = sorted((int(k), int(n)) for k, n in zip(rng.integers(0, 12, 40), rng.integers(0, 3, 40),
                                                strict=True))
    rows += [(20, 1), (20, 1), (20, 1), (21, 5), (22, 1), (22, 2)]
    batches = [pa.RecordBatch.from_pydict({"node": [n for _, n in part], "key": [k for k, _ in part]})
               for at in range(0, len(rows), rows_in_batch)
               for part in [rows[at:at + rows_in_batch]]]
    found = [(k, n) for batch in jaccard_join.shared_rows(iter(batches))
             for n, k in zip(batch["node"].to_pylist(), batch["key"].to_pylist(),
                             strict=True)]
    distinct = sorted(set(rows))
    assert found == [row for row in distinct if sum(k == row[0] for k, _ in distinct) > 1]


@pytest.mark.parametrize("key_share", [1, 10_000])
def test_crowded_keys_keep_all_members(spark, monkeypatch, key_share):
    monkeypatch.setattr(jaccard_join, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(jaccard_join, "KEY_SHARE", key_share)
    rows = [(node, [7, 100 + node // 2, 1000 + node]) for node in range(60)]
    found = jaccard_join._sharing(spark.createDataFrame(rows, "node long, keys array<long>"))
    assert sorted(map(tuple, found.collect())) == sorted(
        (node, key) for node, keys in rows for key in keys[:2])


def _meet(one, two, percent):
    """Whether a key brings two sets together and the tree there keeps the pair."""
    one, two = (jaccard_join.Meetings.of(found, percent) for found in (one, two))
    held = [{place: np.frombuffer(point, "<f4") for place, point in
             zip(found.places, found.points, strict=True)} for found in (one, two)]
    shared = np.intersect1d(one.keys, two.keys)
    for place in {int(key) & jaccard_join.PLACE_MASK for key in shared}:
        rows = np.stack([points[place] for points in held])
        if len(jaccard_join.CountTree(rows[:, 1:], rows[:, 0]).near(0, np.array([False, True]))):
            return True
    return False


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_meeting_keys_lose_no_link(percent):
    """Pairs as far apart as the similarity allows, cut at the end or all over."""
    rng = np.random.default_rng(percent)
    fresh = lambda count: rng.integers(0, 2**63, count, dtype=np.uint64)
    linked = 0
    for size in (6, 7, 12, 30, 100, 900, 4000):
        for turn in range(60):
            base = np.unique(fresh(size))
            most = (100 - percent) * size // 100
            gone = int(rng.integers(0, most + 1))
            other = np.unique(np.r_[rng.permutation(base)[gone:], fresh((most - gone) // 2)])
            shared = len(np.intersect1d(base, other))
            if (100 * shared >= percent * (len(base) + len(other) - shared)
                    and not np.array_equal(base, other)):
                linked += 1
                assert _meet(base, other, percent)
    assert linked > 200


def test_unlike_long_texts_that_share_a_passage_are_no_candidates():
    """They have a tenth of their shingles in common."""
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 2**63, 400, dtype=np.uint64)
    texts = [np.unique(np.r_[passage, rng.integers(0, 2**63, 3600, dtype=np.uint64)])
             for _ in range(12)]
    assert sum(_meet(texts[i], texts[j], 80) for i in range(12) for j in range(i)) <= 1


def test_groups_of_long_texts(spark):
    """Made-up texts of 1,500 words: chains of edits, beside unlike texts with a shared part."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    passage, docs = rng.choices(words, k=200), []
    for _ in range(12):
        text = passage + rng.choices(words, k=1300)
        for _ in range(4):
            docs.append((len(docs), " ".join(text)))
            for at in rng.sample(range(1500), rng.choice([10, 40, 60])):
                text[at] = rng.choice(words)
    found = jaccard_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    groups = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found.collect()}
    assert groups == brute_groups(docs, 5, 80)
    assert 12 < len({group for _, group in groups.values()}) < 48


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    found = components.connected_components(links).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["component"], set()).add(row["node"])
    assert sorted(map(len, groups.values())) == [100, 201]


def brute_cut(texts, length):
    counts = {}
    for text in texts:
        for at in range(len(text) - length + 1):
            counts[text[at:at + length]] = counts.get(text[at:at + length], 0) + 1
    for text in texts:
        lost = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - length + 1):
            if counts[text[at:at + length]] > 1:
                lost[at:at + length] = True
        runs = int((np.diff(np.r_[0, lost.astype(int)]) == 1).sum())
        yield bytes(np.frombuffer(text, np.uint8)[~lost]), len(text), int(lost.sum()), runs


@pytest.mark.parametrize("options", [{}, {"batches": 5, "group_rows": 1}, {"batches": 1}])
def test_passages_match_brute_force(spark, options):
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage = noise(400)
    texts = [noise(50) + passage[a:b] + noise(80) for a, b in
             ((0, 400), (10, 390), (100, 260), (200, 400), (0, 90), (50, 210))]
    texts += [noise(700), noise(20), "", None, "ab" * 300, "x" * 99, "x" * 101, texts[0]]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_bytes string")
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in
             suffix_dedup.remove_repeated_passages(docs, length=100, **options).collect()}
    assert [found[i] for i in range(len(texts))] == list(
        brute_cut([(text or "").encode() for text in texts], 100))


def test_levels_of_equal_size_merge_while_documents_are_indexed(spark, monkeypatch):
    levels, entries = [], suffix_dedup.SuffixFamily.entries
    monkeypatch.setattr(suffix_dedup.SuffixFamily, "entries", lambda family: levels.append(
        [batches for batches, _ in family.tables]) or entries(family))
    docs = spark.createDataFrame([(i, f"{i % 3}" * 250) for i in range(12)], "doc_id long, text string")
    found = suffix_dedup.remove_repeated_passages(docs).collect()
    assert levels == [[2, 1, 1]] and {row["n_removed"] for row in found} == {250}
