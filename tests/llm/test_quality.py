"""Quality scores: held-out accuracy, odd rows and repeatability."""

import random

import numpy as np

from candela.llm import quality
from candela.session import scratch_path

WORDS = "the river runs past old stone mills where people once ground corn for bread".split()


def _texts(count, seed):
    """Plain sentences, and made-up junk: shouting, stuttering or strewn with marks."""
    draw = random.Random(seed)
    rows = []
    for number in range(count):
        words = draw.choices(WORDS, k=draw.randint(20, 80))
        good = number % 3 > 0
        if not good:
            kind = draw.randrange(3)
            words = ([w.upper() + "!!" for w in words] if kind == 0 else
                     [words[0]] * len(words) if kind == 1 else [w + " ###" for w in words])
        rows.append((number, " ".join(words), int(good)))
    return rows


def test_scores_of_unseen_texts_tell_junk_apart(spark):
    rows = spark.createDataFrame(_texts(600, 1), "doc_id int, text string, quality int")
    weights = quality.train(rows.where("doc_id < 450"), rows.drop("text"))
    scored = quality.score(rows.where("doc_id >= 450"), weights).collect()
    assert len(scored) == 150
    right = [(row["score"] >= 0.5) == bool(row["quality"]) for row in scored]
    assert np.mean(right) >= 0.97


def test_odd_rows_get_a_score_and_keep_their_columns(spark):
    """Null, empty, blank and very long texts, repeated rows and clashing names."""
    rows = spark.createDataFrame(_texts(60, 2), "doc_id int, text string, quality int")
    weights = quality.train(rows, rows.drop("text"))
    odd = spark.createDataFrame(
        [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, " \n ", "x"), (3, "a" * 300_000, "x"),
         (4, "🙂" * 10, "x")], "doc_id int, text string, score string")
    found = quality.score(odd, weights)
    assert found.columns == ["doc_id", "score"]
    scores = [row["score"] for row in found.collect()]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert len(set(scores[:4])) == 1


def test_training_without_usable_labels_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, None), (2, 7), (None, 1)], "doc_id int, quality int")
    weights = quality.train(docs, labels)
    assert not weights.any()
    assert {row["score"] for row in quality.score(docs, weights).collect()} == {0.5}
    assert quality.score(docs.limit(0), weights).count() == 0


def test_training_does_not_depend_on_the_order_of_the_rows(spark):
    rows = spark.createDataFrame(_texts(200, 3), "doc_id int, text string, quality int")
    first = quality.train(rows, rows.drop("text"))
    again = quality.train(rows.orderBy("text").repartition(7), rows.drop("text").repartition(3))
    assert np.allclose(first, again)


def test_passes_over_the_labelled_texts_do_not_shuffle_them(spark):
    """Texts are dealt to the learners once, each learner's as a whole and in order."""
    rows = spark.createDataFrame(
        [(place, float(place % 2), [place], [1]) for place in range(100)],
        "place bigint, label double, slots array<int>, times array<int>")
    dealt = quality._dealt(rows.repartition(5), 7)
    parts = dealt.rdd.mapPartitions(
        lambda part: [[(row["learner"], row["place"]) for row in part]]).collect()
    assert all(part == sorted(part) for part in parts)
    assert sum(len({learner for learner, _ in part}) for part in parts) == 7
    lessons = spark.read.schema(dealt.schema).parquet(_stored(dealt))
    plan = quality._moves(lessons, quality.Learner.fresh())._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def _stored(rows):
    path = scratch_path(rows.sparkSession, "lessons")
    rows.write.parquet(path)
    return path
