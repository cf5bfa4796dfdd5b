"""The toxicity features on long texts, and the lexicon over all labels."""

import random
import time

from candela.llm import toxicity


def test_a_million_letters_without_a_space_take_linear_time():
    start = time.perf_counter()
    for text in ("a" * 1_000_000, "a1" * 500_000, "a" + "1" * 1_000_000):
        assert len(toxicity.text_features(text, frozenset())) == len(toxicity.FEATURES)
    assert time.perf_counter() - start < 10


def test_the_lexicon_counts_every_label(spark):
    """Made-up insults, each rare; more of them than the trees' sample would show."""
    draw = random.Random(4)
    insults = [f"foul{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    plain = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = [(n, " ".join(draw.choices(plain, k=15) + [insults[n // 10 % 300]] * (n % 10 == 0)),
             int(n % 10 == 0)) for n in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"), max_rows=500)
    assert model.lexicon == frozenset(insults)
