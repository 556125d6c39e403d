"""Language model scores on small texts built here, against plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jsonflow.llm import language_scores


def sentences(seed, n):
    """Texts in which the word after each is one of two, in one of two made-up languages."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        word, letters, words = 0, rng.choice(["ba", "xo"]), []
        for _ in range(rng.randrange(5, 60)):
            word = (word * 3 + rng.choice([1, 2])) % 40
            words.append(letters + str(word))
        texts.append(" ".join(words))
    return texts


def test_counts_and_base_scores_equal_plain_python(spark):
    odd = [None, "", " \n", "É é A a", "one word\x1cstill", "x" * 50_000, "rare " * 3 + "Words here", "same", "same"]
    rows = [(i, t, i % 3 != 1, "clash") for i, t in enumerate(odd + sentences(1, 40))] + [(None, "no id", True, "clash"), (None, "no id", None, "clash")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean, row string").repartition(3)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t, _, _ in rows]
    counts = Counter(w for words, row in zip(tokens, rows) if row[2] for w in words)
    total = sum(counts.values())
    want = [(r[0], len(w), sum(counts[x] > 0 for x in w), total, sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)) for r, w in zip(rows, tokens)]
    for sent in (language_scores.SENT_WORDS, 5):  # with five, nearly all counts have to be joined
        language_scores.SENT_WORDS, usual = sent, language_scores.SENT_WORDS
        try:
            got = [tuple(r)[:5] for r in language_scores.language_scores(texts, F.col("learnt")).collect()]
        finally:
            language_scores.SENT_WORDS = usual
        for a, b in zip(sorted(got, key=repr), sorted(want, key=repr), strict=True):
            assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9)


def test_model_predicts_held_out_text_and_notices_shuffled_words(spark):
    learnt, held_out = sentences(2, 400), sentences(3, 50)
    shuffled = [" ".join(random.Random(i).sample(t.split(), len(t.split()))) for i, t in enumerate(held_out)]
    rows = [(i, t, i < len(learnt)) for i, t in enumerate(learnt + held_out + shuffled)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")
    scores = {r.doc_id: r for r in language_scores.language_scores(texts, F.col("learnt")).collect()}
    real, mixed = ([scores[len(learnt) + k + i] for i in range(50)] for k in (0, 50))
    assert sum(r.score for r in real) > sum(r.base_score for r in real) / 2
    assert sum(r.score for r in real) > sum(r.score for r in mixed) + 50


def test_probabilities_add_up_to_one():
    pairs = np.random.default_rng(1).integers(0, 9, (30, 30))
    model = language_scores.LogBilinearModel(pairs, dimensions=4, steps=20)
    assert np.allclose((10 ** model.log_probabilities()).sum(1), 1, atol=1e-4)


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(map(tuple, language_scores.language_scores(texts, F.lit(False)).collect()))
    assert [r[:5] for r in got] == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert language_scores.language_scores(texts.limit(0), F.lit(True)).count() == 0
