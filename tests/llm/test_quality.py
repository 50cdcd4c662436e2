import random

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm.quality import best_quantile, in_holdout, preferences, score, style

GOOD = "The river ran slowly past the old mill, and nobody in the village minded number {}."
POOR = ["BUY NOW!! NUMBER {}!! BEST!! PRICE!!", "spam spam spam spam spam spam {}", "a$$$ b### c%%% d&&& {}***"]


def test_held_out_accuracy(spark, make):
    rows = [(i, GOOD.format(i) if i % 3 else POOR[i // 3 % 3].format(i)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    docs = make([*rows, (300, None), (301, ""), (None, "No id here.")]).withColumn("score", F.lit("clash"))
    got = score(docs, labels).withColumn("held_out", in_holdout()).collect()
    assert len(got) == 303 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(held) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    one_class = score(docs, labels.filter("quality = 1")).collect()
    assert all(r.predicted == 1 for r in one_class)
    assert score(docs.limit(0), labels.limit(0)).count() == 0


def test_texts_that_differ_in_their_words_alone(spark, make):
    # Made-up words of equal length, a fifth of them typical of good or poor texts.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(600)]
    common, typical = words[:400], (words[400:500], words[500:])
    text = lambda good: " ".join(rng.choice(typical[good] if rng.random() < 0.2 else common) for _ in range(80))
    docs = make([(i, text(i % 2)) for i in range(1500)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1500)], "doc_id long, quality int, toxic int")
    held = [(r.score, r.doc_id % 2) for r in score(docs, labels).filter(in_holdout()).collect()]
    good, poor = ([s for s, q in held if q == side] for side in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in poor]) > 0.9


def test_preferences_are_a_minimum():
    rng = np.random.default_rng(3)
    good, poor = rng.random((30, 4)) + [0.3, 0, 0, 0], rng.random((20, 4))
    pairs = np.array([(i, j) for i in range(30) for j in range(20) if (i + j) % 3])
    loss = lambda w: np.mean([np.log1p(np.exp(-(good[i] - poor[j]) @ w)) for i, j in pairs]) + 0.005 * w @ w
    w = preferences(good, poor, pairs, ridge=0.01)
    assert all(loss(w) < loss(w + change) for k in range(4) for change in (0.01 * np.eye(4)[k], -0.01 * np.eye(4)[k]))


def test_quantile_parts_the_classes():
    assert 2 < best_quantile([3, 4, 5], [0, 1, 2]) < 3
    assert 1 < best_quantile([0.5, 3, 4, 5, 6], [0, 1, -1]) < 3


def test_style_is_bounded():
    for text in (None, "", "A", "x" * 100_000, "!!! ??? ###", "\n\n"):
        assert all(0 <= x <= 1 for x in style(text))
