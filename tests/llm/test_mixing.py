import math

import pytest

from churnwise.llm.mixing import balance, mix


def expected_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Targets by sharing out the excess until none is left."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        open_ -= full or open_
    return target


def test_targets_and_copies(make):
    rows = [(100 * k + i, "w " * (1 + i * (k + 1) % 50), source) for k, source in enumerate(["b", "a", "Z", "é", None]) for i in range(80)]
    rows += [(900, None, "a"), (901, "", "b"), (902, " \t", "Z"), (0, rows[0][1], "b")]
    docs = make(rows)
    got = mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size for r in got)
    source = {i: s for i, _, s in rows}
    sizes, taken = {}, {}
    for r in got:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    targets = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(abs(taken[s] - targets[s]) <= 50 for s in sizes)
    assert sorted(mix(docs.repartition(5)).collect(), key=str) == sorted(got, key=str)
    assert mix(docs.limit(0)).count() == 0
    assert [r.taken for r in mix(make([(1, None), (2, "")])).collect()] == [0, 0]


def test_targets_that_contradict_each_other_are_refused(spark):
    cells = spark.createDataFrame([("a", "x", 100.0)], "source string, lang string, words double")
    margins = {c: spark.createDataFrame([(v, t)], f"{c} string, target double") for c, v, t in (("source", "a", 50.0), ("lang", "x", 150.0))}
    with pytest.raises(ValueError, match="missed"):
        balance(cells, margins, most_steps=5)


def test_two_margins_meet_their_targets(spark):
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 50.0), ("b", "x", 80.0), ("b", "y", 70.0)], "source string, lang string, words double")
    margins = {"source": spark.createDataFrame([("a", 120.0), ("b", 100.0)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 90.0), ("y", 130.0)], "lang string, target double")}
    got = {(r.source, r.lang): r.words * r.rate for r in balance(cells, margins).collect()}
    assert got["a", "x"] + got["a", "y"] == pytest.approx(120, abs=0.01) and got["a", "x"] + got["b", "x"] == pytest.approx(90, abs=0.01)
    odds = [math.log(got[s, "x"] / got[s, "y"] / (c / d)) for s, c, d in (("a", 100, 50), ("b", 80, 70))]
    assert odds[0] == pytest.approx(odds[1], abs=1e-3)  # the tilt is a product of one factor for each margin
