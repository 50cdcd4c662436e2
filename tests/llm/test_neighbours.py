import numpy as np
from pyspark.sql import functions as F

from churnwise.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 12)).astype("float32")
    x[:900] = x[0]  # a third of all vectors are equal
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(5000, None, 0), (5100, [0.0] * 12, 0), (5200, [float("nan")] + [1.0] * 11, 0), (5300, [None] * 12, 0), (None, [1.0] * 12, 0), rows[100]]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).withColumn("leaf", F.lit("clash"))
    got = nearest(vectors, F.col("vec_id") % 100 == 0, k=10, block=500).toPandas()
    assert sorted(got["query_id"].unique()) == [*range(0, 3000, 100)]
    hits = 0
    for query, found in got.sort_values(["query_id", "rank"]).groupby("query_id"):
        exact = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), exact)) if i != query][:10]
        assert [*found["rank"]] == [*range(1, 11)] and np.allclose(found["score"], exact[found["vec_id"]], rtol=0, atol=1e-12)
        hits += len({*order} & {*found["vec_id"]})
        if query < 900:
            assert [*found["vec_id"]] == order
    assert hits >= 0.9 * len(got)


def test_stray_lengths_take_no_part(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4 if i % 5 else 3).tolist(), 0) for i in range(100)]
    for part in (rows, rows[:3], rows[::-1]):
        found = nearest(spark.createDataFrame(part, SCHEMA), F.lit(True), k=2).select("query_id", "vec_id").collect()
        assert {i for r in found for i in r} == {i for i, *_ in part if i % 5}


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 1.0], 0)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found)] == [(1, 2), (2, 1)]
    assert nearest(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).count() == 0
    assert nearest(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
