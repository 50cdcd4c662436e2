import itertools
import random

from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.near_copies import covering_masks, links, near_copies, simhash


def reachable(nodes, near):
    """Smallest node reachable from each, by brute force."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_masks_cover_every_pair_of_bits():
    for radius in (1, 2):
        masks = covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for bits in itertools.combinations(range(64), radius):
            assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_links_find_all_and_only_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(40)}
    for p in [*prints][:20]:
        for bits in (1, 2, 3, 2):
            q = p
            for b in rng.sample(range(63), bits):
                q ^= 1 << b
            prints.add(q)
    prints = sorted(prints)
    for radius in (1, 2):
        near = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= radius]
        edges = links(spark.createDataFrame([*zip(prints, range(len(prints)))], "fp long, node long"), radius)
        found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
        expected = reachable(range(len(prints)), near)
        assert {n: found.get(n, n) for n in expected} == expected


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 40)}


def test_documents(spark, make):
    text = " ".join(f"word{i}" for i in range(200))
    docs = make([(5, text), (3, text.upper()), (9, text + " more"), (7, None), (8, ""), (2, "one two"), (2, "one two"), (None, "alone")])
    got = near_copies(docs.withColumn("component_id", F.lit("clash"))).collect()
    assert len(got) == 8
    ids = {r.doc_id: r.component_id for r in got}
    assert ids[5] == ids[3] == 3 and ids[7] == ids[8] == 7 and ids[2] == 2 and ids[None] is None
    assert {r.fingerprint for r in got if r.doc_id in (7, 8)} == {"0" * 16}
    assert near_copies(docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_hashes(spark):
    words = "a b c d e f".split()
    hashes = [r[0] for r in spark.createDataFrame([(" ".join(words[i:i + 3]),) for i in range(4)], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash("A b\tc\nd  E f") & (1 << 64) - 1 == expected
