import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from churnwise.llm.fingerprints import SAMPLES, gamma, with_fingerprints


def similarity(a, b):
    a, b = Counter(a.split() or [""]), Counter(b.split() or [""])
    return sum((a & b).values()) / sum((a | b).values())


def test_gamma_variates_have_their_tails(spark):
    x = spark.range(1_000_000).select(gamma(F.xxhash64("id")).alias("x"))
    mean, low, high = x.agg(F.mean("x"), F.count_if(F.col("x") < 0.01), F.count_if(F.col("x") > 12)).first()
    assert abs(mean - 2) < 0.01 and abs(low - 49.7) < 35 and abs(high - 79.9) < 45


def test_long_texts_are_as_alike_as_their_words(make):
    often = " ".join(f"often{k % 50}" for k in range(25_000))
    texts = [f"{often} " + " ".join(f"once{i}x{k}" for k in range(25_000)) for i in range(12)]
    got = with_fingerprints(make(enumerate(texts))).collect()
    exact = similarity(texts[0], texts[1])
    assert abs(sum(r.near_next for r in got) / len(got) - exact) < 4 * (exact * (1 - exact) / SAMPLES / len(got)) ** 0.5 * 1.5


def test_collision_rate_is_generalised_jaccard(make):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randint(1, 150)))) for i in range(150)]
    rows += [(150, None), (151, ""), (149, rows[149][1]), (148, "another text"), (None, "no id"), (-5, "  "), (-6, "x" * 100_000)]
    got = with_fingerprints(make(rows)).collect()
    assert len(got) == len(rows)
    docs = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    left = Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got)
    errors, seen = [], {(r.doc_id, r.edited_sha256): r for r in got}
    for k, (i, text) in enumerate(docs):
        after = docs[(k + 1) % len(docs)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        left[i, len(text), digest] -= 1
        errors += [seen[i, digest].near_edited - similarity(text, edited), seen[i, digest].near_next - similarity(text, after)]
    assert not any(left.values())
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 5 * 0.5 / SAMPLES ** 0.5
    same = {r.fingerprint for r in got if r.doc_id == 149}
    assert len(same) == 1 and {r.fingerprint for r in got if r.doc_id in (150, 151, -5)} == {next(r.fingerprint for r in got if r.doc_id == 150)}
    assert with_fingerprints(make([])).count() == 0
    assert [r.near_next for r in with_fingerprints(make([(3, "only one")])).collect()] == [1.0]
    assert with_fingerprints(make([(None, "a"), (None, "b")])).count() == 2


def test_ids_too_large_for_floating_point_numbers(spark, make):
    """Neighbouring ids near 2^60 are equal as doubles, but their texts still follow one another."""
    rows = [(2 ** 60 + i, f"first{i} second{i} third{i} fourth{i}") for i in range(300)]
    got = {r.doc_id: r.edited_sha256 for r in with_fingerprints(make(rows)).collect()}
    after = dict(zip(range(300), [299, *range(299)]))
    for i, (doc, text) in enumerate(rows):
        half = len(text) // 2
        assert got[doc] == hashlib.sha256((text[:len(text) - half] + rows[after[i]][1][:half]).encode()).hexdigest()
