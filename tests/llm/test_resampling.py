"""Importance resampling against a plain version with regular expressions; all texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.llm.resampling import checksums, resample, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, target, longest, buckets, least, percent):
    def runs(text):
        w = plain_words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for text in texts for b in runs(text)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    out, fit = {}, []
    for doc, text, *_ in docs:
        gain = [math.floor(1000 * math.log((t[b] + 1.0) * (all_s + buckets) / ((s[b] + 1.0) * (all_t + buckets)))) for b in runs(text)]
        weight = math.floor(sum(gain) / len(gain)) if gain else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(gain), weight, score, None]
        if len(plain_words(text)) >= least:
            fit.append((-score, doc))
    for k, (_, doc) in enumerate(sorted(fit)[:percent * len(fit) // 100]):
        out[doc][3] = k + 1
    return {k: tuple(v) for k, v in out.items()}


def test_words_are_those_of_the_pattern():
    for text in ("Don't STOP-me\x00now", "Ünï ÄB c d 3.14", "  ", "", None, "a_b`c{d}~e\x7ff", "İİß"):
        assert [w.decode() for w in words(text)] == plain_words(text)


def test_extended_checksums_equal_those_of_joined_runs():
    found = [b"a", b"bc", b"d", b"a"]
    joined = [b" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    assert checksums(found, 3) == [*map(zlib.crc32, joined)]


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_a_plain_version(spark, make, longest):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "gamma", "delta", "x1", "été", "ZETA"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (103, docs[0][1]), (104, "beta " * 5000)]
    target = ["beta beta alpha", "Beta, x1!", None]
    rows = make(docs).withColumn("rank", F.lit("clash")).withColumn("weight", F.lit(None).cast("int"))
    got = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=50, percent=30)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == expected(docs, target, longest, 50, 20, 30)


def test_odd_tables(spark, make):
    docs = make([(1, "one two " * 20), (1, "one two " * 20), (None, "three " * 30)])
    none = spark.createDataFrame([], "text string")
    got = resample(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r.score for r in got if r.doc_id == 1}) == 1
    assert resample(docs.limit(0), none).count() == 0
