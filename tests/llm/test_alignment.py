"""Token alignment against a plain version that compares all pairs of tokens; all texts are made up for the test."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from churnwise.llm.alignment import Aligner, ByteLevel, PieceLevel, align, load_model, token_links
from churnwise.llm.packing import load_tokenizer

TEXTS = ["The quick brown fox, unbelievably, jumps.", "Zażółć gęślą jaźń 12345 你好", "a\t\tb\r\n\r\n  c   ", "<|endoftext|> <s> </s> <0x41>",
         "under▁score", " leading", "x", None, "", "\U0001f600\U0001f601 ok", "def f(x):\n    return x+1\n" * 30]


def whole_ids(a, b, text):
    """Ids of the whole text at once, by the tokenizers' own functions."""
    return a.ids.whole.encode(" " + text, add_special_tokens=False).ids, b.model.encode(text)


def plain(a, b, text):
    """Ids, groups and links by their definitions."""
    if not text:
        return None
    whole = (" " + text).encode()
    ids_a, ids_b = whole_ids(a, b, text)
    spans = []
    for side, ids in ((a, ids_a), (b, ids_b)):
        tokens = [side.tokens[i] for i in ids]
        if b"".join(tokens) != whole:
            return None
        ends = [*accumulate(map(len, tokens))]
        spans.append([*zip([0, *ends], ends, ids)])
    common = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
    groups = ";".join("|".join(",".join(str(i) for lo, hi, i in side if start <= lo and hi <= end) for side in spans)
                      for start, end in zip([0, *common], common))
    links = [(i, j) for lo, hi, i in spans[0] for lo2, hi2, j in spans[1] if lo < hi2 and lo2 < hi]
    return len(ids_a), len(ids_b), len(common), hashlib.sha256(groups.encode()).hexdigest(), links


@pytest.fixture(scope="module")
def sides():
    return ByteLevel(load_tokenizer()), PieceLevel(load_model())


def test_groups_end_at_common_offsets():
    rng = random.Random(1)
    for n in (1, 2, 7, 100, 700):
        for share in (0.1, 0.5, 0.9, 1):
            a, b = ([*sorted({x for x in range(1, n) if rng.random() < share}), n] for _ in "ab")
            groups, links = align(a, b)
            common = sorted({*a} & {*b})
            assert [(a[i - 1], b[j - 1]) for i, j in groups] == [(x, x) for x in common]
            spans = [[*zip([0, *side], side)] for side in (a, b)]
            assert links == [(i, j) for i, (lo, hi) in enumerate(spans[0]) for j, (low, high) in enumerate(spans[1]) if lo < high and low < hi]


def test_all_documents(spark, make, sides):
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(50, TEXTS[0]), (50, TEXTS[0]), (None, TEXTS[1])]
    facts = [(i, plain(*sides, t)) for i, t in docs]
    count = Counter(link for _, f in facts if f for link in f[4])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = sorted(str((i, *f[:3], len(f[4]), sum(count[x] == highest[x[1]] for x in f[4]), sum(count[x] for x in f[4]), f[3]) if f
                          else (i, 0, 0, 0, 0, 0, 0, "")) for i, f in facts)
    rows = make(docs).withColumn("pairs", F.lit("clash")).withColumn("row", F.lit(1))
    for most in (10 ** 6, 0):
        got = token_links(rows, load_tokenizer(), load_model(), most_broadcast=most)
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert sorted(str(tuple(r)) for r in got.collect()) == expected
    assert token_links(rows.limit(0), load_tokenizer(), load_model()).count() == 0


def test_parts_add_up_to_the_whole_text(sides):
    rng = random.Random(6)
    made = ["".join(rng.choices(["a", "Zo", "'s", " ", " ", "  ", "\n", "\t", ".", "12", "é", "▁", "你", "\u00a0", "\x1f", "<s>"], k=rng.randint(1, 25)))
            for _ in range(3000)]
    aligner, seen = Aligner(*sides, most=50), 0
    for text in filter(None, TEXTS + made):
        expected = plain(*sides, text)
        got = aligner(text)
        assert got[:4] == (expected[:4] if expected else (0, 0, 0, "")), repr(text)
        assert sum(got[5]) == (len(expected[4]) if expected else 0)
        seen += got[0]
    assert seen > 10_000


def test_texts_that_are_not_given_back_have_no_tokens(sides):
    assert Aligner(*sides)("under▁score")[:4] == (0, 0, 0, "")
