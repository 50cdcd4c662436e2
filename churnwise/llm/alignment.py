"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens, so each gives a rising array
of end offsets.  Wherever both arrays hold the same offset, a group of tokens
ends.  Most groups hold one token of either side: such stretches are compared
as array slices at the present index shift, in steps that double, and jumped
over whole.  Only where the arrays differ are tokens walked one by one, up to
the next common end; that changes the shift.

Neither tokenizer has tokens that go on past a single space.  So a text is
aligned in parts that begin with one, and parts that come again are looked up.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from array import array
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnwise.llm.common import read
from churnwise.llm.packing import Ids, load_tokenizer
from churnwise.session import work_dir


class ByteLevel:
    """Ids and token bytes of a byte-level BPE tokenizer, given as JSON text; special tokens are plain text."""

    def __init__(self, tokenizer: str):
        self.ids = Ids(tokenizer, 0)
        self.ids.whole.encode_special_tokens = True
        self.tokens = [*map(self.ids.plain.decode_single_token_bytes, range(self.ids.plain.max_token_value + 1))]

    def __call__(self, text: str) -> list[int]:
        """Ids of a space and the text."""
        if self.ids.RUN.search(" " + text):
            return self.ids.whole.encode(" " + text, add_special_tokens=False).ids
        return self.ids.plain.encode_ordinary(" " + text)


class PieceLevel:
    """Ids and token bytes of a sentencepiece model, given as the file's bytes."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def __call__(self, text: str) -> list[int]:
        """Ids of a space, which the model adds, and the text."""
        return self.model.encode(text)


def stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many tokens from `i` and `j` on end at the same offsets: a few one by one, then in blocks that double."""
    n, step = 0, 4
    for x, y in zip(a[i:i + step], b[j:j + step]):
        if x != y:
            return n
        n += 1
    if n < step:
        return n
    while (part := a[i + n:i + n + step]) and part == b[j + n:j + n + step]:
        n += len(part)
        step *= 2
    while step := step // 2:
        if (part := a[i + n:i + n + step]) and part == b[j + n:j + n + step]:
            n += len(part)
    return n


def align(a: list[int], b: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Align two arrays of rising end offsets with the same last one.

    Returns the groups, as the numbers of tokens of `a` and `b` up to the end of
    each, and the links, as pairs of tokens whose bytes overlap.
    """
    groups, links = [], []
    i = j = 0
    while i < len(a):
        if n := stretch(a, b, i, j):
            links += zip(range(i, i + n), range(j, j + n))
            groups += zip(range(i + 1, i + n + 1), range(j + 1, j + n + 1))
            i, j = i + n, j + n
            if i == len(a):
                break
        while a[i] != b[j]:
            links.append((i, j))
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        links.append((i, j))
        i, j = i + 1, j + 1
        groups.append((i, j))
    return groups, links


class Part(NamedTuple):
    """An aligned part of a text."""

    n_a: int
    n_b: int
    n_groups: int
    written: str  # its groups, like `a1,a2|b1;a3|b2,b3;`
    pairs: bytes  # linked ids, as 64-bit numbers a << 32 | b


class Aligner(dict):
    """Aligned tokens of texts under two tokenizers.  As a dictionary, it keeps up to `most` parts for when they come again."""

    BREAK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, a: ByteLevel, b: PieceLevel, most: int = 600_000):
        super().__init__()
        self.a, self.b, self.most = a, b, most

    def __missing__(self, text: str) -> Part | None:
        """The alignment of a part; None if a tokenizer doesn't give back its bytes."""
        if len(self) >= self.most:
            self.clear()
        self[text] = part = self._aligned(text)
        return part

    def _aligned(self, text: str) -> Part | None:
        whole, a, b = (" " + text).encode(), self.a(text), self.b(text)
        tokens_a, tokens_b = [*map(self.a.tokens.__getitem__, a)], [*map(self.b.tokens.__getitem__, b)]
        if not b"".join(tokens_a) == whole == b"".join(tokens_b):
            return None
        if tokens_a == tokens_b:  # most parts are one stretch
            written = "".join([f"{x}|{y};" for x, y in zip(a, b)])
            return Part(len(a), len(b), len(a), written, array("q", [x << 32 | y for x, y in zip(a, b)]).tobytes())
        groups, links = align(*([*itertools.accumulate(map(len, tokens))] for tokens in (tokens_a, tokens_b)))
        written, i, j = "", 0, 0
        for k, m in groups:
            written += f"{a[i]}|{b[j]};" if k - i == m - j == 1 else f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))};"
            i, j = k, m
        return Part(len(a), len(b), len(groups), written, array("q", [a[i] << 32 | b[j] for i, j in links]).tobytes())

    def __call__(self, text: str | None) -> tuple:
        """(n_a, n_b, n_groups, groups_sha256, pairs, times): the distinct linked ids, and how often each is linked."""
        none = (0, 0, 0, "", [], [])
        if not text:
            return none
        single = not self.a.ids.RUN.search(f" {text} ")
        parts = [*map(self.__getitem__, text.split(" ") if single else self.BREAK.split(text))]
        if None in parts:
            return none
        n_a, n_b, n_groups, written, pairs = zip(*parts)
        pairs, times = np.unique(np.frombuffer(b"".join(pairs), "int64"), return_counts=True)
        digest = hashlib.sha256("".join(written)[:-1].encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), digest, pairs, times.astype("int32")


@functools.lru_cache(maxsize=1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """The aligner of two tokenizer files; a Python worker keeps it from task to task."""
    return Aligner(ByteLevel(tokenizer), PieceLevel(model))


def token_links(docs: DataFrame, tokenizer: str, model: bytes, *, most_broadcast: int = 2_000_000) -> DataFrame:
    """Align both tokenizers over every document and weigh its links by the whole corpus.

    Tokens are linked where their bytes overlap.  Returns per document: doc_id,
    n_a, n_b, n_groups, n_links, n_best (links whose id pair is the most
    frequent one of its `b` id in the corpus, ties included), count_sum (the
    corpus count of each link's id pair, summed over the links) and
    groups_sha256.

    NULL and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty digest.  Repeated rows give a row
    each and count as often.  A NULL doc_id is treated like any other, an empty
    table gives an empty result, and other columns are not read.

    The table of id pairs grows with the vocabularies, not with the number of
    documents.  It is counted first, and broadcast up to `most_broadcast` rows
    (some 100 MB); a larger one is joined by shuffling the documents' pairs.
    """
    spark = docs.sparkSession
    work_dir(spark)
    shared = spark.sparkContext.broadcast((tokenizer, model))  # of fixed size

    @F.pandas_udf("n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([*map(aligner(*shared.value), texts)], columns=["n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    rows = docs.select("doc_id", aligned("text").alias("t")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "t.*").checkpoint()
    linked = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    counts = linked.groupBy("pair").agg(F.sum("times").alias("count")).checkpoint()
    b_id = F.col("pair").bitwiseAND(F.lit(2 ** 32 - 1)).alias("b")
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    counts_of_b = counts.withColumn("b", b_id).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    if counts.count() <= most_broadcast:
        counts_of_b = F.broadcast(counts_of_b)
    sums = linked.join(counts_of_b, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")


def load_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentencepiece file's bytes; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between byte-level and piece-level tokens of all documents."""
    return token_links(read(spark, data_dir, "documents"), load_tokenizer(), load_model())
