"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Two documents are linked when their fingerprints differ in at
most `radius` bits.  Covering locality-sensitive hashing finds every such
pair: the bits are dealt to the non-zero vectors of a binary space of
`radius + 1` dimensions, and table `t` masks out the bits whose vector is
orthogonal to `t`.  Any `radius` vectors have a common orthogonal `t`, so in
that table the two masked fingerprints are equal, with certainty and not just
with high probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read
from churnwise.llm.components import connected_components
from churnwise.session import work_dir

BITS = 64


def covering_masks(radius: int) -> list[int]:
    """One mask for each of the 2^(radius + 1) - 1 tables."""
    tables = 2 ** (radius + 1) - 1
    vector = [1 + i % tables for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (vector[i] & t).bit_count() % 2) for t in range(1, tables + 1)]


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # a very long text needs no large bit matrix
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text"):
    """Column expression with the fingerprint of `text`."""

    @F.pandas_udf("bigint")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(x, shingle) for x in texts], dtype="int64")

    return column(docs[text])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges that connect all fingerprints within `radius` <= 2 bits of each other.

    `prints` has one row per distinct fingerprint: (fp, node).  In a table
    whose masked value only one fingerprint has, there is nothing to link.
    The others are not compared pair by pair: each names the values one bit
    away from it (only masked-out bits can differ), and fingerprints within
    two bits, and no others, name a common value.  A value has at most as
    many names as bits, so groups stay small however large a bucket is.
    """
    if not 1 <= radius <= 2:
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
                       for t, m in enumerate(masks)])
    placed = prints.select("fp", "node", F.explode(tables).alias("_t")).select("fp", "node", "_t.*")
    shared = placed.groupBy("table", "bucket").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).filter("lo < hi")
    placed = placed.join(shared.select("table", "bucket"), ["table", "bucket"], "left_semi")
    flips = F.array(*[F.array(*[F.lit(_signed(f)) for f in [0, *(1 << i for i in range(BITS) if not m >> i & 1)]])
                      for m in masks])
    named = placed.select("table", "node", F.col("fp").alias("fp"), F.explode(F.get(flips, F.col("table"))).alias("flip"))
    named = named.select("table", "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"),
                         (F.col("flip") == 0).alias("itself"))
    groups = named.groupBy("table", "value").agg(F.collect_list("node").alias("nodes"),
                                                 F.max(F.when(F.col("itself"), F.col("node"))).alias("centre"))
    if radius == 1:
        groups = groups.filter("centre IS NOT NULL")
    return (groups.filter(F.size("nodes") > 1)
            .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a < b").distinct())


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> BITS - 1 else x


def near_copies(docs: DataFrame, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Per document, its fingerprint and the smallest doc_id it is linked to.

    Returns (doc_id, fingerprint as 16 hex digits, component_id).  Links chain:
    a component holds all documents reachable over links.  Copies share one
    fingerprint and are linked once, through it.  NULL and empty texts have
    fingerprint zero and are linked like any other.  Rows with a repeated
    doc_id give a row each.  A NULL doc_id gives a row too, but names no
    component: its component_id is NULL if nothing else is linked to it.  An
    empty table gives an empty result; other columns are not read.
    """
    work_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprints(docs, shingle).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    found = connected_components(links(classes.filter("node IS NOT NULL"), radius), "a", "b")
    classes = (classes.join(found, "node", "left")
               .select("fp", F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy class of every document."""
    return near_copies(read(spark, data_dir, "documents"))
