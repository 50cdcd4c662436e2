"""Importance resampling: draw the documents that look most like a target text collection.

Every run of up to `longest` words is a feature, hashed to one of a fixed
number of buckets.  A bucket's gain says how much more frequent it is in the
target than in the corpus; a document's weight is the mean gain of its
features.  Adding a Gumbel variate to each weight and keeping the highest sums
draws without replacement, with chances that follow the weights.

Words are found on UTF-8 bytes: one 256-byte table lower-cases A-Z and blanks
every separator, so that a plain split yields the words.  The checksum of a run
is extended word by word from that of the shorter run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read
from churnwise.operators.prefix import ranked
from churnwise.session import work_dir

#: Digits, letters and all bytes of non-ASCII characters stay; A-Z become a-z; the rest is blank.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def checksums(found: list[bytes], longest: int) -> list[int]:
    """CRC-32 of every run of 1 to `longest` consecutive words, joined by one space."""
    runs = [*map(crc32, found)]
    out = runs
    for n in range(1, longest):
        runs = [crc32(b" " + word, run) for run, word in zip(runs, found[n:])]
        out = out + runs
    return out


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all `text`s fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype="int64")
        for batch in batches:
            for text in batch["text"]:
                for run, n in Counter(checksums(words(text), longest)).items():
                    total[run % buckets] += n
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})[total > 0]

    out = np.zeros(buckets, dtype="int64")
    counted = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():  # at most `buckets` rows
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the floored thousandfold log ratio of its smoothed shares in target and corpus."""
    buckets, all_s, all_t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets))))
                     for s, t in zip(map(float, corpus), map(float, target))], dtype="int64")


def resample(docs: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """Score every document and draw `percent` % of those with at least `least_words` words.

    Both tables need a `text` column.  Returns per document: doc_id,
    n_features, weight, score and rank, which is 1, 2, 3... by falling score,
    ties to the smaller doc_id, and NULL for documents that are not drawn.

    NULL and empty texts have no features and weight 0.  Repeated rows are
    scored alike and drawn one by one.  A NULL doc_id is scored like an empty
    one and comes first among ties.  Empty tables are fine on either side:
    without documents the result is empty, without target texts every bucket
    counts as unseen there.  Other columns are not read.
    """
    work_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text)
            runs = checksums(found, longest)
            total = int(gain[np.array(runs, dtype="int64") % buckets].sum())
            rows.append((len(found), len(runs), total // len(runs) if runs else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    weighed = docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*").select(
        "*", (F.col("n_words") >= least_words).alias("fit"),
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score")).checkpoint()
    drawn = percent * weighed.filter("fit").count() // 100
    placed = ranked(weighed, [], [F.desc("fit"), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by their likeness to the benchmark texts, a tenth of them drawn."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
