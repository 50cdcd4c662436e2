"""Document quality from pairwise preferences (Bradley-Terry).

The model scores a text by a weighted sum of features: its style, its words,
and how its words begin and end.  It never sees a label as such: it learns
from pairs "this document is preferred to that one", by logistic loss on the
difference of their features.  The threshold is a quantile of the training
scores, the one that best parts the labelled classes.
"""

from __future__ import annotations

import math
import operator
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read

#: ASCII characters that prose uses sparingly.
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~!"

STYLE = ("capitals", "symbols", "marked words", "repeats", "distinct words", "digits", "repeated lines", "long words")

#: Words fall into so many buckets by their hash, their beginnings and ends into as many others.
BUCKETS = 256

#: Distinct words are counted in stretches of so many words, since long texts repeat more words than short ones.
STRETCH = 200

#: A document scores this much at the threshold.
AT_THRESHOLD = 0.3


def style(text: str | None) -> list[float]:
    """The style of one text, each feature a share between 0 and 1; all 0 without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STYLE)
    n, raw, lines = len(words), text.encode(), text.split("\n")
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return [
        sum(map(str.isupper, words)) / n,
        min(1.0, 4 * symbols / len(raw)),
        min(1.0, symbols / n),
        sum(map(operator.eq, words, words[1:])) / n,
        sum(len({*words[i:i + STRETCH]}) for i in range(0, n, STRETCH)) / n,
        (len(raw) - len(raw.translate(None, b"0123456789"))) / len(raw),
        1 - len({*lines}) / len(lines),
        min(1.0, len(text) / n / 40),
    ]


def buckets(word: str) -> tuple[int, int, int]:
    """Where a word, its beginning and its end are counted."""
    first, last = (BUCKETS + zlib.crc32(part.encode()) % BUCKETS for part in ("<" + word[:3], word[-3:] + ">"))
    return zlib.crc32(word.encode()) % BUCKETS, first, last


known_buckets = lru_cache(1 << 16)(buckets)


def wording(text: str | None) -> np.ndarray:
    """Square roots of the counts in each bucket, scaled so that long and short texts weigh the same."""
    counts = [0] * (2 * BUCKETS)
    for word, n in Counter((text or "").lower().split()).items():
        for k in (known_buckets if len(word) < 50 else buckets)(word):
            counts[k] += n
    roots = np.sqrt(np.array(counts, "float32")).reshape(2, BUCKETS)
    return (roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1)).ravel()


def features(docs: DataFrame, text: str = "text") -> Column:
    """Column expression with the features of `text`: its style and its wording."""

    @F.pandas_udf("array<float>")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([np.array(style(x), "float32"), wording(x)]) for x in texts], dtype="object")

    return column(docs[text])


@dataclass(frozen=True)
class Ranker:
    """Fitted weights, and the score at which a document is as good as its threshold."""

    weights: tuple[float, ...]
    threshold: float

    def strength(self, x: Column) -> Column:
        """Log-odds of being preferred to a text without any of the features."""
        weights = np.array(self.weights)

        @F.pandas_udf("double")
        def column(rows: pd.Series) -> pd.Series:
            return pd.Series([float(np.dot(row, weights)) for row in rows], dtype="float64")

        return column(x)

    def score(self, x: Column) -> Column:
        """From 0 to 1, `AT_THRESHOLD` at the threshold."""
        shift = math.log(AT_THRESHOLD / (1 - AT_THRESHOLD)) - self.threshold
        return 1 / (1 + F.exp(-(self.strength(x) + shift)))


def fit(docs: DataFrame, labels: DataFrame, *, most: int = 20_000, opponents: int = 4) -> Ranker:
    """Learn from documents labelled 1 (good) or 0 (poor).

    Uses at most `most` labelled documents, those with the smallest hash of
    their id; only their features reach the driver, 2 KB each.  Each poor
    document meets `opponents` good ones and each good one `opponents` poor
    ones, chosen by position in hash order.  Labels other than 0 and 1, and
    labels of unknown documents, are ignored.  If only one class is labelled
    there is nothing to compare, and every document passes.
    """
    chosen = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `most` rows of two numbers
    rows = known.select("quality", F.xxhash64("doc_id", "text").alias("place"), features(known).alias("x")).toArrow()
    quality, place = (rows[name].to_numpy() for name in ("quality", "place"))
    width = len(STYLE) + 2 * BUCKETS
    x = np.concatenate([np.zeros(0, "float32"), *(part.flatten().to_numpy() for part in rows["x"].chunks)]).reshape(-1, width)
    order = np.argsort(place, kind="stable")
    good, poor = (x[order[quality[order] == q]] for q in (1, 0))
    if not len(good) or not len(poor):
        return Ranker((0.0,) * width, 0.0)
    meets = {(i, (i * opponents + k) % len(poor)) for i in range(len(good)) for k in range(opponents)}
    meets |= {((j * opponents + k) % len(good), j) for j in range(len(poor)) for k in range(opponents)}
    weights = preferences(good, poor, np.array(sorted(meets)))
    return Ranker(tuple(weights.tolist()), best_quantile((good @ weights).tolist(), (poor @ weights).tolist()))


def preferences(good: np.ndarray, poor: np.ndarray, pairs: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights under which the first of each pair (row of `good`, row of `poor`) is most likely preferred.

    Minimises the mean logistic loss on feature differences plus `ridge` / 2
    times the squared weights, by Newton steps over blocks of pairs.
    """

    def loss(w: np.ndarray) -> float:
        lead = (good @ w)[pairs[:, 0]] - (poor @ w)[pairs[:, 1]]
        return float(np.logaddexp(0, -lead).mean() + ridge / 2 * w @ w)

    w = np.zeros(good.shape[1])
    for _ in range(50):
        slope, bend = ridge * w, ridge * np.eye(len(w))
        for start in range(0, len(pairs), 8192):
            i, j = pairs[start:start + 8192].T
            ahead = good[i] - poor[j]
            upset = np.exp(-np.logaddexp(0, ahead @ w))  # the chance that the other one is preferred
            slope -= upset @ ahead / len(pairs)
            bend += (ahead.T * (upset * (1 - upset)).astype("float32")) @ ahead / len(pairs)
        step, now = np.linalg.solve(bend, slope), loss(w)
        while loss(w - step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-5:
            break
    return w


def best_quantile(good: list[float], poor: list[float]) -> float:
    """The score between two neighbours in rank that parts the classes best.

    Both classes weigh the same; among equally good quantiles, the one in the
    widest gap is taken.
    """
    ranks = sorted([(s, 1 / len(good)) for s in good] + [(s, -1 / len(poor)) for s in poor])
    best, lost = (0.0, 0.0, ranks[0][0]), 0.0
    for (below, side), (above, _) in zip(ranks, ranks[1:]):
        lost += side  # good documents below the quantile, less poor ones
        best = min(best, (round(lost, 9), below - above, (below + above) / 2))
    return best[2]


def in_holdout(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its columns, `score` from 0 to 1 and `predicted` (1: good).

    The score depends on the text alone.  NULL and empty texts have no
    features and score like one another.  Repeated rows and rows with a NULL
    doc_id are scored like others; an empty table gives an empty result.
    Existing columns named score or predicted are replaced.
    """
    ranker = fit(docs, labels.filter(~in_holdout()))
    scored = docs.withColumn("score", ranker.score(features(docs)))
    return scored.withColumn("predicted", (F.col("score") >= AT_THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out documents marked."""
    scored = score(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc_id", in_holdout().alias("held_out"), "score", "predicted")
