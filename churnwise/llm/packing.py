"""Packing tokenised documents into training sequences.

Documents longer than a sequence are cut; what is left is a bin packing
problem over piece lengths.  Lengths are whole numbers up to the capacity, so
however many documents there are, the problem is a table of at most `capacity`
counts, and a packing is a list of patterns ("these lengths fill one sequence,
used so many times").  A grouping genetic algorithm searches for a packing
with few sequences on that small table, on several islands at once; Spark then
deals the documents to the places of the best packing by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import json
import os
import random
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.common import read
from churnwise.operators.prefix import ranked
from churnwise.session import work_dir

Packing = list[tuple[tuple[int, ...], int]]  # lengths in one sequence, and how many such sequences


class Ids:
    """Token ids of texts under a byte-level BPE tokenizer, as little-endian unsigned 32-bit numbers.

    The rules and ids are the tokenizer's own.  Its pattern for splitting text
    looks ahead only to divide runs of white space; texts without two white
    space characters in a row are split by a plain pattern with the same
    result, several times faster.
    """

    SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
    RUN = re.compile(r"\s\s")

    def __init__(self, tokenizer: str, end_id: int):
        self.whole = Tokenizer.from_str(tokenizer)
        special = {t["content"] for t in json.loads(tokenizer)["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in self.whole.get_vocab(False).items() if token not in special}
        self.plain = tiktoken.Encoding("plain", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = sorted(special)
        self.end_id = end_id

    def __call__(self, text: str | None) -> bytes:
        text = text or ""
        if self.RUN.search(text) or any(t in text for t in self.special):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(text)
        ids.append(self.end_id)
        return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32.  `tokenizer`: the JSON text of a tokenizer."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # of fixed size

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = Ids(shared.value, end_id)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text)
                total = len(ids) // 4
                ends = range(total % capacity or capacity, total + 1, capacity)
                start = 0
                for k, end in enumerate(ends):
                    rows.append((doc, k, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": batch["doc_id"].dtype})

    # doc_id travels as text, so that no id is turned into a floating point number next to a NULL
    kind = docs.schema["doc_id"].dataType
    out = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return out.withColumn("doc_id", F.col("doc_id").cast(kind))


def best_fit(left: Counter, capacity: int, rng: random.Random) -> Packing:
    """Pack the counted lengths, each gap by the best fit of one or two pieces.

    Pieces over half the capacity open a sequence each, longest first.  After
    them any length may open one: going on by length would use up the short
    and the long ones and leave middling pieces that fill no sequence.
    """
    out: Packing = []
    sizes = sorted((s for s, n in left.items() if n), reverse=True)
    left = Counter({s: left[s] for s in sizes})
    while sizes:
        opener = sizes[0] if 2 * sizes[0] > capacity else rng.choice(sizes)
        one = Counter([opener])
        gap = capacity - opener
        while gap and (fill := _fill(sizes, left, one, gap)):
            one.update(fill)
            gap -= sum(fill)
        times = min(left[s] // k for s, k in one.items())
        out.append((tuple(sorted(one.elements(), reverse=True)), times))
        for s, k in one.items():
            left[s] -= k * times
        sizes = [s for s in sizes if left[s]]
    return out


def _fill(sizes: list[int], left: Counter, used: Counter, gap: int) -> tuple[int, ...]:
    """The one or two lengths still free that leave the smallest gap."""
    free = [s for s in sizes if s <= gap and left[s] > used[s]]
    if not free:
        return ()
    best = (free[0],)
    low = len(free) - 1
    for s in free:
        if sum(best) == gap:
            break
        while low > 0 and s + free[low - 1] <= gap:
            low -= 1
        if s + free[low] <= gap and s + free[low] > sum(best) and (s != free[low] or left[s] > used[s] + 1):
            best = (s, free[low])
    return best


def bins(packing: Packing) -> int:
    return sum(times for _, times in packing)


def cross(mother: Packing, father: Packing, left: Counter, capacity: int, rng: random.Random) -> Packing:
    """A child with whole well-filled sequences of one parent and what still fits of the other's.

    Sequences of the other parent that would use a piece twice are dropped;
    the pieces they displace are packed anew by best fit.
    """
    left, child = Counter(left), []
    inherited = [(p, rng.randint(1, times)) for p, times in mother if sum(p) == capacity and rng.random() < 0.5]
    for pattern, times in [*inherited, *sorted(father, key=lambda x: (-sum(x[0]), rng.random()))]:
        need = Counter(pattern)
        times = min(times, *(left[s] // k for s, k in need.items()))
        if times and sum(pattern) >= capacity - 1:
            child.append((pattern, times))
            for s, k in need.items():
                left[s] -= k * times
    child += best_fit(left, capacity, rng)
    merged: Counter = Counter()
    for pattern, times in child:
        merged[pattern] += times
    return [*merged.items()]


def evolve(population: list[Packing], counts: Counter, capacity: int, generations: int, seed: int) -> list[Packing]:
    """Some generations on one island; the best packing comes first."""
    rng = random.Random(seed)
    least = -(-sum(s * n for s, n in counts.items()) // capacity)
    size = 6
    while len(population) < size:
        population = [*population, best_fit(counts, capacity, rng)]
    population = sorted(population, key=bins)[:size]
    for _ in range(generations):
        if bins(population[0]) == least:
            break
        mother, father = rng.sample(population, 2)
        child = cross(mother, father, counts, capacity, rng)
        if bins(child) <= bins(population[-1]) and child not in population:
            population = sorted([*population[:-1], child], key=bins)
    return population


def search(counts: DataFrame, capacity: int, *, islands: int = 6, epochs: int = 3, generations: int = 12) -> DataFrame:
    """The best packing found for a (length, n) table: one row per pattern (pattern, times).

    Each island keeps a population of its own; after each epoch its best
    packing moves on to the next island.  All tables here are bounded by the
    capacity, not by the number of documents.
    """
    spark = counts.sparkSession
    table = [tuple(r) for r in counts.collect()]  # at most `capacity` rows
    schema = "island int, sequences long, place int, packing array<struct<pattern:array<int>,times:long>>"

    def epoch(number: int):
        def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            population = [[(tuple(map(int, p["pattern"])), int(p["times"])) for p in packing]
                          for packing in group.sort_values(["sequences", "place"])["packing"] if packing is not None]
            found = evolve(population, Counter(dict(table)), capacity, generations, 1000 * number + int(key[0]))
            return pd.DataFrame([(int(key[0]), bins(p), k, [{"pattern": [*q], "times": n} for q, n in p])
                                 for k, p in enumerate(found)], columns=["island", "sequences", "place", "packing"])
        return run

    now = spark.createDataFrame([(i, None, 0, None) for i in range(islands)], schema)
    for number in range(epochs):
        # ranges of a few distinct values hold one island each, and a fixed number of them is not merged into one task
        spread = now.repartitionByRange(islands, "island")
        now = spread.groupBy("island").applyInPandas(epoch(number), schema).checkpoint()
        elite = now.filter("place = 0").withColumn("island", (F.col("island") + 1) % islands).withColumn("place", F.lit(-1))
        best, now = now, now.unionByName(elite)
    best = best.orderBy("sequences", "island", "place").limit(1)
    return best.select(F.explode("packing").alias("p")).select("p.pattern", "p.times")


def pack(docs: DataFrame, tokenizer: str, *, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document, whole or cut, into sequences of at most `capacity` tokens.

    A document is its text's token ids and one end id.  Only documents above
    the capacity are cut, into pieces of full capacity after a first one with
    the rest.  Returns per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), sequence_id and offset (its place there).  Each
    sequence is filled from offset 0 without gaps.

    NULL and empty texts are packed as their end id alone.  Repeated rows are
    packed as often as they occur, a NULL doc_id is packed like any other, and
    an empty table gives an empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    work_dir(spark)
    cut = pieces(docs, tokenizer, capacity, end_id).checkpoint()
    counts = cut.groupBy("length").count()
    patterns = search(counts, capacity).withColumn("pattern_id", F.hash("pattern")).orderBy("pattern").collect()
    # Places of one length are numbered from 0: each row below covers `times * per` of them.
    places, taken, first = [], Counter(), 0
    for pattern, times, *_ in patterns:
        for size in dict.fromkeys(pattern):
            at = [sum(pattern[:k]) for k, s in enumerate(pattern) if s == size]
            places.append((size, taken[size], taken[size] + times * len(at), first, at))
            taken[size] += times * len(at)
        first += times
    places = spark.createDataFrame(places, "length long, lo long, hi long, first long, offsets array<long>")
    rows = ranked(cut, ["length"], [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")])
    nth = F.col("rank") - 1 - F.col("lo")
    per = F.size("offsets")
    return (rows.join(F.broadcast(places), "length").filter("rank > lo AND rank <= hi")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first") + F.floor(nth / per)).alias("sequence_id"),
                    F.get("offsets", (nth % per).cast("int")).alias("offset")))


def load_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """JSON text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack(read(spark, data_dir, "documents"), load_tokenizer())
