"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by how often they occur.  For each of
its samples, every word draws two gamma variates and a uniform one from its
own hash; the word with the smallest resulting value is sampled, together with
a quantised weight.  Two documents agree on a sample with probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.  All of it is column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import read
from churnwise.session import shuffle_partitions

SAMPLES = 48
WHITE = " \t\n\x0b\x0c\r"


def uniform(bits: Column) -> Column:
    """A number between 0 and 1, both excluded, from the lowest 32 bits."""
    return (bits.bitwiseAND(0xFFFFFFFF) + 0.5) * 2.0 ** -32


def gamma(bits: Column) -> Column:
    """A gamma variate with shape 2 and scale 1 from 64 bits."""
    return -F.log(uniform(bits) * uniform(F.shiftrightunsigned(bits, 32)))


def draw(r: Column, log_c: Column, bits: Column, weight: Column) -> Column:
    """What a word of some weight draws in one sample, given its variates and further bits; NULL for weight 0.

    The smallest draw wins.  The lowest 16 bits name the word and its
    quantised weight.
    """
    shift = F.shiftrightunsigned(bits, 20) * 2.0 ** -44
    step = F.when(weight == 1, F.lit(0)).otherwise(F.floor(F.log(weight) / r + shift))
    value = log_c - r * (step - shift + 1)  # between -100 and 4 for any weight
    name = (bits + step * 40503).bitwiseAND(0xFFFF)
    return F.when(weight > 0, F.shiftleft(((value + 128) * 2.0 ** 32).cast("bigint"), 16) + name)


def signatures(docs: DataFrame, keys: list[str], versions: list[str]) -> DataFrame:
    """The signatures of one or more versions of each text, arrays of `SAMPLES` numbers named like them.

    Equal bags of words have equal signatures.  A text without words has the
    signature of one empty word.  Versions mostly share their words, which are
    then hashed once for all of them.
    """
    words = lambda text: F.split(F.btrim(F.col(text), F.lit(WHITE)), r"[\x20\x09-\x0D]+")
    texts = docs.select(*keys, F.posexplode(F.array(*map(words, versions))).alias("version", "words"))
    terms = (texts.select(*keys, "version", F.explode("words").alias("word")).select(*keys, "version", F.xxhash64("word").alias("term"))
             .groupBy(*keys, "term").agg(*[F.count_if(F.col("version") == k).alias(f"w{k}") for k in range(len(versions))]))
    draws = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1))).alias("number"))
    hashed = lambda k: F.xxhash64("term", "number", F.lit(k))
    draws = draws.select("*", gamma(hashed(0)).alias("r"), F.log(gamma(hashed(1))).alias("log_c"), hashed(2).alias("bits"))
    least = draws.groupBy(*keys, "number").agg(*[F.min(draw(F.col("r"), F.col("log_c"), F.col("bits"), F.col(f"w{k}"))).alias(f"w{k}") for k in range(len(versions))])
    rows = F.array_sort(F.collect_list(F.struct("number", *[F.col(f"w{k}").bitwiseAND(0xFFFF).cast("int").alias(v) for k, v in enumerate(versions)])))
    return least.groupBy(*keys).agg(rows.alias("rows")).select(*keys, *[F.col("rows")[v].alias(v) for v in versions])


def likeness(a: str, b: str) -> Column:
    """Share of samples on which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def as_text(signature: str) -> Column:
    """A signature as hexadecimal digits, four for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def followed(docs: DataFrame) -> DataFrame:
    """Each document with the text that follows it in descending order of doc_id; the first follows the last.

    The order is cut into slices at ids drawn from the data by their hash, some
    twenty for each slice, and each slice also gets a copy of the row that follows it, marked `border`.  So one
    shuffle brings neighbours together.  Returns slice, place (in the slice),
    border, doc_id, text, next_text.  NULL texts are empty, equal ids are in
    text order and NULL ids come last.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * shuffle_partitions(spark)
    n, first = rows.agg(F.count("doc_id"), F.max("doc_id")).first()
    drawn = rows.filter("doc_id IS NOT NULL").filter(F.pmod(F.xxhash64("doc_id"), F.lit(n // (20 * parts) + 1)) == 0)
    ids = sorted(r[0] for r in drawn.select("doc_id").distinct().collect())
    heads = sorted({*(ids[i * len(ids) // parts] for i in range(parts) if ids), *([] if first is None else [first])}, reverse=True)  # each opens a slice
    steps = [1 << b for b in reversed(range(len(heads).bit_length()))]
    table = F.array(*map(F.lit, heads or [0]))
    place = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),  # binary search
                        lambda at, step: F.when(F.coalesce(F.get(table, at + step) >= F.col("doc_id"), F.get(table, at + step).isNotNull()), at + step).otherwise(at))
    rows = rows.withColumn("_at", place)
    opens = F.coalesce(F.get(table, F.col("_at")) == F.col("doc_id"), F.lit(not heads))
    before = F.when(F.col("_at") == 0, F.lit(max(0, len(heads) - 1))).otherwise(F.col("_at") - 1)
    own, copy = (F.struct(s.alias("slice"), F.lit(b).alias("border")) for s, b in ((F.col("_at"), False), (before, True)))
    rows = rows.select("doc_id", "text", F.explode(F.when(opens, F.array(own, copy)).otherwise(F.array(own))).alias("_s"))
    rows = rows.select("_s.*", "doc_id", "text").repartition(parts, "slice")
    order = Window.partitionBy("slice").orderBy("border", F.col("doc_id").desc_nulls_last(), "text")
    return rows.select("slice", F.row_number().over(order).alias("place"), "border", "doc_id", "text", F.lead("text").over(order).alias("next_text"))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text, of an edited version of it, and how alike they are.

    The edited text is the text with its second half, rounded down, replaced by
    as many first characters (or all) of the next document in descending order
    of doc_id.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the next
    document), from 0 to 1.  NULL texts are empty; empty texts are like each
    other and unlike all others.  Repeated rows follow one another; an empty
    table gives an empty result.
    """
    half = F.floor(F.char_length("text") / 2)
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    rows = followed(docs).select("slice", "place", "border", "doc_id", "text", edited.alias("edited"))
    found = signatures(rows, ["slice", "place"], ["text", "edited"])
    order = Window.partitionBy("slice").orderBy("place")
    found = found.select("slice", "place", F.col("text").alias("signature"), F.col("edited").alias("edited_signature"),
                         F.lead("text").over(order).alias("next_signature"))
    facts = rows.filter(~F.col("border")).select("slice", "place", "doc_id", F.char_length("text").cast("bigint").alias("n_chars"),
                                                 F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    return facts.join(found, ["slice", "place"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text("signature").alias("fingerprint"), as_text("edited_signature").alias("edited_fingerprint"),
        likeness("signature", "edited_signature").alias("near_edited"), likeness("signature", "next_signature").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return with_fingerprints(read(spark, data_dir, "documents"))
