"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their columns; the last returns the packing.  `run` writes each stage's
result and reads it again, so a lost executor repeats one stage at most.

All stages take empty tables, and documents with NULL or empty columns; what
becomes of those is stated for each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import boilerplate, mixing, near_copies, packing, quality
from churnwise.llm.common import read
from churnwise.session import work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranker passes.

    NULL and empty texts are scored like any other; repeated rows pass or go together.
    """
    ranker = quality.fit(docs, read(spark, data_dir, "labels").filter(~quality.in_holdout()))
    return docs.filter(ranker.score(quality.features(docs)) >= quality.AT_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many sources share.

    NULL and empty texts, and rows with a NULL doc_id, stay as they are; repeated rows lose the same lines.
    """
    cleaned = boilerplate.without_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-copy class: the one with the smallest doc_id.

    Of repeated rows, one stays.  NULL and empty texts are copies of each other.
    Different texts with a NULL doc_id all stay, since nothing can name them.
    """
    copies = near_copies.near_copies(docs).filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many copies of each document as its source's target asks for.

    Texts without words have no size; some of them go and some are repeated.
    Documents without a source form one of their own.
    """
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.withColumnRenamed("doc_id", "_of"), F.col("doc_id").eqNullSafe(F.col("_of")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences; NULL and empty texts are packed as their end."""
    return packing.pack(docs, packing.load_tokenizer())


STAGES = [
    ("quality", drop_poor_documents),
    ("boilerplate", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packing.

    A stage's files go once the next one's are written; the packing's stay.
    """
    docs, before = read(spark, data_dir, "documents"), None
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            _delete(spark, before)
        before = path
    return docs


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system Spark reaches."""
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    files.getFileSystem(spark._jsc.hadoopConfiguration()).delete(files, True)
