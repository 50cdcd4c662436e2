"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word: a run of characters other than the ASCII white space ones.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder, on any file system Spark reaches."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
