"""Removing lines that many sites share.

A short line found on many distinct sites is boilerplate: licence notes, cookie
notices, navigation.  Two sites don't write the same long line by chance, so it
is copied text as soon as a second site has it.

How many sites a short line is spread over is estimated by a HyperLogLog sketch
per line, merged by aggregation, so that a line on a third of all documents
costs one small sketch per task.  Lines whose estimate is too close to the
threshold to be sure get an exact count.  Whether a long line has a second site
shows in its smallest and largest site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, word_count
from churnwise.session import work_dir

#: Sketches have 2^LG_K registers; an estimate is off by MARGIN only once in many thousand times.
LG_K = 10
MARGIN = 5 * 1.04 / 2 ** (LG_K / 2)

#: Lines of more words are long.
LONG_WORDS = 50

WHITE = " \t\r\x0b\x0c"

#: A line's rows are dealt to so many tasks for its exact count.
PARTS = 16


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Of (line, long, site, doc_id) rows, the lines on at least `min_sites` sites, or two if long, with their first document."""
    copied = F.bool_or("long") & (F.min("site") < F.max("site"))
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LG_K)).alias("sketch"), F.min("doc_id").alias("first_doc"), copied.alias("copied"))
              .select("line", "first_doc", "copied", F.hll_sketch_estimate("sketch").alias("sites"))
              .filter(F.col("copied") | (F.col("sites") >= min_sites * (1 - MARGIN))).checkpoint())
    sure = F.col("copied") | (F.col("sites") > min_sites * (1 + MARGIN))
    close = spread.filter(~sure).select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    exact = (lines.withColumn("part", part).join(close, ["line", "part"], "left_semi").select("line", "site").distinct()
             .groupBy("line").count().filter(F.col("count") >= min_sites).select("line"))
    return spread.filter(sure).select("line", "first_doc").unionByName(
        spread.join(exact, "line", "left_semi").select("line", "first_doc"))


def without_shared_lines(docs: DataFrame, *, site: str = "source", min_sites: int = 10) -> DataFrame:
    """The documents without lines that `min_sites` or more sites share, or two or more if the line is long.

    A line is long if it has over `LONG_WORDS` words, however many documents there are.
    Lines are compared without white space at their ends; blank lines stay.
    The document with the smallest doc_id keeps a shared line, so that no text
    disappears from the corpus.  Returns all columns, with `text` cleaned, and
    adds cut_lines, the number of lines removed (an existing column of that
    name is replaced).  NULL and empty texts stay as they are.  Documents
    without a site count as one site.  Rows with the same doc_id lose the same
    lines; rows with a NULL doc_id stay whole.  An empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    lines = (docs.select("doc_id", F.xxhash64(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("doc_id", "site", "place", F.btrim("line", F.lit(WHITE)).alias("line")).filter("line != ''")
             .select("doc_id", "site", "place", F.xxhash64("line").alias("line"), (word_count(F.col("line")) > LONG_WORDS).alias("long")).checkpoint())
    cut = (lines.join(shared_lines(lines, min_sites), "line").filter("doc_id != first_doc")
           .groupBy("doc_id").agg(F.collect_set("place").alias("_cut")))
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("_cut", place))
    return (docs.drop("cut_lines").join(cut, "doc_id", "left")
            .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("cut_lines", F.coalesce(F.array_size("_cut"), F.lit(0))).drop("_cut"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    return without_shared_lines(read(spark, data_dir, "documents")).select("doc_id", "source", "cut_lines", "text")
