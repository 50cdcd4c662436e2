"""Approximate statistics for dashboards over very large tables.

All of these keep a bounded sketch per group (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles, fixed score bins for
AUC), merged map-side, so no group ever needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import parse_ymd
from churnwise.sources.schemas import LOG_COUNTS

DISTINCT_RSD = 0.005
"""Relative standard deviation of distinct-count sketches (2 % is four of them)."""
QUANTILE_ACCURACY = 10_000
"""Quantile sketch accuracy: rank error at most 1 / accuracy of the count."""
AUC_BINS = 100_000
"""Score bins for the binned ROC AUC."""


def daily_listeners(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximate distinct users per valid log day."""
    d = logs.select(parse_ymd("date").alias("log_date"), "msno").filter(F.col("log_date").isNotNull())
    return d.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("msno", rsd).alias("listeners"))


def column_quantiles(df: DataFrame, columns: list[str], quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact non-null count and approximate quantiles per numeric column."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]
    long = df.select(F.inline(F.array(*entries))).filter(F.col("v").isNotNull())
    q = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("count"),
                                        F.percentile_approx("v", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("column_name", "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def log_quantiles(logs: DataFrame) -> DataFrame:
    return column_quantiles(logs, [*LOG_COUNTS, "num_unq", "total_secs"])


def tier_cutoffs(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 75th and 90th percentile scores per model, with exact user counts."""
    q = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n_users"), F.percentile_approx("score", [0.75, 0.9], accuracy).alias("_q"))
    return q.select("model", "n_users", F.col("_q")[0].alias("p75"), F.col("_q")[1].alias("p90"))


def binned_roc_auc(scored: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """ROC AUC from scores grouped into equal-width bins over [0, 1], ties within a bin counted half.

    The per-model bin table has at most `bins` + 1 rows, so its running
    sums use an ordinary window.
    """
    b = F.floor(F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)) * bins)
    per_bin = scored.groupBy("model", b.alias("bin")).agg(
        F.sum("is_churn").alias("p"), (F.count(F.lit(1)) - F.sum("is_churn")).alias("q"))
    w = Window.partitionBy("model").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = per_bin.select("*", F.sum("p").over(w).alias("tp"))
    agg = c.groupBy("model").agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"),
                                 F.sum(F.col("q") * (F.col("tp") - F.col("p") / 2.0)).alias("_s"))
    return agg.select("model", (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_users"),
                      F.col("n_pos").cast("bigint").alias("n_churners"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_s") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"))
