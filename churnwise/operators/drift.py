"""How the distribution of features moves between two versions of a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.prefix import exact_quantiles
from churnwise.session import work_dir

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def feature_drift(before: DataFrame, after: DataFrame, features: tuple[str, ...], unchanged: tuple[str, ...] = ()) -> DataFrame:
    """Mean and exact quantiles of each feature in both tables, and their change.

    Features in `unchanged` rest on the same data in both tables.  They are
    summarised once, so their change is exactly 0 and not the rounding error
    of two sums in different order.  Statistics are NULL for a feature without
    values; two empty tables give no rows.
    """
    work_dir(after.sparkSession)
    moving = [f for f in features if f not in unchanged]
    long = [table.unpivot([], names, "feature", "value").withColumn("moment", F.lit(moment))
            for moment, table, names in (("before", before, moving), ("after", after, [*features])) if names]
    values = long[0] if len(long) == 1 else long[0].unionByName(long[1])
    # equal values travel as one row with their count
    values = values.groupBy("moment", "feature", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    means = values.groupBy("moment", "feature").agg((F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"))
    summary = (means.join(exact_quantiles(values, ["moment", "feature"], "value", QUANTILES, count="n"), ["moment", "feature"], "left")
               .unpivot(["moment", "feature"], ["mean", *QUANTILES], "statistic", "value"))
    value = lambda moment: F.max(F.when(F.col("moment") == moment, F.col("value")))
    both = summary.groupBy("feature", "statistic").agg(value("before").alias("value_before"), value("after").alias("value_after"))
    same = F.col("feature").isin(*unchanged) if unchanged else F.lit(False)
    both = both.withColumn("value_before", F.when(same, F.col("value_after")).otherwise(F.col("value_before")))
    return both.withColumn("change", F.col("value_after") - F.col("value_before"))
