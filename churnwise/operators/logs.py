"""Per-user listening features from the daily log table.

The log table is the largest input and one shared account holds a large
share of its rows.  Totals, means and spread therefore combine a user's rows
before their only shuffle (`user_log_totals`).  Features of the first and last
days take more steps over the same scan (`user_log_stats`):

1. rows are pre-aggregated to (user, day) with map-side partial
   aggregation, which collapses the shared account's many rows per day
   before anything is shuffled; rows with an invalid date form their own
   (user, NULL) group, so they still count in sums and means;
2. a window per user over that daily table (at most one row per calendar
   day, so bounded by the table's time span) supplies each user's first and
   last day and mean seconds;
3. one aggregation per user, on the partitioning the window already made,
   produces every feature.  The sample standard deviation is merged from
   per-day counts, means and squared deviations (Chan's formula), which is
   exact and numerically stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import EPS
from churnwise.functions import c, capped_ratio, parse_ymd
from churnwise.sources.schemas import LOG_COUNTS

WINDOW_WIDTHS = (10, 30)
RATIO_CAP = 50.0
RECENT_DAYS = 7

LOG_FEATURES_V1 = (
    "total_secs_sum", "total_secs_mean", "active_days", "num_100_sum", "num_unq_sum", "num_unq_mean",
    "completion_rate", "days_since_last_log", "has_recent_activity", "peak_day_secs", "activity_cv",
)
"""The eleven log features of the 26-feature table, in order."""


def plays(prefix: str = "") -> Column:
    """Songs played in a row: the five play buckets, NULL counted as 0."""
    total = c(F.col(prefix + LOG_COUNTS[0]))
    for name in LOG_COUNTS[1:]:
        total = total + c(F.col(prefix + name))
    return total


def daily_usage(logs: DataFrame) -> DataFrame:
    """(user, day) partial sums; invalid dates stay as one (user, NULL) group."""
    rows = logs.select(
        "msno",
        parse_ymd("date").alias("log_date"),
        F.col("total_secs"),
        F.col("num_100"),
        F.col("num_unq"),
        plays().alias("plays"),
    )
    return rows.groupBy("msno", "log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("total_secs").alias("secs_n"),
        F.sum("total_secs").alias("secs_sum"),
        F.avg("total_secs").alias("secs_mean"),
        (F.var_pop("total_secs") * F.count("total_secs")).alias("secs_m2"),
        F.max("total_secs").alias("secs_max"),
        F.count("num_100").alias("n100_n"),
        F.sum("num_100").alias("n100_sum"),
        F.count("num_unq").alias("unq_n"),
        F.sum("num_unq").alias("unq_sum"),
        F.sum("plays").alias("plays_sum"),
    )


def user_log_totals(logs: DataFrame) -> DataFrame:
    """One row per user in the log table with the aggregates that need no head or tail window.

    A user's rows are combined before the one shuffle.  The set of days in each
    partial result is bounded by the calendar days the table spans.
    """
    rows = logs.select("msno", parse_ymd("date").alias("log_date"), "total_secs", "num_100", "num_unq", plays().alias("plays"))
    n_secs = F.count("total_secs")
    return rows.groupBy("msno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_secs"), F.lit(0.0)).alias("total_secs_sum"),
        F.try_divide(F.sum("total_secs"), n_secs).alias("total_secs_mean"),
        F.coalesce(F.sum("num_100"), F.lit(0)).cast("bigint").alias("num_100_sum"),
        F.coalesce(F.sum("num_unq"), F.lit(0)).cast("bigint").alias("num_unq_sum"),
        F.try_divide(F.sum("num_unq"), F.count("num_unq")).alias("num_unq_mean"),
        F.size(F.collect_set("log_date")).cast("bigint").alias("active_days"),
        F.max("total_secs").alias("peak_day_secs"),
        F.stddev_samp("total_secs").alias("secs_std"),
        F.try_divide(F.sum("num_100"), F.count("num_100")).alias("_m100"),
        (F.sum("plays") / F.count(F.lit(1))).alias("_mplays"),
        F.coalesce(F.sum("num_100"), F.lit(0)).alias("_s100"),
        F.sum("plays").alias("_splays"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"))


def user_log_stats(logs: DataFrame, widths: tuple[int, ...] = WINDOW_WIDTHS) -> DataFrame:
    """One row per user in the log table with every log aggregate.

    Includes totals, means, spread, active days, first/last valid day and
    the head and tail window sums for each width in `widths`.
    """
    daily = daily_usage(logs)
    user = Window.partitionBy("msno")
    d = daily.select(
        "*",
        F.min("log_date").over(user).alias("first_date"),
        F.max("log_date").over(user).alias("last_date"),
        F.try_divide(F.sum("secs_sum").over(user), F.sum("secs_n").over(user)).alias("user_secs_mean"),
    )
    dated = F.col("log_date").isNotNull()
    from_first = F.datediff("log_date", "first_date")
    before_last = F.datediff("last_date", "log_date")
    secs_c = F.coalesce(F.col("secs_sum"), F.lit(0.0))
    windows = []
    for w in widths:
        windows += [
            F.coalesce(F.sum(F.when(dated & (from_first <= w - 1), secs_c)), F.lit(0.0)).alias(f"secs_first_{w}d"),
            F.coalesce(F.sum(F.when(dated & (before_last <= w - 1), secs_c)), F.lit(0.0)).alias(f"secs_last_{w}d"),
            F.coalesce(F.sum(F.when(dated & (from_first <= w - 1), F.col("plays_sum"))), F.lit(0)).cast("bigint").alias(f"plays_first_{w}d"),
            F.coalesce(F.sum(F.when(dated & (before_last <= w - 1), F.col("plays_sum"))), F.lit(0)).cast("bigint").alias(f"plays_last_{w}d"),
        ]
    dev = F.col("secs_mean") - F.col("user_secs_mean")
    m2 = F.sum(F.when(F.col("secs_n") > 0, F.col("secs_m2") + F.col("secs_n") * dev * dev))
    n_secs = F.sum("secs_n")
    agg = d.groupBy("msno").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("secs_sum"), F.lit(0.0)).alias("total_secs_sum"),
        F.try_divide(F.sum("secs_sum"), n_secs).alias("total_secs_mean"),
        F.coalesce(F.sum("n100_sum"), F.lit(0)).cast("bigint").alias("num_100_sum"),
        F.coalesce(F.sum("unq_sum"), F.lit(0)).cast("bigint").alias("num_unq_sum"),
        F.try_divide(F.sum("unq_sum"), F.sum("unq_n")).alias("num_unq_mean"),
        F.count("log_date").alias("active_days"),
        F.max("secs_max").alias("peak_day_secs"),
        F.when(n_secs >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n_secs - 1))).alias("secs_std"),
        F.try_divide(F.sum("n100_sum"), F.sum("n100_n")).alias("_m100"),
        (F.sum("plays_sum") / F.sum("rows")).alias("_mplays"),
        F.coalesce(F.sum("n100_sum"), F.lit(0)).alias("_s100"),
        F.sum("plays_sum").alias("_splays"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *windows,
    )
    return agg


def reference_date(logs: DataFrame) -> DataFrame:
    """One row: the latest valid day in the whole log table.

    A plain scan of the date column with a map-side max: no shuffle, and
    Parquet reads only that (dictionary-encoded) column.
    """
    return logs.agg(F.max(parse_ymd("date")).alias("_ref_date"))


def with_log_recency(stats: DataFrame, logs: DataFrame) -> DataFrame:
    """Add days since the user's last valid day, measured from the table's last valid day."""
    ref = reference_date(logs)
    days = F.datediff("_ref_date", "last_date")
    return (stats.crossJoin(F.broadcast(ref))
            .withColumn("days_since_last_log", days)
            .withColumn("has_recent_activity", F.when(days <= RECENT_DAYS, 1).otherwise(0))
            .drop("_ref_date"))


def with_log_engagement(stats: DataFrame, widths: tuple[int, ...] = WINDOW_WIDTHS) -> DataFrame:
    """Add completion, spread and head/tail ratio features to `user_log_stats` rows."""
    out = stats.select(
        "*",
        F.when(F.col("_m100").isNotNull(), F.least(F.lit(1.0), F.try_divide(F.col("_m100"), F.col("_mplays") + EPS))).alias("completion_rate"),
        F.try_divide(F.col("secs_std"), F.col("total_secs_mean") + EPS).alias("activity_cv"),
        F.least(F.lit(1.0), F.try_divide(F.col("_s100"), F.col("_splays") + EPS)).alias("completion_ratio"),
        F.try_divide(F.col("total_secs_sum"), F.col("active_days") + EPS).alias("avg_secs_per_active_day"),
        F.col("secs_std").alias("std_usage"),
        *[capped_ratio(f"{kind}_last_{w}d", f"{kind}_first_{w}d", EPS, RATIO_CAP).alias(f"{kind}_{w}d_tail_head_ratio")
          for w in widths for kind in ("secs", "plays")],
    )
    return out


def user_log_features(logs: DataFrame, widths: tuple[int, ...] = WINDOW_WIDTHS) -> DataFrame:
    """Every per-user log feature, for each user in the log table; without `widths`, those that need no window."""
    stats = user_log_stats(logs, widths) if widths else user_log_totals(logs)
    return with_log_engagement(with_log_recency(stats, logs), widths)


def log_aggregates(logs: DataFrame) -> DataFrame:
    return with_log_recency(user_log_totals(logs), logs).select(
        "msno", "total_secs_sum", "total_secs_mean", "num_100_sum", "num_unq_sum", "num_unq_mean",
        "active_days", "peak_day_secs", "secs_std", "days_since_last_log", "has_recent_activity")


def log_engagement(logs: DataFrame) -> DataFrame:
    return with_log_engagement(user_log_totals(logs), ()).select("msno", "completion_rate", "activity_cv")


def log_engagement_v2(logs: DataFrame) -> DataFrame:
    return with_log_engagement(user_log_totals(logs), ()).select(
        "msno", "completion_ratio", "avg_secs_per_active_day", "std_usage")


def head_tail_windows(logs: DataFrame, widths: tuple[int, ...] = WINDOW_WIDTHS) -> DataFrame:
    order = []
    for w in widths:
        order += [f"secs_first_{w}d", f"secs_last_{w}d", f"plays_first_{w}d", f"plays_last_{w}d"]
    return user_log_stats(logs, widths).select("msno", *order)


def tail_head_ratios(logs: DataFrame, widths: tuple[int, ...] = WINDOW_WIDTHS) -> DataFrame:
    names = [f"{k}_{w}d_tail_head_ratio" for w in widths for k in ("secs", "plays")]
    return with_log_engagement(user_log_stats(logs, widths), widths).select("msno", *names)


def cohort_log_features(labels: DataFrame, logs: DataFrame, columns: tuple[str, ...] = LOG_FEATURES_V1,
                        fill_missing: bool = True) -> DataFrame:
    """The named log features, of those without a window, for every distinct labelled user.

    Users without any log row get 0 everywhere, or NULL without `fill_missing`;
    the recency reference day is taken over the whole log table, cohort or not.
    """
    feats = user_log_features(logs, ())
    users = labels.select("msno").distinct()
    joined = users.join(feats.select("msno", *columns), "msno", "left")
    missing = F.lit(0.0 if fill_missing else None)
    return joined.select("msno", *[F.coalesce(F.col(x).cast("double"), missing).alias(x) for x in columns])
