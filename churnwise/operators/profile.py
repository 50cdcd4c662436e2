"""Profiles and audits of raw tables and feature tables.

Each profile is one aggregation pass per table where possible; statistics
per column are computed on a long (table, column, value) form so that the
work is spread over all columns at once.  Exact quantiles use
`prefix.exact_quantiles` rather than one in-memory buffer per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import parse_ymd, round_half_up
from churnwise.operators.prefix import exact_quantiles

DATE_COLUMNS = {"member_profiles": ["registration_init_time"], "payment_events": ["transaction_date", "membership_expire_date"],
                "listening_logs": ["date"]}
"""Columns that hold dates as `yyyyMMdd` text, per table."""

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def type_name(dt: T.DataType) -> str:
    """Spark's lower-case type name, as `DataFrame.dtypes` shows it."""
    return dt.simpleString()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, type, non-null and null counts, share and rank by nulls."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                            F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)]
        parts.append(agg.select(F.lit(name).alias("table_name"), "_rows", F.inline(F.array(*entries))))
    u = _union(parts).select("table_name", "column_name", "data_type", F.col("_rows").alias("rows"), "non_null",
                              (F.col("_rows") - F.col("non_null")).alias("nulls"))
    # One row per column of a handful of tables: a tiny window.
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("nulls"), F.asc("column_name")))
    return u.select("*", F.try_divide(F.col("nulls").cast("double"), F.col("rows")).alias("null_share"), rank.cast("int").alias("null_rank"))


def _long(tables: dict[str, DataFrame], kinds: tuple, cast: str) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]
        if not cols:
            continue
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in cols]
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    return _union(parts)


def _columns_of(tables: dict[str, DataFrame], kinds: tuple) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, kinds)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    long = _long(tables, NUMERIC, "double").filter(F.col("value").isNotNull())
    keys = ["table_name", "column_name"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, keys, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    out = _columns_of(tables, NUMERIC).join(stats, keys, "left").join(q, keys, "left")
    return out.select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def describe_date_columns(tables: dict[str, DataFrame], columns: dict[str, list[str]] = DATE_COLUMNS) -> DataFrame:
    """Count, mean, earliest, exact quartiles and latest of the valid dates in text columns.

    A mean or quartile can fall within a day; it is a point in time, to the second.
    """
    keys = ["table_name", "column_name"]
    entries = lambda names: F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), parse_ymd(c).alias("day")) for c in names]))
    long = _union([tables[t].select(F.lit(t).alias("table_name"), entries(names)) for t, names in columns.items()]).filter("day IS NOT NULL")
    days = long.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n")).withColumn("at", F.datediff("day", F.lit("1970-01-01").cast("date")))
    stats = days.groupBy(*keys).agg(F.sum("n").alias("count"), (F.sum(F.col("at") * F.col("n")) / F.sum("n")).alias("mean"),
                                    F.min("day").alias("min"), F.max("day").alias("max"))
    q = exact_quantiles(long.withColumn("at", F.datediff("day", F.lit("1970-01-01").cast("date"))), keys, "at",
                        {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame([(t, c) for t, names in columns.items() for c in names], "table_name string, column_name string")
    moment = lambda c: (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.round(F.col(c) * 86400).cast("decimal(18,6)"))).alias(c)
    return every.join(stats, keys, "left").join(q, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).alias("count"), moment("mean"), "min", moment("p25"), moment("p50"), moment("p75"), "max")


def describe_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, distinct values, most frequent value (ties: smallest) and its frequency per text column."""
    keys = ["table_name", "column_name"]
    long = _long(tables, (T.StringType,), "string").filter(F.col("value").isNotNull())
    freq = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    stats = freq.groupBy(*keys).agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), top.alias("_top"))
    out = _columns_of(tables, (T.StringType,)).join(stats, keys, "left")
    return out.select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                      F.col("_top.value").alias("top"), F.col("_top.n").cast("bigint").alias("freq"))


def distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-null values per column, beside the table's rows."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct_values")) for i, c in enumerate(cols)]
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*entries))))
    return _union(parts).select("table_name", "column_name", "rows", "distinct_values")


def value_counts(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table, column and non-null value: count, share of non-null rows and percent (2 dp)."""
    parts = []
    for name, (df, cols) in columns.items():
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    long = _union(parts).filter(F.col("value").isNotNull())
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("table_name", "column_name").agg(F.sum("count").alias("_total"))
    j = counts.join(F.broadcast(totals), ["table_name", "column_name"])
    share = F.col("count") / F.col("_total")
    return j.select("table_name", "column_name", "value", "count", share.alias("share"), round_half_up(share * 100, 2).alias("percent"))


def duplicate_audit(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Whole-row duplicates per table, compared on the given columns (NULL equals NULL)."""
    parts = []
    for name, (df, cols) in tables.items():
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        agg = groups.agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("rows_in_duplicate_groups"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                                "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus_copies"),
                                "duplicate_groups", F.col("rows_in_duplicate_groups").cast("bigint").alias("rows_in_duplicate_groups")))
    return _union(parts)


def duplicate_rows(df: DataFrame, compare: list[str]) -> DataFrame:
    """Rows whose `compare` values occur more than once, with their group size.

    Copies are first counted per value group with map-side aggregation, then
    joined back null-safely; a very large copy group is split across tasks by
    adaptive skew-join handling rather than gathered into one window.
    """
    groups = df.groupBy(*compare).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in compare], "group_size")
    cond = [df[c].eqNullSafe(g[f"_g_{c}"]) for c in compare]
    return df.join(g, cond).select(*df.columns, "group_size")


def key_overlap(base: DataFrame, others: dict[str, DataFrame], key: str = "msno") -> DataFrame:
    """For each other table: distinct keys, keys shared with the base table and their share."""
    base_keys = base.select(key).distinct()
    n_base = base_keys.agg(F.count(F.lit(1)).alias("base_keys"))
    tagged = _union([df.select(F.lit(name).alias("table_name"), key) for name, df in others.items()]).distinct()
    marked = tagged.join(base_keys.withColumn("_in_base", F.lit(1)), key, "left")
    agg = marked.groupBy("table_name").agg(F.count(F.lit(1)).alias("other_keys"), F.count("_in_base").alias("common"))
    return agg.crossJoin(F.broadcast(n_base)).select(
        "table_name", "base_keys", "other_keys", "common", F.try_divide(F.col("common").cast("double"), F.col("base_keys")).alias("share_of_base"))


def plan_duration_audit(payments: DataFrame) -> DataFrame:
    """Does expiry minus payment day equal the plan length?"""
    d, e = parse_ymd("transaction_date"), parse_ymd("membership_expire_date")
    comparable = d.isNotNull() & e.isNotNull() & F.col("payment_plan_days").isNotNull()
    match = comparable & (F.datediff(e, d) == F.col("payment_plan_days"))
    return payments.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(comparable).alias("comparable"), F.count_if(match).alias("matching"),
        F.count_if(comparable & ~match).alias("mismatching"), F.count_if(~comparable).alias("not_comparable"))


def temporal_coverage(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """First and last valid day, users, rows and undated rows per dated table."""
    parts = []
    for name, (df, col) in tables.items():
        d = parse_ymd(col)
        parts.append(df.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"), F.count_distinct("msno").alias("users"),
                            F.count(F.lit(1)).alias("rows"), F.count_if(d.isNull()).alias("bad_dates"))
                     .select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def top_rows(payments: DataFrame, lists: dict[str, tuple[str, int]]) -> DataFrame:
    """Named top-n lists: largest value first, smaller `txn_seq` on ties, NULLs never qualify.

    Each list is a `TakeOrderedAndProject`: every task keeps its own top n
    and only those reach the final merge.
    """
    parts = []
    base = payments.select("txn_seq", "msno", parse_ymd("membership_expire_date").alias("membership_expire_date"),
                           "actual_amount_paid", "payment_plan_days")
    for name, (col, n) in lists.items():
        top = base.filter(F.col(col).isNotNull()).orderBy(F.desc(col), F.asc("txn_seq")).limit(n)
        # At most n rows per list reach this window.
        pos = F.row_number().over(Window.orderBy(F.desc(col), F.asc("txn_seq")))
        parts.append(top.select(F.lit(name).alias("list_name"), pos.cast("int").alias("position"), *base.columns))
    return _union(parts)


def class_means(features: DataFrame, names: tuple[str, ...], label: str = "is_churn") -> DataFrame:
    """Per feature, means per class rounded half up to 3 dp and their ratio rounded to 2 dp."""
    aggs = []
    for i, f in enumerate(names):
        aggs += [F.avg(F.when(F.col(label) == 0, F.col(f))).alias(f"_m0_{i}"), F.avg(F.when(F.col(label) == 1, F.col(f))).alias(f"_m1_{i}")]
    wide = features.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), round_half_up(F.col(f"_m0_{i}"), 3).alias("mean_non_churn"),
                        round_half_up(F.col(f"_m1_{i}"), 3).alias("mean_churn")) for i, f in enumerate(names)]
    long = wide.select(F.inline(F.array(*entries)))
    return long.select("*", round_half_up(F.try_divide(F.col("mean_churn"), F.col("mean_non_churn") + 1e-6), 2).alias("ratio"))


def churn_by_presence(labels: DataFrame, logs: DataFrame) -> DataFrame:
    """Users, share and churn rate of labelled users with and without any log row."""
    present = logs.select("msno").distinct().withColumn("_has", F.lit(True))
    j = labels.select("msno", "is_churn").join(present, "msno", "left")
    has = F.col("_has").isNotNull()
    agg = j.agg(F.count(F.lit(1)).alias("n"), F.count_if(has).alias("n1"), F.avg(F.when(has, F.col("is_churn"))).alias("r1"),
                F.avg(F.when(~has, F.col("is_churn"))).alias("r0"), F.avg("is_churn").alias("r"))

    def row(g, users, rate):
        return F.struct(F.lit(g).alias("group"), users.cast("bigint").alias("users"),
                        F.try_divide(users.cast("double"), F.col("n")).alias("share"), rate.alias("churn_rate"))

    return agg.select(F.inline(F.array(row("with_logs", F.col("n1"), F.col("r1")),
                                       row("without_logs", F.col("n") - F.col("n1"), F.col("r0")),
                                       row("all", F.col("n"), F.col("r")))))


def class_histograms(features: DataFrame, names: tuple[str, ...], bins: int = 40, cap_quantile: float = 0.99,
                     label: str = "is_churn") -> DataFrame:
    """Per feature and class, an equal-width density histogram capped at the class's quantile."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in names]
    long = features.select(label, F.inline(F.array(*entries))).filter(F.col("v").isNotNull())
    keys = ["feature", label]
    q = exact_quantiles(long, keys, "v", {"hi": cap_quantile}).drop("n")
    lo = long.groupBy(*keys).agg(F.min("v").alias("lo"))
    bounds = lo.join(q, keys).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    kept = long.join(F.broadcast(bounds), keys).filter(F.col("v") <= F.col("hi"))
    b = F.when(F.col("width") == 0, 1).when(F.col("v") == F.col("hi"), bins).otherwise(
        F.floor((F.col("v") - F.col("lo")) / F.col("width")) + 1)
    counts = kept.groupBy(*keys, F.least(b.cast("int"), F.lit(bins)).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    n = counts.groupBy(*keys).agg(F.sum("count").alias("_n"))
    grid = bounds.select(*keys, "lo", "hi", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    g = grid.join(counts, [*keys, "bin"], "left").join(n, keys, "left")
    cnt = F.coalesce("count", F.lit(0)).cast("bigint")
    return g.select(
        "feature", label, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"),
        cnt.alias("count"),
        F.when(F.col("width") > 0, cnt / (F.col("_n") * F.col("width"))).alias("density"))


def target_correlation(features: DataFrame, names: tuple[str, ...], label: str = "is_churn") -> DataFrame:
    """Pearson correlation of each feature with the label, ranked by absolute value."""
    aggs = []
    for i, f in enumerate(names):
        x, y = F.col(f).cast("double"), F.col(label).cast("double")
        aggs.append(F.when((F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0), F.corr(x, y)).alias(f"_c{i}"))
    wide = features.agg(*aggs)
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_c{i}").alias("correlation")) for i, f in enumerate(names)])))
    # One row per feature: a tiny window.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last(F.abs("correlation")), F.asc("feature")))
    return long.select("feature", "correlation", rank.cast("int").alias("abs_rank"))


SEGMENT_COLUMNS = ("city", "gender", "registered_via", "auto_renew_last", "payment_plan_days_last", "has_cancelled", "has_txn_history")
"""Member and last-payment attributes whose values define churn segments."""


def churn_by_segment(users: DataFrame, columns: tuple[str, ...] = SEGMENT_COLUMNS, label: str = "is_churn") -> DataFrame:
    """Users, churners, churn rate and lift over the overall rate for each value of each attribute.

    A missing value is its own segment (value NULL): users without a member
    row or without payments often churn differently.
    """
    entries = [F.struct(F.lit(col).alias("segment"), F.col(col).cast("string").alias("value")) for col in columns]
    long = users.select(label, F.inline(F.array(*entries)))
    seg = long.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("users"), F.sum(label).cast("bigint").alias("churners"))
    overall = users.agg(F.avg(label).alias("_rate"))
    rate = F.col("churners") / F.col("users")
    return seg.crossJoin(F.broadcast(overall)).select(
        "segment", "value", "users", "churners", rate.alias("churn_rate"), F.try_divide(rate, F.col("_rate")).alias("lift"))
