"""Daily listening totals from on-time rows, with late and undated rows set aside.

A row is undated when its date is not a valid `yyyyMMdd` day, and late
when it arrived (`loaded_at`) at or after midnight starting the third day
after its date.  The rule is per row, so the result does not depend on how
rows are grouped into micro-batches.

Two queries read the same files: one keeps totals per day and user, the other
appends late and undated rows to the quarantine through Spark's file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions import parse_ymd
from churnwise.streaming import totals

LATE_AFTER_DAYS = 3
DAY_SCHEMA = "log_date date, msno string, on_time_rows bigint, on_time_secs double, late_rows bigint"


def classify(rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    d = parse_ymd("date")
    deadline = F.date_add(d, late_after_days).cast("timestamp_ntz")
    reason = F.when(d.isNull(), "undated").when(F.col("loaded_at") >= deadline, "late")
    return rows.select("*", d.alias("log_date"), reason.alias("reason"))


def user_days(rows: DataFrame) -> DataFrame:
    """On-time rows and seconds, and late rows, per valid day and user."""
    c = classify(rows).filter("log_date IS NOT NULL")
    on_time = F.col("reason").isNull()
    return c.groupBy("log_date", "msno").agg(
        F.count_if(on_time).alias("on_time_rows"), F.coalesce(F.sum(F.when(on_time, F.col("total_secs"))), F.lit(0.0)).alias("on_time_secs"),
        F.count_if(~on_time).alias("late_rows"))


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
          available_now: bool = True, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start both queries over `landing_dir`."""
    logs = totals.arriving_logs(spark, landing_dir, files_per_trigger)
    aside = classify(logs).filter("reason IS NOT NULL").writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
    return [totals.run(spark, totals.write_changes(user_days(logs), f"{out_dir}/days"), f"{checkpoint_dir}/days", available_now, state_partitions),
            totals.run(spark, aside, f"{checkpoint_dir}/quarantine", available_now)]


def daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per valid day: on-time rows, users and seconds, and late rows."""
    return totals.latest(spark, f"{out_dir}/days", ["log_date", "msno"], DAY_SCHEMA).groupBy("log_date").agg(
        F.sum("on_time_rows").alias("on_time_rows"), F.count_if(F.col("on_time_rows") > 0).alias("on_time_users"),
        F.sum("on_time_secs").alias("on_time_secs"), F.sum("late_rows").alias("late_rows"))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late and undated rows with their reason."""
    return spark.read.parquet(f"{out_dir}/quarantine")
