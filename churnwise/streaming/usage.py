"""Per-user listening totals kept up to date as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions import parse_ymd
from churnwise.streaming import totals

USER_SCHEMA = ("msno string, rows bigint, total_secs_sum double, num_100_sum bigint, num_unq_sum bigint, "
               "active_days bigint, last_date date, last_loaded_at timestamp_ntz")


def user_totals(logs: DataFrame) -> DataFrame:
    """Totals per user, for a stream or a table.

    A user's state is one row with the set of their listening days, at most
    one entry per calendar day.  Rows are combined before they are shuffled,
    so an account with very many rows costs one row per task.
    """
    day, total = parse_ymd("date"), lambda column: F.coalesce(F.sum(column), F.lit(0))
    return logs.groupBy("msno").agg(
        F.count(F.lit(1)).alias("rows"), total("total_secs").cast("double").alias("total_secs_sum"), total("num_100").alias("num_100_sum"),
        total("num_unq").alias("num_unq_sum"), F.size(F.collect_set(day)).cast("bigint").alias("active_days"),
        F.max(day).alias("last_date"), F.max("loaded_at").alias("last_loaded_at"))


def start(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
          available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream over `landing_dir`."""
    logs = totals.arriving_logs(spark, landing_dir, files_per_trigger)
    return totals.run(spark, totals.write_changes(user_totals(logs), table_dir), checkpoint_dir, available_now, state_partitions)


def current_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """The user table as of the last batch."""
    return totals.latest(spark, table_dir, ["msno"], USER_SCHEMA)
