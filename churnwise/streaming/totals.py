"""Running totals per key as a table.

Spark keeps the totals themselves, in the state of a streaming aggregation.
Each micro-batch writes the new totals of the keys that it changed, as whole
rows under its own number; a key's latest row is its total.  A batch that is
run again after a restart writes the same rows to the same place.

Every task of a stateful stream reports a figure for each state partition, so
what a batch sends to the driver grows with the square of their number.  New
streams therefore have a bounded number of them, whatever the session's number
of shuffle partitions; a restarted stream keeps the number it began with.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from churnwise.session import shuffle_partitions
from churnwise.sources.schemas import SCHEMAS

STATE_PARTITIONS = 64


def arriving_logs(spark: SparkSession, landing_dir: str, files_per_trigger: int) -> DataFrame:
    """Listening logs as a stream of files, oldest first."""
    return (spark.readStream.schema(SCHEMAS["listening_logs"]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


@contextmanager
def bounded_state(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started within it have at most `most` state partitions; a stream copies the session's settings when it starts."""
    setting, before = "spark.sql.shuffle.partitions", shuffle_partitions(spark)
    spark.conf.set(setting, min(before, most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, available_now: bool,
        state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; with `available_now` it stops once it has caught up."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    with bounded_state(spark, state_partitions or STATE_PARTITIONS):
        return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def write_changes(totals: DataFrame, folder: str) -> DataStreamWriter:
    """`totals` is a streaming aggregation."""
    def write(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/batch={number}")

    return totals.writeStream.outputMode("update").foreachBatch(write)


def latest(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """One row per key with its latest totals; none before the first batch.  `schema` names keys and totals."""
    empty = spark.createDataFrame([], schema)
    try:
        changes = spark.read.schema(f"{schema}, batch long").parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    others = [c for c in empty.columns if c not in keys]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("now")).select(*keys, "now.*")
