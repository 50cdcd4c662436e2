"""Reading raw tables from a folder.

Each table lives at `<data_dir>/<name>.parquet`, or, as delivered by the
source systems, at `<data_dir>/<name>.csv` with a header row.  Reads use the
declared schema (for CSV the header is checked against it), fail when the
table is missing, and reject a NULL `msno` in the scan itself: the check is
a column expression, so it costs no extra pass and column pruning and
filter pushdown still reach the reader.

CSV text is read exactly: quotes are doubled inside quoted text, which may
hold line breaks; an empty field is NULL and a quoted empty one is empty text.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.sources.schemas import KEYED_BY_USER, SCHEMAS


class MissingInputError(FileNotFoundError):
    """A raw table the job needs does not exist."""


class NullKeyError(ValueError):
    """A raw table has a row without a user."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def has_long_records(spark: SparkSession, path: str) -> bool:
    """Whether a record of a CSV file or folder spans several lines.

    Only then does a line hold an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV of a declared schema; a differing header or a malformed value fails the read.

    Large files are split over tasks, unless some text holds a line break:
    then each file is read by one task, since only its beginning tells which
    line breaks end a record.
    """
    # an empty field must differ from quoted empty text, so NULL is spelled in a way that no text is
    return (spark.read.schema(schema).options(header=True, enforceSchema=False, mode="FAILFAST", escape='"', nullValue="\0")
            .option("multiLine", has_long_records(spark, path)).csv(path))


def _open(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, found through Spark's file systems: local, remote or the cluster's default."""
    schema = SCHEMAS[name]
    parquet, csv = table_path(data_dir, name), table_path(data_dir, name, "csv")
    for load in (lambda: spark.read.schema(schema).parquet(parquet), lambda: read_csv(spark, csv, schema)):
        try:
            return load()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    raise MissingInputError(f"input table {name!r} not found at {parquet} or {csv}")


def read_table(spark: SparkSession, data_dir: str, name: str, *, reject_null_key: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    A NULL `msno` raises when a task meets it, so a job that needs the key
    never silently drops or merges unkeyed rows.
    """
    df = _open(spark, data_dir, name)
    if reject_null_key and name in KEYED_BY_USER:
        cols = [
            F.when(F.col("msno").isNull(), F.raise_error(F.lit(f"NULL msno in {name}")))
            .otherwise(F.col("msno")).alias("msno") if c == "msno" else F.col(c)
            for c in df.columns
        ]
        df = df.select(*cols)
    return df


class RawTables:
    """Lazily opened raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, *, reject_null_key: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.reject_null_key = reject_null_key

    def check_keys(self, *names: str) -> None:
        """Raise `NullKeyError` if any row of the named tables has no user, used or not.

        The test is on the stored column, so Parquet statistics skip row
        groups without NULLs.
        """
        for name in names:
            if not _open(self.spark, self.data_dir, name).filter("msno IS NULL").isEmpty():
                raise NullKeyError(f"NULL msno in {name}")

    def version(self) -> str:
        """Changes whenever a file of the folder does; no file is read."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.data_dir)
                 .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
        return str(files.agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first())

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, reject_null_key=self.reject_null_key)

    @cached_property
    def labels(self) -> DataFrame:
        return self._read("churn_labels")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("member_profiles")

    @cached_property
    def payments(self) -> DataFrame:
        return self._read("payment_events")

    @cached_property
    def logs(self) -> DataFrame:
        return self._read("listening_logs")

    @cached_property
    def scores(self) -> DataFrame:
        return self._read("model_scores")

    @cached_property
    def past_results(self) -> DataFrame:
        return self._read("past_results")

    def table(self, name: str) -> DataFrame:
        return self._read(name)
