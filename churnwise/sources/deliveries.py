"""Importing deliveries of CSV files as typed tables.

A delivery counts as a whole.  Each import writes its tables to a new folder;
only when all of them are complete is one report added, in a single file, and
readers follow the latest report.  So a missing file, a differing header or a
lost job leaves the tables of the import before in place, and nobody reads
two deliveries mixed.  Folders of earlier imports stay until someone removes
them.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnwise.functions import parse_ymd
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.sinks import write_table
from churnwise.sources.tables import MissingInputError, read_csv, table_path

DELIVERED = ("churn_labels", "member_profiles", "payment_events", "listening_logs")
"""The tables of a delivery, each a headed CSV file or a folder of them."""

DATES = ("registration_init_time", "transaction_date", "membership_expire_date", "date")
"""Columns delivered as `yyyyMMdd` text."""

REPORT = "delivery string, imported_at timestamp_ntz, table_name string, rows long"


def typed(delivered: DataFrame) -> DataFrame:
    """Delivered date text as dates; text that is no date becomes NULL and its row stays."""
    return delivered.withColumns({c: parse_ymd(c) for c in delivered.columns if c in DATES})


def import_delivery(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Import all tables of the delivery in folder `source` into `target`; return the rows written per table.

    Both may be on any file system that the cluster reaches.  Repeated rows
    are kept, and tables with a header alone are imported empty.
    """
    tables = {}
    for name in DELIVERED:
        path = table_path(source, name, "csv")
        try:
            tables[name] = typed(read_csv(spark, path, SCHEMAS[name]))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingInputError(f"the delivery has no {name} at {path}") from e
    delivery = uuid.uuid4().hex
    rows = {name: write_table(table, f"{target}/{delivery}/{name}") for name, table in tables.items()}
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    report = spark.createDataFrame([(delivery, now, name, n) for name, n in rows.items()], REPORT)
    report.coalesce(1).write.mode("append").parquet(f"{target}/reports")
    return report


def imported_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the latest complete import into `target`."""
    latest = spark.read.schema(REPORT).parquet(f"{target}/reports").orderBy("imported_at", "delivery", ascending=False).first()
    return spark.read.parquet(f"{target}/{latest['delivery']}/{name}")
