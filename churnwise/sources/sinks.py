"""Writing job outputs.

Every output replaces any earlier one (`mode('overwrite')`) and reports its
row count.  The count is read back from the written files: for Parquet it
comes from the file footers, so the data is not scanned again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import work_dir

log = logging.getLogger("churnwise")

#: Keeps text and times as they are: doubled quotes, white space at the ends, microseconds.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

OUTPUT_DIR_CONF = "spark.churnwise.output.dir"


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder for a job's outputs.

    Taken from the session setting `spark.churnwise.output.dir` when present,
    else the folder `outputs/` below `spark.checkpoint.dir`, which every
    executor can reach.  Both are the same in every application, so a job
    replaces its earlier output.  Only a local session without either setting
    writes to a folder of its own.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{(spark.conf.get('spark.checkpoint.dir', None) or work_dir(spark)).rstrip('/')}/outputs"
    return f"{base.rstrip('/')}/{job}"


def write_table(df: DataFrame, path: str, *, fmt: str = "parquet", partition_by: list[str] | None = None,
                name: str | None = None) -> int:
    """Overwrite `path` with `df` and return the number of rows written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_FORMAT).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.format(fmt).save(path)
    reader = df.sparkSession.read
    written = reader.options(header=True, escape='"', multiLine=True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    rows = written.count()
    log.info("wrote %d rows to %s", rows, name or path)
    return rows


def write_json_records(df: DataFrame, path: str) -> int:
    """Overwrite `path` with one JSON object per row."""
    return write_table(df, path, fmt="json")
