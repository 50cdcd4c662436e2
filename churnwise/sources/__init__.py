"""Readers for the raw subscription tables and writers for job outputs."""

from churnwise.sources.schemas import SCHEMAS, TABLES
from churnwise.sources.tables import RawTables, read_table
from churnwise.sources.sinks import write_table, write_json_records, output_dir

__all__ = ["SCHEMAS", "TABLES", "RawTables", "read_table", "write_table", "write_json_records", "output_dir"]
