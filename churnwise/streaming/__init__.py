"""Structured Streaming jobs over arriving listening-log files."""
