"""Reference SQL kept beside the operators, as an independent statement of results.

Each `operators/sql/<query>.sql` file states, in DuckDB's dialect over the
raw tables registered as views under their own names, what the query of the
same name returns.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL for query `name`, or None when the query has no SQL statement."""
    f = resources.files("churnwise.operators").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def available() -> list[str]:
    d = resources.files("churnwise.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
