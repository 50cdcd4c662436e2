"""Date parsing for raw `yyyyMMdd` text columns.

Raw dates arrive as text and some are invalid (impossible days, dashes,
padding, short strings).  A value is a date only when it is exactly eight
digits that form a real calendar day; anything else becomes NULL, so bad rows
can be counted, quarantined or skipped instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PATTERN = "^[0-9]{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """`yyyyMMdd` text to DATE; NULL unless eight digits forming a real day."""
    c = _col(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def is_valid_ymd(c: str | Column) -> Column:
    """True when `parse_ymd` yields a date (never NULL itself)."""
    return parse_ymd(c).isNotNull()


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from `earlier` to `later` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier))
