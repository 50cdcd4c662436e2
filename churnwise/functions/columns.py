"""Null handling and guarded arithmetic used by the feature formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def c(x: str | Column) -> Column:
    """`x` with NULL read as 0."""
    return F.coalesce(_col(x), F.lit(0))


def clip_upper(x: str | Column, cap: float) -> Column:
    """min(x, cap) that keeps NULL (plain `least` would turn NULL into cap)."""
    x = _col(x)
    return F.when(x.isNotNull(), F.least(x, F.lit(float(cap))))


def capped_ratio(num: str | Column, den: str | Column, eps: float, cap: float) -> Column:
    """min(cap, num / (den + eps)); NULL when either side is NULL."""
    return clip_upper(F.try_divide(_col(num).cast("double"), _col(den).cast("double") + F.lit(eps)), cap)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def round_half_up(x: str | Column, digits: int) -> Column:
    """Round half away from zero to `digits` decimals (Spark `round`)."""
    return F.round(_col(x), digits)


def md5_rank_key(prefix: str, key: str | Column) -> Column:
    """Lowercase hex md5 of `prefix` followed by the key: a seeded, partition-free order."""
    return F.md5(F.concat(F.lit(prefix), _col(key)))
