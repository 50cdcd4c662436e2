"""Column-level helpers shared by the operators."""

from churnwise.functions.columns import (
    c,
    capped_ratio,
    clip_upper,
    round_half_up,
    safe_div,
    md5_rank_key,
)
from churnwise.functions.dates import days_between, parse_ymd, is_valid_ymd

__all__ = [
    "c",
    "capped_ratio",
    "clip_upper",
    "round_half_up",
    "safe_div",
    "md5_rank_key",
    "days_between",
    "parse_ymd",
    "is_valid_ymd",
]
