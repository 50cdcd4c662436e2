"""Member attributes of the labelled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import CUTOFF
from churnwise.functions import parse_ymd

MEMBER_COLUMNS = ("city", "bd", "gender", "registered_via", "registration_init_time")


def clean_members(labels: DataFrame, members: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Labelled users with cleaned member attributes and registration tenure.

    Stated ages outside [0, 100] become NULL; a missing gender, or a missing
    member row, becomes 'unknown'.  `days_since_registration` is the cutoff
    minus the parsed registration day and is negative for later sign-ups.
    Cleaning runs after the left join, so users without a member row get the
    same defaults as members with missing values.
    """
    joined = labels.select("msno", "is_churn").join(
        members.select("msno", *MEMBER_COLUMNS), "msno", "left")
    reg = parse_ymd("registration_init_time")
    return joined.select(
        "msno",
        "is_churn",
        "city",
        F.when(F.col("bd").between(0, 100), F.col("bd")).alias("bd"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        "registered_via",
        reg.alias("registration_date"),
        F.datediff(F.lit(cutoff).cast("date"), reg).alias("days_since_registration"),
    )


def underage_members(members: DataFrame, min_age: int = 18) -> DataFrame:
    """Members whose stated age is known and below `min_age` (zero and negative included)."""
    return members.filter(F.col("bd").isNotNull() & (F.col("bd") < min_age)).select("msno", "bd")
