"""Membership history: payments cut into spells of unbroken membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import parse_ymd

GRACE_DAYS = 30
"""A user has left when this many days pass after expiry without a new payment."""


def counting_payments(payments: DataFrame) -> DataFrame:
    """Payments that say something about membership: both dates valid and in order, no cancellation."""
    return payments.filter("is_cancel IS DISTINCT FROM 1").select(
        "msno", parse_ymd("transaction_date").alias("paid_on"), parse_ymd("membership_expire_date").alias("expires_on")
    ).filter("expires_on >= paid_on")


def membership_spells(payments: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per user and spell: its payments, dates, whether the user left and when they came back.

    A spell ends where the next payment comes more than `grace_days` after the
    latest expiry so far.  The last spell counts as ended once that many days
    have passed by the latest payment of any user.

    Payments are first combined per user and day, map-side too, so a user with
    very many payments takes one row per calendar day into the window.
    """
    days = counting_payments(payments).groupBy("msno", "paid_on").agg(
        F.max("expires_on").alias("expires_on"), F.count(F.lit(1)).alias("payments"))
    in_time = Window.partitionBy("msno").orderBy("paid_on")
    paid_up_to = F.max("expires_on").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("paid_on", paid_up_to) > grace_days, F.lit(True))
    spells = (days.withColumn("opens", opens.cast("int")).withColumn("spell_no", F.sum("opens").over(in_time))
              .groupBy("msno", "spell_no").agg(F.min("paid_on").alias("spell_start"), F.max("expires_on").alias("spell_end"),
                                               F.sum("payments").alias("payments")))
    seen_to = counting_payments(payments).agg(F.max("paid_on").alias("seen_to"))  # one row
    returned = F.lead("spell_start").over(Window.partitionBy("msno").orderBy("spell_no"))
    return spells.crossJoin(F.broadcast(seen_to)).select(
        "msno", F.col("spell_no").cast("int").alias("spell_no"), "spell_start", "spell_end", "payments",
        (F.date_add("spell_end", grace_days) <= F.col("seen_to")).cast("int").alias("churned"), returned.alias("returned_on"))
