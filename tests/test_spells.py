"""Membership spells on hand-made payments."""

import datetime

from churnwise.operators.spells import membership_spells
from churnwise.sources.schemas import SCHEMAS

D = datetime.date


def spells(spark, rows):
    """`rows`: (user, payment date, expiry date[, is_cancel])."""
    full = [(i, u, 1, 30, 100, 100, 1, a, b, *(c or [0])) for i, (u, a, b, *c) in enumerate(rows)]
    out = membership_spells(spark.createDataFrame(full, SCHEMAS["payment_events"]))
    return sorted((tuple(r) for r in out.collect()), key=lambda r: r[:2])


def test_gap_follows_the_latest_expiry_so_far(spark):
    got = spells(spark, [
        ("a", "20160101", "20160601"), ("a", "20160201", "20160301"),  # overlapping: paid up to June
        ("a", "20160701", "20160801"),  # exactly 30 days after
        ("a", "20160901", "20161001"),  # 31 days after
        ("z", "20170101", "20170102")])
    assert got == [
        ("a", 1, D(2016, 1, 1), D(2016, 8, 1), 3, 1, D(2016, 9, 1)),
        ("a", 2, D(2016, 9, 1), D(2016, 10, 1), 1, 1, None),
        ("z", 1, D(2017, 1, 1), D(2017, 1, 2), 1, 0, None)]


def test_only_sound_payments_count(spark):
    got = spells(spark, [
        ("a", "20160101", "20160131"), ("a", "20160101", "20160131"), ("a", "20160101", "20160115"),
        ("a", "20160120", "20180101", 1), ("a", "20160120", "20160110"), ("a", "20160230", "20170101"), ("a", None, "20170101"),
        ("a", "2016012", "20170101"), ("b", "20160110", "20160110", None), ("c", "20160301", None)])
    assert got == [("a", 1, D(2016, 1, 1), D(2016, 1, 31), 3, 0, None), ("b", 1, D(2016, 1, 10), D(2016, 1, 10), 1, 0, None)]


def test_a_user_with_very_many_payments_is_one_row_per_day(spark):
    got = spells(spark, [("hot", "20160101", "20160131")] * 5000 + [("hot", "20160401", "20160430")])
    assert [(r[1], r[4]) for r in got] == [(1, 5000), (2, 1)]


def test_no_payments(spark):
    assert spells(spark, []) == []
