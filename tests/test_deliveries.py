"""Imports of CSV deliveries: exact text, all tables or none."""

import datetime

import pytest

from churnwise.sources import read_table, write_table
from churnwise.sources.deliveries import DELIVERED, import_delivery, imported_table
from churnwise.sources.tables import MissingInputError, has_long_records

import fixtures

# Made-up user ids and genders with everything that CSV has to quote.
ODD = ["a", "", None, " x ", 'say "hi", ok', "two\nlines", "cr\rhere", "crlf\r\nx", '"', "\\", 'back\\"q', "#c", "NaN", "null", "\t", '""', ",", "é"]


def deliver(spark, tmp_path, name, **tables):
    stored = fixtures.edge_tables(spark, str(tmp_path / f"{name}-tables"), **tables)
    source = str(tmp_path / name)
    for table in DELIVERED:
        write_table(read_table(spark, stored, table, reject_null_key=False), f"{source}/{table}.csv", fmt="csv")
    return source


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_odd_text_comes_back_exactly(spark, tmp_path):
    members = [(x, k, None, x, 7, "20170131") for k, x in enumerate(ODD)] * 2
    at = datetime.datetime(2017, 3, 1, 1, 2, 3, 45)
    logs = [("a", "20170301", 1, None, 0, 0, 0, 0, 0.1 + 0.2, at), ("a", "20170332", 1, 0, 0, 0, 0, 0, 1e22, at), ("a", None, *[None] * 8)]
    source, target = deliver(spark, tmp_path, "odd", member_profiles=members, listening_logs=logs), str(tmp_path / "out")
    report = {r.table_name: r.rows for r in import_delivery(spark, source, target).collect()}
    assert report == {"churn_labels": 4, "member_profiles": 2 * len(ODD), "payment_events": 8, "listening_logs": 3}
    assert rows(imported_table(spark, target, "member_profiles")) == sorted(
        [(*m[:5], datetime.date(2017, 1, 31)) for m in members], key=repr)
    assert rows(imported_table(spark, target, "listening_logs")) == sorted(
        [(logs[0][0], datetime.date(2017, 3, 1), *logs[0][2:]), *[(x[0], None, *x[2:]) for x in logs[1:]]], key=repr)


def test_files_are_split_unless_a_text_has_line_breaks(spark, tmp_path):
    plain = [(x, 1, 30, "male", 7, "20170131") for x in ('say ""hi"", ok', "a,b", '"')]
    for name, members, long in (("plain", plain, False), ("long", [*plain, ("two\nlines", *plain[0][1:])], True)):
        source = deliver(spark, tmp_path, name, member_profiles=members)
        assert has_long_records(spark, f"{source}/member_profiles.csv") is long
        assert {r.msno for r in read_table(spark, source, "member_profiles").collect()} == {m[0] for m in members}


def test_a_bad_delivery_leaves_the_earlier_tables(spark, tmp_path):
    target = str(tmp_path / "out")
    import_delivery(spark, deliver(spark, tmp_path, "first"), target)
    before = {name: rows(imported_table(spark, target, name)) for name in DELIVERED}

    renamed = deliver(spark, tmp_path, "renamed", churn_labels=[("new", 1)])
    logs = read_table(spark, str(tmp_path / "renamed-tables"), "listening_logs").withColumnRenamed("num_25", "num_26")
    write_table(logs, f"{renamed}/listening_logs.csv", fmt="csv")
    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        import_delivery(spark, renamed, target)

    short = str(tmp_path / "short")
    write_table(read_table(spark, str(tmp_path / "renamed-tables"), "churn_labels"), f"{short}/churn_labels.csv", fmt="csv")
    with pytest.raises(MissingInputError):
        import_delivery(spark, short, target)
    assert {name: rows(imported_table(spark, target, name)) for name in DELIVERED} == before

    import_delivery(spark, deliver(spark, tmp_path, "next", churn_labels=[("new", 1)]), target)
    assert rows(imported_table(spark, target, "churn_labels")) == [("new", 1)]
