"""Streams over arriving log files, stopped and started again at any point; all rows are made up for the test."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from churnwise.sources.schemas import SCHEMAS
from churnwise.streaming import lateness, usage

T, D = datetime.datetime, datetime.date


@pytest.fixture
def arrivals(spark, tmp_path):
    """Eight files of rows; `land(k)` delivers the next k."""
    rng = random.Random(3)
    files = []
    for day in range(8):
        rows = []
        for _ in range(60):
            user = "kiosk" if rng.random() < 0.5 else f"u{rng.randrange(9)}"
            date = rng.choice([f"2017030{rng.randint(1, 8)}", None, "20170332", "2017-03-01"])
            rows.append((user, date, 1, 1, 1, 1, rng.choice([5, None]), 3, rng.choice([10.5, None]), T(2017, 3, 1 + day, rng.randrange(24))))
        files.append(rows + rows[:3])
    state = {"next": 0}

    def land(k):
        for _ in range(k):
            n = state["next"]
            spark.createDataFrame(files[n], SCHEMAS["listening_logs"]).coalesce(1).write.parquet(str(tmp_path / "landing" / str(n)))
            state["next"] = n + 1
    return land, [r for rows in files for r in rows]


def valid(date):
    try:
        return T.strptime(date, "%Y%m%d").date() if date and len(date) == 8 else None
    except ValueError:
        return None


def test_user_totals_over_restarts(spark, arrivals, tmp_path):
    land, rows = arrivals
    table = str(tmp_path / "users")
    assert usage.current_users(spark, table).count() == 0
    for files in (3, 1, 4):
        land(files)
        usage.start(spark, f"{tmp_path}/landing/*", table, f"{tmp_path}/checkpoint", files_per_trigger=2).awaitTermination()
    expected = {}
    for user in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == user]
        days = {valid(r[1]) for r in own} - {None}
        expected[user] = (len(own), sum(r[8] or 0 for r in own), sum(r[6] or 0 for r in own), 3 * len(own), len(days),
                          max(days, default=None), max(r[9] for r in own))
    assert {r.msno: tuple(r)[1:] for r in usage.current_users(spark, table).collect()} == expected


def test_state_partitions_are_bounded_whatever_the_session_says(spark, arrivals, tmp_path):
    arrivals[0](1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "90")
    try:
        streams = [usage.start(spark, f"{tmp_path}/landing/*", f"{tmp_path}/users", f"{tmp_path}/users-checkpoint"),
                   lateness.start(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint", state_partitions=5)[0]]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "90"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for stream, expected in zip(streams, (64, 5)):
        stream.awaitTermination()
        assert stream.lastProgress["stateOperators"][0]["numShufflePartitions"] == expected


def test_a_batch_that_runs_again_changes_nothing(spark, arrivals, tmp_path):
    land, _ = arrivals
    land(4)
    table, checkpoint = str(tmp_path / "users"), tmp_path / "checkpoint"
    run = lambda: usage.start(spark, f"{tmp_path}/landing/*", table, str(checkpoint), files_per_trigger=2).awaitTermination()
    run()
    before = sorted(usage.current_users(spark, table).collect())
    last = max((p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for p in (last, last.with_name(f".{last.name}.crc")):  # as if the job had stopped just before it was done
        p.unlink(missing_ok=True)
    run()
    assert sorted(usage.current_users(spark, table).collect()) == before


def test_late_and_undated_rows_are_set_aside(spark, arrivals, tmp_path):
    land, rows = arrivals
    for files in (5, 3):
        land(files)
        for query in lateness.start(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_trigger=2):
            query.awaitTermination()
    late = lambda r: r[9] >= T.combine(valid(r[1]), datetime.time()) + datetime.timedelta(days=3)
    expected = {}
    for day in {valid(r[1]) for r in rows} - {None}:
        own = [r for r in rows if valid(r[1]) == day]
        good = [r for r in own if not late(r)]
        expected[day] = (len(good), len({r[0] for r in good}), sum(r[8] or 0 for r in good), len(own) - len(good))
    assert {r.log_date: tuple(r)[1:] for r in lateness.daily_totals(spark, f"{tmp_path}/out").collect()} == expected
    reasons = dict(lateness.quarantined(spark, f"{tmp_path}/out").groupBy("reason").agg(F.count("*")).collect())
    assert reasons == {"undated": sum(valid(r[1]) is None for r in rows), "late": sum(v[3] for v in expected.values())}
