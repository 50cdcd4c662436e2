"""Feature and metric values on hand-built rows, derived from the feature formulas."""

import math

import pytest

from churnwise.plans import features as FT
from churnwise.plans import jobs
from churnwise.sources import RawTables

import fixtures

EXPECTED = {
    "txn_count": (2, 1, 2, 0),
    "cancel_count": (0, 1, 0, 0),
    "auto_renew_last": (0, 1, 1, 0),
    "payment_plan_days_last": (90, 30, 7, 0),
    "actual_amount_paid_last": (400, 120, 149, 0),
    "days_since_registration": (28, -5, 0, 0),
    "days_since_last_txn": (8, 0, 30, 31),
    "has_recent_txn": (1, 1, 0, 0),
    "txn_per_day": (0.0392, 1, 2, 0),
    "avg_payment": (274.5, 120, 149, 0),
    "price_discount": (47, 0, 0, 0),
    "plan_consistency": (0, 1, 0, 0),
    "total_secs_sum": (1000, 50, 600, 0),
    "active_days": (4, 1, 2, 0),
    "days_since_last_log": (1, 7, 8, 0),
    "has_recent_activity": (1, 1, 0, 0),
    "activity_cv": (0.5164, 0, 1.4142, 0),
    "completion_ratio": (0.8, 0, 1, 0),
    "secs_first_10d": (300, 50, 0, 0),
    "secs_last_10d": (400, 50, 600, 0),
    "secs_10d_tail_head_ratio": (1.3333, 1, 50, 0),
    "secs_first_30d": (600, 50, 600, 0),
    "secs_last_30d": (900, 50, 600, 0),
}


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return fixtures.edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


@pytest.fixture(scope="module")
def v2(spark, edge_dir):
    return {r.msno: r for r in jobs.build_features_v2(spark, edge_dir).collect()}


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_feature_value(v2, feature):
    for user, want in zip("abcd", EXPECTED[feature]):
        assert math.isclose(v2[user][feature], want, abs_tol=5e-5), (feature, user, v2[user][feature], want)


def test_cleaned_members(spark, edge_dir):
    rows = {r.msno: r for r in jobs.clean_members(spark, edge_dir).collect()}
    assert (rows["a"].bd, rows["a"].gender) == (0, "male")
    assert (rows["b"].bd, rows["b"].gender, rows["b"].days_since_registration) == (None, "unknown", -5)
    assert (rows["c"].bd, rows["c"].registration_date) == (100, None)
    assert (rows["d"].bd, rows["d"].gender, rows["d"].city) == (None, "unknown", None)


def test_outside_user_moves_no_sentinel_and_invalid_date_drops(spark, edge_dir):
    agg = {r.msno: r for r in jobs.txn_aggregates(spark, edge_dir).collect()}
    assert set(agg) == {"a", "b", "c"}


def test_users_without_logs_can_keep_nulls(spark, edge_dir):
    t = RawTables(spark, edge_dir)
    filled, kept = ({r.msno: r for r in jobs.L.cohort_log_features(t.labels, t.logs, fill_missing=f).collect()} for f in (True, False))
    assert (filled["d"].active_days, kept["d"].active_days) == (0, None)
    assert filled["a"] == kept["a"] and kept["a"].active_days == 4


def test_usage_median_with_whole_sample(spark, edge_dir):
    t = RawTables(spark, edge_dir)
    assert FT.usage_median(t.labels, t.logs, train_fraction=1.0).collect()[0].usage_median == 325.0
    users = FT.with_interaction_flags(
        t.labels.select("msno").join(jobs.L.user_log_features(t.logs), "msno", "left")
        .join(jobs.P.cohort_payment_table(t.labels, t.payments).select("msno", "auto_renew_last", "has_recent_txn"), "msno"),
        FT.usage_median(t.labels, t.logs, train_fraction=1.0))
    flags = {r.msno: r for r in users.collect()}
    assert [flags[u].low_usage_no_recent_txn for u in "abcd"] == [0, 0, 0, 1]
    assert [flags[u].low_usage_no_autorenew for u in "abcd"] == [0, 0, 0, 1]
    assert [flags[u].high_usage_autorenew for u in "abcd"] == [0, 0, 1, 0]


def test_features_have_no_nulls_and_fixed_order(v2):
    row = v2["d"]
    assert list(row.asDict())[2:] == list(FT.FEATURES_V2)
    assert all(v is not None for v in row.asDict().values())


def test_payments_after_cutoff_change_nothing(spark, tmp_path, v2):
    later = fixtures.PAYMENTS + [(9, "b", 1, 410, 1788, 0, 0, "20170315", "20180428", 1)]
    d = fixtures.edge_tables(spark, str(tmp_path), payment_events=later)
    again = {r.msno: r for r in jobs.build_features_v2(spark, d).collect()}
    assert again == v2


@pytest.mark.parametrize("table", ["churn_labels", "member_profiles"])
def test_repeated_key_fails_the_feature_job(spark, tmp_path, table):
    rows = {"churn_labels": fixtures.LABELS + [("a", 0)], "member_profiles": fixtures.MEMBERS + [fixtures.MEMBERS[0]]}
    d = fixtures.edge_tables(spark, str(tmp_path), **{table: rows[table]})
    with pytest.raises(FT.DuplicateKeyError):
        jobs.build_features_v1(spark, d)
    offending = jobs.one_to_one_key_check(spark, d).collect()
    assert [(r.table_name, r.msno, r.copies) for r in offending] == [(table, "a", 2)]


@pytest.fixture(scope="module")
def metric_dir(spark, tmp_path_factory):
    return fixtures.metric_tables(spark, str(tmp_path_factory.mktemp("metric")))


def test_tied_scores_metrics(spark, metric_dir):
    m = jobs.binary_metrics(spark, metric_dir).collect()[0]
    assert math.isclose(m.roc_auc, 0.875)
    assert math.isclose(m.average_precision, 0.770833, abs_tol=1e-6)
    assert math.isclose(m.precision, 4 / 6) and m.recall == 1 and math.isclose(m.f1, 0.8)
    cm = jobs.confusion_matrix(spark, metric_dir).collect()[0]
    assert (cm.tp, cm.fp, cm.fn, cm.tn) == (4, 2, 0, 4)


def test_budget_and_tiers(spark, metric_dir):
    ranking = {r.msno: r for r in jobs.churn_ranking(spark, metric_dir).collect()}
    assert [ranking[u].rank for u in ("u0", "u1", "u2")] == [1, 2, 3]
    assert [ranking[u].risk_tier for u in ("u0", "u1", "u2", "u3")] == ["high", "medium", "medium", "low"]
    tiers = {r.risk_tier: r for r in jobs.risk_tiers(spark, metric_dir).collect()}
    assert math.isclose(tiers["high"].p75, 0.75) and math.isclose(tiers["high"].p90, 0.81)
    assert (tiers["high"].n_users, tiers["medium"].n_users, tiers["low"].n_users) == (1, 2, 7)
    at_k = {r.k: r for r in jobs.recall_precision_at_k(spark, metric_dir).collect()}
    assert set(at_k) == {1, 10}
    assert at_k[1].hits == 1 and at_k[10].recall == 1.0
