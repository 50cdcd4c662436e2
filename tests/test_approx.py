"""Approximate statistics stay within their stated error of the exact answers."""

import math
import os

import pytest

from churnwise.plans import jobs

from compare import duck

SCALES = ["sf0.01", "odd"]

SCORED = """WITH s AS (SELECT model, msno, max(score) AS score FROM model_scores WHERE score IS NOT NULL GROUP BY model, msno)
SELECT s.model, s.msno, l.is_churn, s.score FROM s JOIN churn_labels l USING (msno)"""


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_listeners_within_two_percent(spark, scale):
    got = {r.log_date.isoformat(): (r.rows, r.listeners) for r in jobs.approx_daily_listeners(spark, _dir(scale)).collect()}
    want = duck("""SELECT d::VARCHAR AS d, count(*) AS rows, count(DISTINCT msno) AS users FROM (
                   SELECT msno, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d
                   FROM listening_logs) WHERE d IS NOT NULL GROUP BY d""", _dir(scale))
    assert len(got) == len(want)
    for r in want.itertuples():
        rows, listeners = got[r.d[:10]]
        assert rows == r.rows
        assert abs(listeners - r.users) <= 0.02 * r.users


@pytest.mark.parametrize("scale", SCALES)
def test_log_quantiles_rank_error(spark, scale):
    got = jobs.approx_log_quantiles(spark, _dir(scale)).collect()
    assert {r.column_name for r in got} == {"num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"}
    for r in got:
        col = r.column_name
        stats = duck(f"SELECT count({col}) AS n FROM listening_logs", _dir(scale))
        n = int(stats.n[0])
        assert r["count"] == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = duck(f"SELECT count(*) FILTER (WHERE {col} < {v!r}) AS lo, count(*) FILTER (WHERE {col} <= {v!r}) AS hi FROM listening_logs", _dir(scale))
            lo, hi = int(ranks.lo[0]), int(ranks.hi[0])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (col, q, v, lo, hi, target)


@pytest.mark.parametrize("scale", SCALES)
def test_risk_tier_cutoffs_rank_error(spark, scale):
    got = jobs.approx_risk_tier_cutoffs(spark, _dir(scale)).collect()
    for r in got:
        sc = duck(SCORED, _dir(scale))
        s = sc[sc.model == r.model].score
        n = len(s)
        assert r.n_users == n
        for q, v in ((0.75, r.p75), (0.9, r.p90)):
            lo, hi = int((s < v).sum()), int((s <= v).sum())
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_binned_auc_close_to_exact(spark, scale):
    exact = {r.model: r.roc_auc for r in jobs.roc_auc(spark, _dir(scale)).collect()}
    for r in jobs.approx_roc_auc(spark, _dir(scale)).collect():
        assert math.isclose(r.roc_auc, exact[r.model], abs_tol=0.002)
