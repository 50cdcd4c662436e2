"""Log features with NULLs agree with the feature table that fills them."""

from churnwise.plans import features as FT
from churnwise.plans import jobs
from churnwise.sources import read_table


def test_nulls_mark_silent_users_and_fill_to_the_feature_table(spark, sf0001):
    got = {r.msno: r for r in jobs.log_features_with_nulls(spark, sf0001).collect()}
    filled = {r.msno: r for r in jobs.build_features_v2(spark, sf0001).collect()}
    heard = {r.msno for r in read_table(spark, sf0001, "listening_logs").select("msno").distinct().collect()}
    assert got.keys() == filled.keys() and len(FT.LOG_FEATURES_V2) == 25
    for user, row in got.items():
        assert (row.has_recent_activity is None) == (user not in heard)
        assert user in heard or set(row[1:]) == {None}
        assert [x or 0.0 for x in row[1:]] == [filled[user][f] for f in FT.LOG_FEATURES_V2]
