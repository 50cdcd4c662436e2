"""Every query with reference SQL returns what its SQL returns, at two scales and on odd data."""

import os

import pytest

from churnwise.plans import catalog
from churnwise.sqlref import reference_sql

from compare import assert_same

KEYS = catalog.KEYS


@pytest.mark.parametrize("name", sorted(n for n in KEYS if reference_sql(n)))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    fn = catalog.QUERIES[name]
    try:
        df = fn(spark, data_dir)
    except catalog.REJECTIONS as e:
        if scale == "odd":
            pytest.skip(f"odd data rejected as designed: {type(e).__name__}")
        raise
    assert_same(df, reference_sql(name), data_dir, KEYS[name], **catalog.TOLERANCE.get(name, {}))
