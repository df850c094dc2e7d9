"""Returns and gaps against reference SQL on the landed tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import returns as R

CASES = [
    (R.index_equal_weight_returns, R.INDEX_EQUAL_WEIGHT_RETURNS_SQL),
    (R.bar_gaps, R.BAR_GAPS_SQL),
    (R.index_change_study, R.INDEX_CHANGE_STUDY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    found = job(spark, data_dir(sf))
    assert found.count() > 0
    assert_same(found, data_dir(sf), sql)
