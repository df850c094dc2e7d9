"""Quality reports against reference SQL on the landed tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import quality as PQ

CASES = [
    (PQ.check_rows, PQ.CHECK_ROWS_SQL),
    (PQ.check_unique, PQ.CHECK_UNIQUE_SQL),
    (PQ.load_counts, PQ.LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), folder, sql)
