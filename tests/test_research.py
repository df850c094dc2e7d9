"""Research tables against reference SQL on the landed tables, and against known answers."""

import datetime as dt

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import research as R

CASES = [
    (R.momentum_backtest, R.MOMENTUM_BACKTEST_SQL),
    (R.macro_return_panel, R.MACRO_RETURN_PANEL_SQL),
    (R.member_correlations, R.MEMBER_CORRELATIONS_SQL),
    (R.discount_curve, R.DISCOUNT_CURVE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    found = job(spark, data_dir(sf))
    assert found.count() > 0
    assert_same(found, data_dir(sf), sql)


def test_bonds_at_par_are_worth_one(spark):
    day = dt.date(2024, 1, 2)
    rows = [("A", day, "3 Mo", 9.0), ("A", day, "6 Mo", 5.0), ("A", day, "2 Yr", 4.0), ("A", day, "5 Yr", 4.6), ("B", day, "1 Yr", 3.0)]
    found = sorted(R.discount_factors(spark.createDataFrame(rows, "curve_code string, date date, tenor string, rate double")).collect(), key=lambda r: r["half_years"])
    assert [r["half_years"] for r in found] == list(range(1, 11)) and {r["curve_code"] for r in found} == {"A"}
    assert found[1]["par_rate"] == pytest.approx(5 - 1 / 3)
    for k, r in enumerate(found):
        assert sum(p["discount"] for p in found[: k + 1]) * r["par_rate"] / 200 + r["discount"] == pytest.approx(1)
        assert (1 + r["zero_rate"] / 200) ** -(k + 1) == pytest.approx(r["discount"])


def test_constant_returns_have_no_correlation():
    draw = np.random.default_rng(1)
    returns = np.stack([draw.normal(0, 0.01, 80), np.full(80, 0.1 / 3), draw.normal(0, 0.01, 80)], 1)
    days, members = (x.ravel() for x in np.indices(returns.shape))
    kept = ~((members == 2) & (days < 15))
    a, b, common, found = R.pair_correlations(days[kept], members[kept], returns.ravel()[kept], 60)
    assert list(zip(a, b, common, strict=True)) == [(0, 1, 80), (0, 2, 65), (1, 2, 65)]
    assert np.isnan(found[[0, 2]]).all() and found[1] == pytest.approx(np.corrcoef(returns[15:, 0], returns[15:, 2])[0, 1])
