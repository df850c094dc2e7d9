"""Membership jobs against reference SQL on the landed tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import membership as PM

CASES = [
    (PM.parse_holdings, PM.PARSE_HOLDINGS_SQL),
    (PM.snapshot_asof, PM.SNAPSHOT_ASOF_SQL),
    (PM.snapshot_diffs, PM.SNAPSHOT_DIFFS_SQL),
    (PM.event_intervals, PM.EVENT_INTERVALS_SQL),
    (PM.rebuilt_intervals, PM.REBUILD_MEMBERSHIP_SQL),
    (PM.members_asof, PM.MEMBERS_ASOF_SQL),
    (PM.members_asof_many, PM.MEMBERS_ASOF_MANY_SQL),
    (PM.member_counts_monthly, PM.MEMBER_COUNTS_MONTHLY_SQL),
    (PM.index_turnover, PM.INDEX_TURNOVER_SQL),
    (PM.all_time_members, PM.ALL_TIME_MEMBERS_SQL),
    (PM.interval_mismatches, PM.INTERVAL_MISMATCHES_SQL),
    (PM.build_universe, PM.BUILD_UNIVERSE_SQL),
    (PM.member_bar_panel, PM.MEMBER_BAR_PANEL_SQL),
    (PM.member_coverage, PM.MEMBER_COVERAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    folder = data_dir(sf) if sf != "odd" else data_dir("odd")
    assert_same(job(spark, folder), folder, sql)
