"""Membership jobs whose result is not fixed exactly: stable surrogate ids,
approximate distinct counts, and the SQL table function's default date."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.oracle import duck
from tidemark.plans import membership as PM

SEQ_SQL = f"""
SELECT change_id, index_code, symbol,
       row_number() OVER (PARTITION BY index_code, symbol ORDER BY change_id) AS seq_in_symbol
FROM ({PM.APPEND_EVENTS_SQL})
"""

EXACT_YEARLY_SQL = f"""
WITH i AS ({PM.REBUILD_MEMBERSHIP_SQL}), y AS (SELECT range::INTEGER AS year FROM range(2008, 2025))
SELECT i.index_code, y.year, count(DISTINCT i.symbol) AS members
FROM i JOIN y ON i.start_date <= make_date(y.year, 12, 31)
 AND (i.end_date IS NULL OR i.end_date > make_date(y.year, 1, 1))
GROUP BY ALL
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_assign_keys(spark, sf):
    folder = data_dir(sf)
    rows = PM.assign_keys(spark, folder).collect()
    ids = {}
    for r in rows:
        ids.setdefault(r["index_code"], set()).add(r["index_id"])
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == len(ids)
    again = {(r["change_id"], r["index_id"]) for r in PM.assign_keys(spark, folder).collect()}
    assert again == {(r["change_id"], r["index_id"]) for r in rows}
    want = {tuple(r) for r in duck(folder).execute(SEQ_SQL).fetchall()}
    got = {(r["change_id"], r["index_code"], r["symbol"], r["seq_in_symbol"]) for r in rows}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_approx_member_counts_within_five_percent(spark, sf):
    folder = data_dir(sf)
    exact = {(i, y): n for i, y, n in duck(folder).execute(EXACT_YEARLY_SQL).fetchall()}
    got = {(r["index_code"], r["year"]): r["members"] for r in PM.approx_member_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_sql_table_function_defaults_to_today(spark):
    folder = data_dir("sf0.01")
    PM.members_asof_sql(spark, folder)
    today = spark.sql("SELECT * FROM members_asof('TXC100')")
    explicit = PM.members_asof(spark, folder, "TXC100", dt.date.today())
    assert sorted(map(tuple, today.collect())) == sorted(map(tuple, explicit.collect()))
    dated = spark.sql("SELECT * FROM members_asof('TXC100', DATE '2020-06-30')")
    assert sorted(map(tuple, dated.collect())) == sorted(map(tuple, PM.members_asof(spark, folder).collect()))
    assert spark.sql("SELECT * FROM members_asof('NO SUCH INDEX')").count() == 0


def test_unknown_index_gives_no_members(spark):
    folder = data_dir("odd")
    assert PM.members_asof(spark, folder, "NO SUCH INDEX", "2020-06-30").count() == 0
    assert PM.build_universe(spark, folder, "NO SUCH INDEX").count() == 0
