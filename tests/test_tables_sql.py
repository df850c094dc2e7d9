"""Parameterised SQL over registered tables, and table creation."""

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import io as IO
from tidemark.tables import STORED_TABLES

DEFAULT_SQL = """
SELECT upper(trim(symbol)) AS symbol, count(*) AS landed_rows, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM bar_feed
WHERE upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM watchlist WHERE asset_type = 'equity')
  AND landed_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
GROUP BY ALL
"""


def test_default_query(spark):
    folder = data_dir("odd")
    assert_same(IO.query_tables(spark, folder), folder, DEFAULT_SQL)


def test_caller_query_with_in_list(spark):
    folder = data_dir("sf0.01")
    marks, args = IO.in_list("code", ["TXC100", "DVX50", "no such index"])
    q = f"SELECT index_code, count(*) AS n FROM change_events WHERE index_code IN ({marks}) GROUP BY index_code"
    got = IO.query_tables(spark, folder, q, {**args})
    sql = ("SELECT index_code, count(*) AS n FROM change_events "
           "WHERE index_code IN ('TXC100', 'DVX50', 'no such index') GROUP BY ALL")
    assert_same(got, folder, sql)
    # values are bound, never pasted: a quote in a value is just text
    marks, args = IO.in_list("code", ["x' OR '1'='1"])
    assert IO.query_tables(spark, folder, f"SELECT * FROM change_events WHERE index_code IN ({marks})", args).count() == 0


def test_create_tables(spark, tmp_path):
    out = IO.create_tables(spark, None, str(tmp_path / "wh"))
    rows = out.collect()
    assert {r["table_name"] for r in rows} == {t.name for t in STORED_TABLES}
    assert len(STORED_TABLES) == 14
    for spec in STORED_TABLES:
        declared = [(f.name, f.dataType.simpleString(), f.nullable) for f in spec.schema.fields]
        got = sorted((r["position"], r["column_name"], r["data_type"], r["nullable"])
                     for r in rows if r["table_name"] == spec.name)
        assert [(n, t, nl) for _, n, t, nl in got] == declared
        keys = sorted((r["key_position"], r["column_name"]) for r in rows
                      if r["table_name"] == spec.name and r["key_position"] is not None)
        assert [c for _, c in keys] == list(spec.key)
