"""Headers of vendor files, and the withdrawal of a source site."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import io as IO
from tidemark.plans import membership as PM
from tidemark.plans import vendor_files as V
from tidemark.storage import Warehouse
from tidemark.tables import SNAPSHOTS, SOURCES


@pytest.mark.parametrize(
    "header,place",
    [
        (["Fund Ticker", "Ticker", "Holding TICKER"], 2),
        (["Symbol", "Fund Ticker", "ticker"], 2),
        (["Fund Ticker", "Security Symbol", "Name"], 1),
        (["Code", "Fund Ticker"], 0),
    ],
)
def test_symbol_column_is_never_the_funds_own(header, place):
    assert V.holdings_places(header)["holding_ticker"] == place


def test_later_files_of_a_day_add_missing_members_only(spark, tmp_path):
    """Holdings made up for the test, in files with different headers."""
    first, second = tmp_path / "first", tmp_path / "second"
    for path in (first, second):
        path.mkdir()
    (first / "a.csv").write_text('Line,Index,As Of,Fund Ticker,Holding Ticker,Name,Weight\n2,AAA,2024-01-02,FND,xx,"Ex, Inc",0.5\n1,AAA,2024-01-02,FND,FND,Own,1\n')
    (first / "b.csv").write_text("Company,Symbol,Index,As Of,Line\n Why ,YY,AAA,2024-01-02,3\n")
    (second / "c.csv").write_text("as of,index,line,TICKER,SECURITY NAME,GICS Sector\n2024-01-02,AAA,4,XX,Changed,Tech\n2024-01-02,AAA,5,ZZ,,\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        V.load_holdings_files(wh, str(first), "1")
        V.load_holdings_files(wh, str(second), "2")
        found = wh.read(SNAPSHOTS).select("symbol", "company_name", "sector", "weight", "notes", "as_of_date").orderBy("symbol").collect()
        day = dt.date(2024, 1, 2)
        assert list(map(tuple, found)) == [("XX", "Ex, Inc", None, 0.5, "1", day), ("YY", "Why", None, None, "1", day), ("ZZ", None, None, None, "2", day)]


def test_deleted_source_leaves_its_events(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path / "wh")
    PM.rebuild_membership(spark, folder, warehouse_root=root)
    wh = Warehouse(spark, root)
    prefix = "https://wiki.example-encyclo.test/"
    seeds = wh.read(SNAPSHOTS)
    wh.overwrite(SNAPSHOTS, seeds.withColumn("source_id", F.xxhash64(F.lit(wh.read(SOURCES).where(F.col("url").startswith(prefix)).first()["url"]))))
    assert_same(IO.delete_source(spark, folder, prefix, root), folder, IO.DELETE_SOURCE_SQL)
    assert wh.read(SOURCES).where(F.col("url").startswith(prefix)).count() == 0 < wh.read(SOURCES).count()
    assert wh.read(SNAPSHOTS).where("source_id IS NOT NULL").count() == 0 < wh.read(SNAPSHOTS).count()
    before = wh.read("market_indices.index_changes_raw").count()
    assert PM.append_events(spark, folder, root).count() == before
