"""Membership from pages made up for the test: changes told twice, a missing seed and an unregistered index."""

import datetime as dt

import pytest

from tidemark.plans.first_build import rebuild_from_pages
from tidemark.storage import Warehouse
from tidemark.tables import CHANGE_LOG, INDICES, SNAPSHOTS, SOURCES

PAGES = "url string, source_type string, title string, published_date date, fetched_at timestamp, html string"
HOLDINGS = "ord long, index_code string, as_of_date date, fund_ticker string, holding_ticker string, name string, sector string, weight double, landed_at timestamp"


def changes(*rows):
    return "<table><tr><th>Date</th><th>Added</th><th>Removed</th></tr>" + "".join(f"<tr><td>{d}</td><td>{a}</td><td>{r}</td></tr>" for d, a, r in rows) + "</table>"


def members(*rows):
    return "<table><tr><th>Ticker</th><th>Company</th></tr>" + "".join(f"<tr><td>{t}</td><td>{n}</td></tr>" for t, n in rows) + "</table>"


@pytest.fixture()
def folder(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 5, day)
    pages = [
        ("https://w.test/aaa50/late", at(3), changes(("May 1, 2012", "XX", "YY"), ("June 1, 2013", "", "XX"))),
        ("https://w.test/AAA50/early", at(2), changes(("May 1, 2012", "XX", "YY"))),
        ("https://w.test/AAA50/early", at(4), changes(("May 1, 2012", "XX", "YY"))),
        ("https://w.test/aaa50/members", at(5), members(("NOT", "Holdings come first"))),
        ("https://w.test/bbb10/old", at(1), members(("OLD", "Old"))),
        ("https://w.test/bbb10/a", at(6), members(("PP", "Page a"))),
        ("https://w.test/bbb10/b", at(6), members(("PP", "Pea"), ("QQ", "Queue"), ("PP", "Again"))),
        ("https://w.test/bbb10/c", at(7), changes(("May 1, 2015", "QQ", ""))),
        ("https://w.test/zzz/c", at(7), changes(("May 1, 2015", "ZZ", ""))),
        ("https://w.test/", at(7), members(("ZZ", "Nowhere"))),
    ]
    rows = [(url, "MANUAL", None, None, fetched, html) for url, fetched, html in pages]
    spark.createDataFrame(rows, PAGES).write.parquet(str(tmp_path / "news_pages.parquet"))
    held = [(1, "AAA50", "SS"), (2, "AAA50", "YY"), (3, "ZZZ", "ZZ")]
    rows = [(k, index, dt.date(2024, 1, 2), "FND", symbol, f"{symbol} Inc", "Tech", 1.0, at(1)) for k, index, symbol in held]
    spark.createDataFrame(rows, HOLDINGS).write.parquet(str(tmp_path / "holdings_feed.parquet"))
    return str(tmp_path)


def test_pages_fill_log_seeds_and_intervals(spark, folder):
    root, early, late, page = f"{folder}/wh", "https://w.test/AAA50/early", "https://w.test/aaa50/late", "https://w.test/bbb10/c"
    unknown = dt.date(1900, 1, 1)
    want = [
        ("AAA50", "SS", unknown, None, "SS Inc", "Tech", None, None),
        ("AAA50", "XX", dt.date(2012, 5, 1), dt.date(2013, 6, 1), None, None, early, late),
        ("AAA50", "YY", unknown, dt.date(2012, 5, 1), "YY Inc", "Tech", None, early),
        ("BBB10", "PP", unknown, None, "Pea", None, None, None),
        ("BBB10", "QQ", dt.date(2015, 5, 1), None, "Queue", None, page, None),
    ]
    wh = Warehouse(spark, root)
    for _ in range(2):  # a rerun changes nothing
        found = rebuild_from_pages(spark, folder, ("AAA50", "BBB10", "CCC5"), root)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
        assert wh.read(CHANGE_LOG).count() == 4
        assert sorted(r["code"] for r in wh.read(INDICES).collect()) == ["AAA50", "BBB10", "CCC5"]
        assert {r["index_code"] for r in wh.read(SNAPSHOTS).collect()} == {"AAA50", "BBB10"}
        assert wh.read(SOURCES).where("url LIKE '%/zzz/%' OR url = 'https://w.test/'").count() == 0 < wh.read(SOURCES).count()
