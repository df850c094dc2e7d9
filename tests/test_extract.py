"""Page extraction jobs on small pages built here, with known answers.

The pages, companies and tickers are made up for the test; they include
two-level headers, cells spanning rows and columns, unparseable and early
dates, dotted and lower-case tickers, blank cells and repeated links.
"""

import datetime as dt

import pandas as pd
import pytest
from tidemark.sources.pages import ROWS, read_pages

T0 = dt.datetime(2024, 1, 2, 10, 0, 0)

CHANGES = """<html><body><h2>Changes</h2>
<table><tr><th>Note</th><th>Other</th></tr><tr><td>May 1, 2012</td><td>ZZZ</td></tr></table>
<table>
<tr><th rowspan='2'>Date</th><th colspan='2'>Added</th><th colspan='2'>Removed</th><th rowspan='2'>Reason</th></tr>
<tr><th>Ticker</th><th>Security</th><th>Ticker</th><th>Security</th></tr>
<tr><td>May 29, 2012</td><td>AAA</td><td>Alpha Corp</td><td>BB.B</td><td>Beta Inc</td><td>x</td></tr>
<tr><td rowspan='2'>June 1,  2013</td><td>CCC</td><td>Gamma</td><td></td><td></td><td>y</td></tr>
<tr><td>DDD</td><td>Delta</td><td>EEE</td><td>Epsilon</td><td>z</td></tr>
<tr><td>pending</td><td>FFF</td><td>Phi</td><td></td><td></td><td>w</td></tr>
<tr><td>May 2, 2007</td><td>GGG</td><td>Old</td><td></td><td></td><td>v</td></tr>
<tr><td>2014-02-03</td><td>HHH, III</td><td>Two</td><td>JJJ</td><td>Jay</td><td>u</td></tr>
</table></body></html>"""

MEMBERS = """<html><body>
<table><tr><th>Name</th><th>Code</th></tr><tr><td>Nope</td><td>NOPE</td></tr></table>
<table><tr><th>Company</th><th>Ticker</th></tr><tr><td>Bad</td><td>TOOLONGX</td></tr></table>
<table><tr><th>Company</th><th>Ticker</th><th>GICS Sector</th></tr>
<tr><td>Foo Inc</td><td>foo</td><td>Tech</td></tr>
<tr><td> Bar Co </td><td> BAR </td><td></td></tr>
<tr><td>Junk</td><td>1234</td><td>X</td></tr>
<tr><td></td><td>BRK.B</td><td>Fin</td></tr></table>
<table><tr><th>Company</th><th>Ticker</th></tr><tr><td>Later</td><td>LATE</td></tr></table>
</body></html>"""

POSITIONS = """<html><body>
<table><tr><th>Sym</th><th>Name</th></tr><tr><td>NOT</td><td>Not a member table</td></tr></table>
<table><tr><th>Ticker symbol</th><th>Name of company</th></tr>
<tr><td>AAA</td><td> Alpha </td></tr>
<tr><td>bbb</td><td></td></tr>
<tr><td>Too Long Name</td><td>x</td></tr>
<tr><td>ONLY</td></tr>
<tr><td>CC.D</td><td>Cee</td><td>extra</td></tr></table>
<table><tr><th>Company (ticker)</th></tr><tr><th>AA</th><td>&nbsp;<a href="/z">zz</a></td><td>Zed &amp; Co</td></tr></table>
</body></html>"""

LINKS = """<html><body><div>
<a href="/news/1">Update: Annual Changes</a>
<a href="https://other.test/2">TXC100 annual changes</a>
<a href="/news/3">Quarterly review</a>
<a href="/news/1">TXC100 Annual Changes again</a>
<a href="/news/4">txc100 ANNUAL CHANGES</a>
<a href="/news/5">MDX400 annual changes</a>
</div></body></html>"""

ANNOUNCEMENT = """<html><body><p>March 3, 2020 -- The provider announced changes.</p>
<p>The changes take effect prior to the market open on March 16, 2020.</p>
<p>These will be added to the index:</p><ul><li>Foo Inc (Nasdaq: FOO).</li><li>Bar Co (NYSE: BAR).</li></ul>
<p>The following will be removed from the index. Old Co (NASDAQ: OLD) and Gone Inc (:GONE).</p>
</body></html>"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pages")
    rows = [
        ("https://t.test/changes", "WIKIPEDIA", "Changes", None, T0, CHANGES),
        ("https://t.test/members", "WIKIPEDIA", None, None, T0, MEMBERS),
        ("https://t.test/positions", "MANUAL", None, None, T0, POSITIONS),
        ("https://t.test/links", "MANUAL", None, None, T0, LINKS),
        ("https://press.test/a", "PRESS_RELEASE", "News", dt.date(2020, 3, 3), T0, ANNOUNCEMENT),
    ]
    schema = "url string, source_type string, title string, published_date date, fetched_at timestamp, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(path / "news_pages.parquet"))
    listed = "<table><tr><th>Ticker</th><th>Company</th></tr><tr><td>lst</td><td>Listed</td></tr></table>"
    spark.createDataFrame([("https://list.test/x", "MANUAL", None, None, T0, listed)], schema).write.parquet(str(path / "listing_pages.parquet"))
    return str(path)


# Announcements made up for the test: company names that begin like, or are, words for joining and leaving.
NAMES = [
    ("will be added: Dropbox (Nasdaq: DBX), Acme (NYSE: ACM). To be removed: Enterprise Works (NYSE: ENT), Beta (NYSE: BET).", ["DBX", "ACM"], ["ENT", "BET"]),
    ("Additions: Exit Realty (NYSE: EXR). Additional notes follow at this address. Drop Inc (NYSE: DRP).", ["EXR", "DRP"], []),
    ("Foo leaves the index, see Join Corp (NYSE: JN), Included Health (NYSE: INC) and Added Value (NYSE: AV).", [], ["JN", "INC", "AV"]),
    ("REMOVED - Old (NYSE: OLD)\nADDED to the index New (NYSE: NEW)", ["NEW"], ["OLD"]),
]


# Markup made up for the test: cells, rows and tables left open, a table inside a cell, markup inside a ticker, a
# dividing header row, spans far past the table's end, and a script.
ODD_CHANGES = """<table><tr><th>Date<th>Added<th>Removed
<tr><td rowspan=999999999>May 29, 2012<td>A<b>BC</b><td>X<br>Y
<tr><th colspan=3>Added later
<tr><td colspan=999999999><table><tr><td>in<td>side</table>DD
</table><script>document.write("(NYSE: NOT) added")</script>"""


def test_rows_leave_before_all_pages_are_parsed():
    html = "<table><tr><th>Ticker</th></tr>" + "<tr><td>AAA</td></tr>" * 400 + "</table>"
    batch = pd.DataFrame({"url": [str(k) for k in range(50)], "fetched_at": T0, "html": html})
    parsed = []

    def cells(page):
        parsed.append(page)
        return ((cell,) for *_, row in page.tables[0].data_rows() for cell in row)

    found = read_pages([batch], cells, ["cell"])
    first = next(found)
    assert len(first) <= ROWS and len(parsed) <= 3
    assert len(first) + sum(map(len, found)) == 50 * 400
