"""HTML pages -> rows of tables, anchors and page texts.

Turning markup into rows is the one step that needs Python: it runs inside
``mapInPandas`` with the standard library's ``html.parser``, one page at a
time.  Everything after it is Spark expressions, and each job reads every page
once.

Pages are independent, so the parse scales with the number of tasks.  Arrow
batches handed to Python are capped by row count and by bytes
(``spark.sql.execution.arrow.maxRecordsPerBatch`` and
``spark.sql.execution.arrow.maxBytesPerBatch``), so a run of large pages
never forms one oversized batch in a Python worker.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

#: Rows that a worker collects before it hands them on.
ROWS = 1000

#: Tags that part the text before and after them; text runs on across all others.
PARTING = set(
    "address article aside blockquote br caption dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr li main "
    "nav ol p pre section table tbody td tfoot th thead title tr ul".split()
)
#: Tags whose content is not shown.
HIDDEN = {"script", "style"}


class _Text:
    """Text collected piece by piece."""

    def __init__(self):
        self.pieces = [[]]

    def part(self):
        self.pieces.append([])

    def __str__(self):
        joined = ("".join(p).strip() for p in self.pieces)
        return " ".join(p for p in joined if p)


class _Table:
    """A table being read.

    A row is a list of cells ``(first column, last column, text)`` in column order.  Cells that reach into later rows
    are carried along and fill only rows that occur.
    """

    def __init__(self, number: int):
        self.number = number
        self.headers, self.rows = [], []  # leading rows without data cells; (cells, texts of own data cells)
        self.reaching = []  # (first column, last column, text, rows left)
        self.row = self.cell = None

    def start_row(self):
        self.end_row()
        self.row = []

    def start_cell(self, is_data: bool, columns: int, rows: int):
        self.end_cell()
        if self.row is None:
            self.start_row()
        self.cell = (is_data, columns, rows, _Text())

    def end_cell(self):
        if self.cell is not None:
            self.row.append(self.cell)
            self.cell = None

    def end_row(self):
        self.end_cell()
        if self.row is None:
            return
        above, column, own, reaching = self.reaching, 0, [], []
        k = 0
        for _, columns, rows, text in self.row:
            while k < len(above) and above[k][0] <= column:
                column = max(column, above[k][1] + 1)
                k += 1
            own.append((column, column + columns - 1, str(text)))
            if rows > 1:
                reaching.append((*own[-1], rows - 1))
            column += columns
        cells = sorted(own + [c[:3] for c in above])
        data = [str(text) for is_data, _, _, text in self.row if is_data]
        if data:
            self.rows.append((cells, data))
        elif not self.rows:
            self.headers.append(cells)
        self.reaching = sorted(reaching + [(*c[:3], c[3] - 1) for c in above if c[3] > 1])
        self.row = None

    def data_rows(self):
        """Table number, row number, column headers, the row's texts below them and its own data cells.

        Only columns where some header cell begins are told apart: no other column can be the first with its header.
        """
        columns = sorted({first for row in self.headers for first, _, _ in row})
        headers = [" ".join(t for t in texts if t) for texts in zip(*(_texts_at(row, columns) for row in self.headers))]
        for k, (cells, data) in enumerate(self.rows, 1):
            yield self.number, k, headers, _texts_at(cells, columns), data


def _texts_at(cells: list[tuple[int, int, str]], columns: list[int]) -> list[str | None]:
    """The text of the cell that covers each column."""
    firsts = [c[0] for c in cells]
    found = [cells[k - 1] if (k := bisect_right(firsts, column)) else (0, -1, None) for column in columns]
    return [text if column <= last else None for column, (_, last, text) in zip(columns, found)]


def _span(value: str | None) -> int:
    try:
        return max(1, int(value or 1))
    except ValueError:
        return 1


class _PageParser(HTMLParser):
    """Reads tables, anchors and text; tags left open end where the next cell, row, table or anchor begins or ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.anchors, self.text = [], [], _Text()
        self._open, self._anchor, self._hidden = [], None, 0

    def _texts(self):
        """All texts that the present place belongs to; a cell's text includes tables inside it."""
        yield self.text
        yield from (table.cell[3] for table in self._open if table.cell)
        if self._anchor:
            yield self._anchor[1]

    def _part(self, tag):
        if tag in PARTING:
            for text in self._texts():
                text.part()

    def handle_starttag(self, tag, attrs):
        self._part(tag)
        attrs = dict(attrs)
        if tag in HIDDEN:
            self._hidden += 1
        elif tag == "table":
            self.tables.append(_Table(len(self.tables) + 1))
            self._open.append(self.tables[-1])
        elif tag == "tr" and self._open:
            self._open[-1].start_row()
        elif tag in ("td", "th") and self._open:
            self._open[-1].start_cell(tag == "td", _span(attrs.get("colspan")), _span(attrs.get("rowspan")))
        elif tag == "a":
            self._end_anchor()
            self._anchor = (attrs.get("href"), _Text())

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            self._hidden = max(0, self._hidden - 1)
        elif tag == "table" and self._open:
            self._open.pop().end_row()
        elif tag == "tr" and self._open:
            self._open[-1].end_row()
        elif tag in ("td", "th") and self._open:
            self._open[-1].end_cell()
        elif tag == "a":
            self._end_anchor()
        self._part(tag)

    def _end_anchor(self):
        if self._anchor and self._anchor[0] is not None:
            self.anchors.append((len(self.anchors) + 1, self._anchor[0], str(self._anchor[1])))
        self._anchor = None

    def handle_data(self, data):
        if not self._hidden:
            for text in self._texts():
                text.pieces[-1].append(data)

    def close(self):
        super().close()
        self._end_anchor()
        while self._open:
            self._open.pop().end_row()


def parse_page(html: str | None) -> _PageParser:
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    return parser


def read_pages(batches, rows, columns: list[str]):
    """The rows that ``rows`` finds in each parsed page, after the page's url and fetch time.

    One page is parsed at a time, and its rows leave in frames of at most ROWS, so a worker never holds the rows of all
    pages of a batch.
    """
    for batch in batches:
        found = ((url, at, *row) for url, at, html in zip(batch["url"], batch["fetched_at"], batch["html"]) for row in rows(parse_page(html)))
        while part := list(islice(found, ROWS)):
            yield pd.DataFrame(part, columns=["url", "fetched_at", *columns])


def _read(pages: DataFrame, rows, columns: str) -> DataFrame:
    from pyspark import cloudpickle

    # Send this module's code with the tasks, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = [c.split()[0] for c in columns.split(", ")]
    return pages.select("url", "fetched_at", "html").mapInPandas(lambda batches: read_pages(batches, rows, names), f"url string, fetched_at timestamp, {columns}")


def page_table_rows(pages: DataFrame) -> DataFrame:
    """One row per table row with data cells of its own.

    ``table_no`` and ``row_no`` count from 1.  ``headers`` holds the column headers (the texts of all leading header
    rows joined) and ``below`` the row's text in each of these columns, where cells spanning rows or columns count in
    every place they cover.  ``cells`` holds the row's own data cells.
    """
    columns = "table_no long, row_no long, headers array<string>, below array<string>, cells array<string>"
    return _read(pages, lambda page: (row for table in page.tables for row in table.data_rows()), columns)


def page_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href, in page order."""
    return _read(pages, lambda page: page.anchors, "a_no int, href string, text string")


def page_texts(pages: DataFrame) -> DataFrame:
    """The visible text of each page."""
    return _read(pages, lambda page: [(str(page.text),)], "text string")
