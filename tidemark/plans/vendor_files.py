"""Loads of delimited vendor files, whose columns are found by their headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import membership as M
from tidemark.plans.prices import merge_equity_bars
from tidemark.sources.delimited import read_headed
from tidemark.storage import Warehouse
from tidemark.tables import SNAPSHOTS

#: Other headers than a column's own name, in small letters.
HOLDINGS_HEADERS = {
    "fund_ticker": ("fund ticker",),
    "ord": ("line",),
    "index_code": ("index",),
    "as_of_date": ("as of",),
    "name": ("name", "security name", "company"),
    "sector": ("sector", "gics sector"),
    "weight": ("weight",),
}
NO_BARS = "symbol string, date string, open string, high string, low string, close string, volume string, adj_close string, adj_key string, landing_id long, landed_at timestamp"


def holdings_places(header: list[str]) -> dict[str, int]:
    """Where a holdings file has its columns.

    The holding's symbol is in the first column that names a holding's ticker, else a ticker that isn't the fund's, else
    a symbol, else in the file's first column.
    """
    names = [name.strip().lower() for name in header]
    rules = (
        lambda name: "holding" in name and "ticker" in name,
        lambda name: "ticker" in name and "fund" not in name,
        lambda name: "symbol" in name,
        lambda name: True,
    )
    found = {column: names.index(name) for column, known in HOLDINGS_HEADERS.items() for name in known if name in names}
    return found | {"holding_ticker": next(place for rule in rules for place, name in enumerate(names) if rule(name))}


def load_holdings_files(wh: Warehouse, path: str, batch: str) -> DataFrame:
    """Append the holdings files in ``path`` to the snapshot table and return the added rows.

    A member that its index's snapshot of that day already has is left as stored, so a later file of the day only adds
    what was missing.  ``batch`` is kept as the rows' note.
    """
    texts = read_headed(wh.spark, path, holdings_places)
    for column in HOLDINGS_HEADERS:
        if column not in texts.columns:
            texts = texts.withColumn(column, F.lit(None).cast("string"))
    types = {"ord": "long", "as_of_date": "date", "weight": "double"}
    members = M.parse_holdings(texts.withColumns({column: F.col(column).try_cast(kind) for column, kind in types.items()}))
    noted = members.withColumnRenamed("name", "company_name").withColumns({"notes": F.lit(batch), "accepted": F.lit(True), "late": F.lit(False)})
    return wh.insert_missing(SNAPSHOTS, noted)


def price_places(header: list[str]) -> dict[str, int]:
    """Where a price file has its columns; case and spaces in headers don't matter."""
    names = ["".join(name.split()).lower() for name in header]
    known = {"adjclose": "adj_close", "date": "date_text"} | {name: name for name in ("symbol", "open", "high", "low", "close", "volume", "landing_id", "landed_at")}
    return {known[name]: place for place, name in enumerate(names) if name in known}


def load_price_files(wh: Warehouse, path: str, calendar: DataFrame) -> DataFrame:
    """Merge the daily price files in ``path`` into the equity bar table and return the written rows.

    In files without an adjusted column the close counts as adjusted; an empty cell in such a column stays NULL.
    """
    texts = read_headed(wh.spark, path, price_places)
    if "adj_close" not in texts.columns:
        texts = texts.withColumn("adj_close", F.lit(None).cast("string"))
    bars = texts.withColumns(
        {"has_adj": F.array_contains("present", "adj_close"), "landing_id": F.col("landing_id").cast("long"), "landed_at": F.col("landed_at").cast("timestamp")}
    )
    return merge_equity_bars(wh, wh.spark.createDataFrame([], NO_BARS), bars, calendar)
