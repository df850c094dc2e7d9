"""The security master: what is known of each equity symbol, from all tables that name it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import NEW_YORK, clean_symbol, is_ticker, local_date
from tidemark.operators import membership as M
from tidemark.operators import prices as P
from tidemark.operators.merge import merge_rows, prefer_new
from tidemark.plans.common import landed, warehouse
from tidemark.plans.membership import APPEND_EVENTS_SQL, PARSE_HOLDINGS_SQL, REBUILD_MEMBERSHIP_SQL, membership_intervals
from tidemark.plans.prices import REFRESH_EQUITY_BARS_SQL, REGISTER_EQUITY_SYMBOLS_SQL, equity_bars
from tidemark.tables import EQUITIES, SECURITY_MASTER

MASTER_COLUMNS = ["symbol", "name", "sector", "exchange", "currency", "indexes", "bars", "first_bar", "last_bar"]


def held_attributes(members: DataFrame) -> DataFrame:
    """Name and sector of each symbol in the newest holdings that give one; of equal dates the first index counts."""
    age = F.coalesce(-F.unix_date("as_of_date"), F.lit((1 << 31) - 1))
    newest = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), "index_code", c)))[c]
    return members.groupBy("symbol").agg(newest("name").alias("held_name"), newest("sector").alias("held_sector"))


def event_attributes(log: DataFrame) -> DataFrame:
    """Name and sector of each symbol in the newest change event that gives one."""
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("effective_date", "change_id", c)))[c]
    return log.groupBy("symbol").agg(newest("company_name").alias("event_name"), newest("sector").alias("event_sector"))


def master_rows(bars: DataFrame, intervals: DataFrame, watched: DataFrame, symbol_meta: DataFrame, members: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each well-formed symbol with a bar, a membership, a place on the watchlist or a lookup.

    Names come from lookups, else holdings, else change events; sectors from holdings, else events.
    """
    coverage = bars.groupBy("symbol").agg(F.count("*").alias("bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    indexes = intervals.groupBy("symbol").agg(F.sort_array(F.collect_set("index_code")).alias("indexes"))
    looked_up = symbol_meta.select(clean_symbol("symbol").alias("symbol"))
    universe = coverage.select("symbol").union(indexes.select("symbol")).union(watched.select("symbol")).union(looked_up)
    rows = P.equity_metadata(universe.where(is_ticker("symbol")).distinct(), symbol_meta)
    for known in (held_attributes(members), event_attributes(log), indexes, coverage):
        rows = rows.join(known, "symbol", "left")
    return rows.select(
        "symbol",
        F.coalesce("name", "held_name", "event_name").alias("name"),
        F.coalesce("held_sector", "event_sector").alias("sector"),
        "exchange",
        "currency",
        F.coalesce("indexes", F.array().cast("array<string>")).alias("indexes"),
        F.coalesce("bars", F.lit(0)).alias("bars"),
        local_date("first_ts", NEW_YORK).alias("first_bar"),
        local_date("last_ts", NEW_YORK).alias("last_bar"),
        "asset_class",
        "provider",
        "status",
    )


def security_master(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the security master, and complete the equity metadata table from it.

    Every stored bar with a well-formed symbol then finds its metadata.  Fields stored there before stay where nothing
    newer is known.
    """
    wh = warehouse(spark, warehouse_root, "security_master")
    lt = landed(spark, landed_dir)
    bars, intervals = equity_bars(spark, landed_dir, warehouse_root), membership_intervals(spark, landed_dir, warehouse_root)
    watched = P.watch_symbols(lt.watchlist, "equity")
    rows = master_rows(bars, intervals, watched, lt.symbol_meta, M.parse_holdings(lt.holdings_feed), M.event_log(lt.change_events))
    master = wh.overwrite(SECURITY_MASTER, rows)
    metadata = master.select(*[c for c in EQUITIES.columns if c in master.columns])
    wh.overwrite(EQUITIES, merge_rows(wh.read(EQUITIES), metadata, ["symbol"], dict.fromkeys(EQUITIES.columns, prefer_new)))
    return master.select(*MASTER_COLUMNS)


SECURITY_MASTER_SQL = rf"""
WITH b AS (SELECT symbol, count(*) AS bars, CAST(timezone('America/New_York', min(ts)) AS DATE) AS first_bar,
                  CAST(timezone('America/New_York', max(ts)) AS DATE) AS last_bar FROM ({REFRESH_EQUITY_BARS_SQL}) GROUP BY symbol),
i AS (SELECT symbol, list_sort(list(DISTINCT index_code)) AS indexes FROM ({REBUILD_MEMBERSHIP_SQL}) GROUP BY symbol),
h AS ({PARSE_HOLDINGS_SQL}),
e AS ({APPEND_EVENTS_SQL}),
everyone AS (
  SELECT symbol FROM b UNION SELECT symbol FROM i
  UNION SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) FROM watchlist WHERE asset_type = 'equity'
  UNION SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) FROM symbol_meta),
valid AS (SELECT symbol FROM everyone WHERE regexp_full_match(symbol, '[A-Z.]{{1,6}}')),
r AS (WITH watchlist AS (SELECT symbol, 'equity' AS asset_type FROM valid) SELECT * FROM ({REGISTER_EQUITY_SYMBOLS_SQL}))
SELECT r.symbol,
  coalesce(r.name, (SELECT name FROM h WHERE h.symbol = r.symbol AND name IS NOT NULL ORDER BY as_of_date DESC, index_code LIMIT 1),
           (SELECT company_name FROM e WHERE e.symbol = r.symbol AND company_name IS NOT NULL ORDER BY effective_date DESC, change_id DESC LIMIT 1)) AS name,
  coalesce((SELECT sector FROM h WHERE h.symbol = r.symbol AND sector IS NOT NULL ORDER BY as_of_date DESC, index_code LIMIT 1),
           (SELECT sector FROM e WHERE e.symbol = r.symbol AND sector IS NOT NULL ORDER BY effective_date DESC, change_id DESC LIMIT 1)) AS sector,
  r.exchange, r.currency, coalesce(i.indexes, []) AS indexes, coalesce(b.bars, 0) AS bars, b.first_bar, b.last_bar
FROM r LEFT JOIN i ON i.symbol = r.symbol LEFT JOIN b ON b.symbol = r.symbol
"""
