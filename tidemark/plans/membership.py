"""Membership jobs: holdings, event log, interval rebuild, snapshots, as-of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import NEW_YORK, is_ticker, local_date
from tidemark.operators import membership as M
from tidemark.operators.merge import first_by
from tidemark.plans.common import as_date, landed, log, warehouse
from tidemark.plans.prices import REFRESH_EQUITY_BARS_SQL, equity_bars
from tidemark.session import cut_lineage, discard
from tidemark.sources.landed import one_feed
from tidemark.tables import CHANGE_LOG, CONSTITUENTS, CONSTITUENTS_BEFORE, HOLDINGS, SNAPSHOTS, SNAPSHOTS_BEFORE, SOURCES, UNIVERSE

INTERVAL_COLUMNS = [
    "index_code",
    "symbol",
    "start_date",
    "end_date",
    "added_change_id",
    "removed_change_id",
    "company_name",
    "sector",
]


# -- holdings ----------------------------------------------------------------

def parse_holdings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One clean member row per (index, snapshot date, symbol)."""
    return M.parse_holdings(landed(spark, landed_dir).holdings_feed)


PARSE_HOLDINGS_SQL = r"""
WITH c AS (
  SELECT index_code, as_of_date,
         upper(regexp_replace(holding_ticker, '^\s+|\s+$', '', 'g')) AS symbol,
         upper(regexp_replace(fund_ticker, '^\s+|\s+$', '', 'g')) AS fund,
         nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS name,
         nullif(regexp_replace(sector, '^\s+|\s+$', '', 'g'), '') AS sector,
         weight, ord
  FROM holdings_feed
), k AS (
  SELECT *, row_number() OVER (PARTITION BY index_code, as_of_date, symbol ORDER BY ord) AS rn
  FROM c WHERE regexp_full_match(symbol, '[A-Z.]{1,6}') AND symbol IS DISTINCT FROM fund
)
SELECT index_code, as_of_date, symbol, name, sector, weight FROM k WHERE rn = 1
"""


def snapshot_asof(spark: SparkSession, landed_dir: str, d="2024-06-28") -> DataFrame:
    """Members of the latest snapshot on or before ``d``, per index (ungated)."""
    members = M.parse_holdings(landed(spark, landed_dir).holdings_feed)
    return M.snapshot_asof(members, as_date(d)).select("index_code", "as_of_date", "symbol", "name", "sector")


SNAPSHOT_ASOF_SQL = f"""
WITH m AS ({PARSE_HOLDINGS_SQL}),
l AS (SELECT index_code, max(as_of_date) AS d FROM m WHERE as_of_date <= DATE '2024-06-28' GROUP BY index_code)
SELECT m.index_code, m.as_of_date, m.symbol, m.name, m.sector
FROM m JOIN l ON m.index_code = l.index_code AND m.as_of_date = l.d
"""


def gate_snapshots(spark: SparkSession, landed_dir: str, min_size: int = 80, ratio: float = 0.6) -> DataFrame:
    """Accept or reject every holdings snapshot by its size."""
    members = M.parse_holdings(landed(spark, landed_dir).holdings_feed)
    return M.gate_snapshots(M.snapshot_sizes(members), min_size, ratio).select(
        "index_code", "as_of_date", "size", "prev_size", "accepted"
    )


def gate_snapshots_sql(min_size: int = 80, ratio: float = 0.6) -> str:
    """Reference SQL of the gate: a recursive fold per index in date order,
    carrying the last accepted size."""
    return f"""
WITH RECURSIVE m AS ({PARSE_HOLDINGS_SQL}),
s AS (SELECT index_code, as_of_date, count(DISTINCT symbol) AS size,
             row_number() OVER (PARTITION BY index_code ORDER BY as_of_date) AS rn
      FROM m GROUP BY index_code, as_of_date),
r AS (
  SELECT index_code, rn, as_of_date, size, CAST(NULL AS BIGINT) AS prev_size, size >= {min_size} AS accepted,
         CASE WHEN size >= {min_size} THEN size END AS last_ok
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.index_code, s.rn, s.as_of_date, s.size, r.last_ok,
         s.size >= {min_size} AND (r.last_ok IS NULL OR s.size >= floor({ratio} * r.last_ok)),
         CASE WHEN s.size >= {min_size} AND (r.last_ok IS NULL OR s.size >= floor({ratio} * r.last_ok))
              THEN s.size ELSE r.last_ok END
  FROM r JOIN s ON s.index_code = r.index_code AND s.rn = r.rn + 1)
SELECT index_code, as_of_date, size, prev_size, accepted FROM r
"""


GATE_SNAPSHOTS_SQL = gate_snapshots_sql()


def snapshot_diffs(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Symbols added, removed and continued per snapshot against the previous one."""
    members = M.parse_holdings(landed(spark, landed_dir).holdings_feed)
    return M.diff_snapshots(members)


SNAPSHOT_DIFFS_SQL = f"""
WITH m AS ({PARSE_HOLDINGS_SQL}),
d AS (SELECT index_code, as_of_date, lag(as_of_date) OVER (PARTITION BY index_code ORDER BY as_of_date) AS prev_date
      FROM (SELECT DISTINCT index_code, as_of_date FROM m)),
cur AS (SELECT d.index_code, d.as_of_date, d.prev_date, m.symbol FROM d JOIN m USING (index_code, as_of_date)),
prv AS (SELECT d.index_code, d.as_of_date, d.prev_date, m.symbol FROM d JOIN m
        ON m.index_code = d.index_code AND m.as_of_date = d.prev_date)
SELECT coalesce(c.index_code, p.index_code) AS index_code, coalesce(c.as_of_date, p.as_of_date) AS as_of_date,
       coalesce(c.prev_date, p.prev_date) AS prev_date, coalesce(c.symbol, p.symbol) AS symbol,
       CASE WHEN p.symbol IS NULL THEN 'added' WHEN c.symbol IS NULL THEN 'removed' ELSE 'continued' END AS status
FROM cur c FULL OUTER JOIN prv p ON c.index_code = p.index_code AND c.as_of_date = p.as_of_date AND c.symbol = p.symbol
"""


# -- event log -----------------------------------------------------------------

def _append_events(wh, log_rows: DataFrame) -> DataFrame:
    """Append events whose hash is not stored yet; returns the appended rows."""
    return wh.insert_missing(CHANGE_LOG, log_rows, ["event_hash"])


def append_events(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Append landed change events to the event log once per content hash.

    Rerunning with the same input appends nothing.  Returns the event log.
    """
    wh = warehouse(spark, warehouse_root, "append_events")
    new = M.event_log(landed(spark, landed_dir).change_events)
    appended = _append_events(wh, new)
    log.info("append_events: %d new events", appended.count())
    return wh.read(CHANGE_LOG).select(*M.EVENT_LOG_COLUMNS)


_CLEAN_EVENTS_SQL = r"""
SELECT *, sha256(concat_ws('|', coalesce(index_code, ''), coalesce(action, ''), coalesce(symbol, ''),
                                coalesce(company_name, ''), coalesce(strftime(effective_date, '%Y-%m-%d'), ''),
                                coalesce(source_url, ''))) AS event_hash
FROM (
  SELECT event_seq, index_code, action,
         nullif(company_name, '') AS company_name,
         nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol,
         effective_date, coalesce(effective_session, 'UNKNOWN') AS effective_session,
         announcement_date, source_url, source_title, source_type,
         nullif(notes, '') AS notes, nullif(sector, '') AS sector
  FROM change_events)
"""

APPEND_EVENTS_SQL = f"""
SELECT event_seq AS change_id, event_hash, index_code, action, symbol, company_name, sector, effective_date,
       effective_session, announcement_date, source_url, notes
FROM (SELECT *, row_number() OVER (PARTITION BY event_hash ORDER BY event_seq) AS rn FROM ({_CLEAN_EVENTS_SQL}))
WHERE rn = 1
"""


def assign_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stable 64-bit index ids and an arrival number per (index, symbol).

    The id is ``xxhash64`` of the index code: equal codes give equal ids on
    every run and machine, with no central sequence.
    """
    log_rows = M.event_log(landed(spark, landed_dir).change_events)
    seq = M.arrival_sequence(log_rows)
    return seq.select(
        "change_id", "index_code", F.xxhash64("index_code").alias("index_id"), "symbol", "seq_in_symbol"
    )


# -- interval replay and rebuild ---------------------------------------------

def event_intervals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Replay the deduplicated change events into intervals (empty seed)."""
    log_rows = M.event_log(landed(spark, landed_dir).change_events)
    return M.replay_intervals(log_rows)


EVENT_INTERVALS_BODY = f"""
ev AS (
  SELECT index_code, symbol, action, effective_date, change_id
  FROM ({APPEND_EVENTS_SQL}) WHERE symbol IS NOT NULL AND action IN ('ADD', 'REMOVE')
), seg AS (
  SELECT *, coalesce(sum(CASE WHEN action = 'REMOVE' THEN 1 ELSE 0 END) OVER (
           PARTITION BY index_code, symbol ORDER BY effective_date, change_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment
  FROM ev
), fa AS (
  SELECT index_code, symbol, segment, min(effective_date) FILTER (WHERE action = 'ADD') AS first_add
  FROM seg GROUP BY ALL
), agg AS (
  SELECT s.index_code, s.symbol, s.segment, f.first_add,
         max(s.change_id) FILTER (WHERE s.action = 'ADD' AND s.effective_date = f.first_add) AS added_change_id,
         max(s.effective_date) FILTER (WHERE s.action = 'REMOVE') AS end_date,
         max(s.change_id) FILTER (WHERE s.action = 'REMOVE') AS removed_change_id
  FROM seg s JOIN fa f USING (index_code, symbol, segment)
  GROUP BY ALL
), iv AS (
  SELECT index_code, symbol, coalesce(first_add, DATE '1900-01-01') AS start_date, end_date,
         added_change_id, removed_change_id FROM agg
)"""

EVENT_INTERVALS_SQL = f"""
WITH {EVENT_INTERVALS_BODY}
SELECT index_code, symbol, start_date, end_date, added_change_id, removed_change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY index_code, symbol, start_date, end_date
                               ORDER BY removed_change_id NULLS FIRST, added_change_id NULLS FIRST) AS rn FROM iv)
WHERE rn = 1
"""

REBUILD_MEMBERSHIP_SQL = f"""
WITH {EVENT_INTERVALS_BODY},
hm AS ({PARSE_HOLDINGS_SQL}),
seed AS (SELECT hm.* FROM hm JOIN (SELECT index_code, max(as_of_date) AS d FROM hm GROUP BY index_code) l
         ON hm.index_code = l.index_code AND hm.as_of_date = l.d),
quiet AS (SELECT index_code, symbol FROM seed
          WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.index_code = seed.index_code AND ev.symbol = seed.symbol)),
allv AS (SELECT * FROM iv UNION ALL
         SELECT index_code, symbol, DATE '1900-01-01', NULL, NULL, NULL FROM quiet),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index_code, symbol, start_date, end_date
                       ORDER BY removed_change_id NULLS FIRST, added_change_id NULLS FIRST) AS rn FROM allv) WHERE rn = 1)
SELECT b.index_code, b.symbol, b.start_date, b.end_date, b.added_change_id, b.removed_change_id,
       s.name AS company_name, s.sector
FROM best b LEFT JOIN seed s ON b.index_code = s.index_code AND b.symbol = s.symbol
"""


def rebuilt_intervals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The intervals a full rebuild produces, computed without writing."""
    lt = landed(spark, landed_dir)
    members = M.parse_holdings(lt.holdings_feed)
    log_rows = M.event_log(lt.change_events)
    return M.rebuild_intervals(log_rows, members)


def rebuild_membership(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Full membership rebuild per index.

    1. Seed: each index's newest holdings snapshot, appended to the snapshot
       table; event sources appended to the source table.
    2. Events with an unseen hash appended to the event log.
    3. The whole stored log of each rebuilt index replayed with the seed.
    4. The interval partitions of the rebuilt indexes replaced in one write;
       other indexes keep their intervals.
    """
    wh = warehouse(spark, warehouse_root, "rebuild_membership")
    lt = landed(spark, landed_dir)
    members = M.parse_holdings(lt.holdings_feed)
    seed = M.latest_snapshot(members)
    if seed.isEmpty():
        raise ValueError("rebuild_membership: the holdings give no seed snapshot for any index")

    wh.insert_missing(
        SNAPSHOTS,
        seed.select(
            "index_code", "as_of_date", "symbol", F.col("name").alias("company_name"), "sector", "weight",
            F.lit(True).alias("accepted"), F.lit(False).alias("late"),
        ),
    )
    raw = lt.change_events
    append_with_sources(wh, raw)

    indexes = seed.select("index_code").union(raw.select("index_code")).distinct()
    stored_log = wh.read(CHANGE_LOG).join(indexes, "index_code", "left_semi")
    intervals = M.rebuild_intervals(stored_log, seed.join(indexes, "index_code", "left_semi"))
    return replace_intervals(wh, intervals, indexes).select(*INTERVAL_COLUMNS)


def append_with_sources(wh, events: DataFrame) -> None:
    """Append change events not logged yet, and first the sources that they name."""
    sources = first_by(
        events.select(F.col("source_url").alias("url"), "source_type", F.col("source_title").alias("title"), "event_seq"),
        ["url"],
        ["event_seq"],
    ).select(F.xxhash64("url").alias("source_id"), "url", "source_type", "title")
    wh.insert_missing(SOURCES, sources.withColumn("retrieved_at", F.current_timestamp()), ["url"])
    _append_events(wh, M.event_log(events).withColumn("source_id", F.xxhash64("source_url")))


def replace_intervals(wh, intervals: DataFrame, indexes: DataFrame) -> DataFrame:
    """Make ``intervals`` all that is stored of ``indexes``, in one write."""
    rebuilt = [tuple(r) for r in indexes.collect()]  # as many rows as there are indexes
    written = wh.overwrite(CONSTITUENTS, intervals, emptied=rebuilt)
    if wh.exists(HOLDINGS):  # a stream that follows their snapshots goes on from the new intervals
        wh.overwrite(HOLDINGS, wh.read(HOLDINGS).limit(0), emptied=rebuilt)
    return written


def stored_seed(wh) -> DataFrame:
    """Member rows of all accepted snapshots in the warehouse; a rebuild starts from each index's newest."""
    return wh.read(SNAPSHOTS).filter("accepted AND NOT late").withColumnRenamed("company_name", "name")


def membership_intervals(spark: SparkSession, landed_dir: str, warehouse_root: str | None) -> DataFrame:
    """Stored intervals when a warehouse is given, else a fresh rebuild."""
    if warehouse_root:
        from tidemark.storage import Warehouse

        return Warehouse(spark, warehouse_root).read(CONSTITUENTS)
    return rebuilt_intervals(spark, landed_dir)


def members_asof(
    spark: SparkSession, landed_dir: str, index_code: str = "TXC100", d="2020-06-30", warehouse_root: str | None = None
) -> DataFrame:
    """Members of one index on one date; overlaps repeat a symbol."""
    iv = membership_intervals(spark, landed_dir, warehouse_root)
    return M.members_asof(iv, index_code, as_date(d)).select("symbol", "sector", "company_name", "start_date")


MEMBERS_ASOF_SQL = f"""
SELECT symbol, sector, company_name, start_date FROM ({REBUILD_MEMBERSHIP_SQL})
WHERE index_code = 'TXC100' AND start_date <= DATE '2020-06-30'
  AND (end_date IS NULL OR DATE '2020-06-30' < end_date)
"""


def members_asof_sql(spark: SparkSession, landed_dir: str, index_code: str = "TXC100", d="2020-06-30") -> DataFrame:
    """SQL entry point: a view of the intervals and a table function
    ``members_asof(code, d DEFAULT current_date())`` registered in the session,
    then called with the given code and date."""
    iv = rebuilt_intervals(spark, landed_dir)
    iv.select("index_code", "symbol", "sector", "company_name", "start_date", "end_date").createOrReplaceTempView(
        "member_intervals"
    )
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION members_asof(code STRING, d DATE DEFAULT current_date())
        RETURNS TABLE (symbol STRING, sector STRING, company_name STRING, start_date DATE)
        RETURN SELECT symbol, sector, company_name, start_date
               FROM member_intervals
               WHERE index_code = members_asof.code
                 AND start_date <= members_asof.d
                 AND (end_date IS NULL OR members_asof.d < end_date)
               ORDER BY symbol
        """
    )
    return spark.sql("SELECT * FROM members_asof(:code, :d) ORDER BY symbol", args={"code": index_code, "d": as_date(d)})


def members_asof_many(
    spark: SparkSession, landed_dir: str, first: str = "2008-01", last: str = "2024-12", warehouse_root: str | None = None
) -> DataFrame:
    """Members of every index on every month end of a range."""
    iv = membership_intervals(spark, landed_dir, warehouse_root)
    ex = M.expand_month_ends(iv.select("index_code", "symbol", "start_date", "end_date"), first, last)
    return ex.groupBy("d", "index_code", "symbol").agg(F.count("*").alias("intervals"))


_MONTH_ENDS_SQL = """
SELECT last_day(m::DATE) AS d FROM generate_series(DATE '2008-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
"""

MEMBERS_ASOF_MANY_SQL = f"""
SELECT p.d, i.index_code, i.symbol, count(*) AS intervals
FROM ({REBUILD_MEMBERSHIP_SQL}) i JOIN ({_MONTH_ENDS_SQL}) p
  ON i.start_date <= p.d AND (i.end_date IS NULL OR p.d < i.end_date)
GROUP BY ALL
"""


def member_counts_monthly(
    spark: SparkSession, landed_dir: str, first: str = "2008-01", last: str = "2024-12", warehouse_root: str | None = None
) -> DataFrame:
    """Intervals and distinct members of each index at every month end."""
    iv = membership_intervals(spark, landed_dir, warehouse_root)
    ex = M.expand_month_ends(iv.select("index_code", "symbol", "start_date", "end_date"), first, last)
    return ex.groupBy("index_code", "d").agg(
        F.count("*").alias("intervals"), F.count_distinct("symbol").alias("symbols")
    )


MEMBER_COUNTS_MONTHLY_SQL = f"""
SELECT i.index_code, p.d, count(*) AS intervals, count(DISTINCT i.symbol) AS symbols
FROM ({REBUILD_MEMBERSHIP_SQL}) i JOIN ({_MONTH_ENDS_SQL}) p
  ON i.start_date <= p.d AND (i.end_date IS NULL OR p.d < i.end_date)
GROUP BY ALL
"""


def index_turnover(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Yearly additions (known starts) and removals (ends) per index."""
    iv = membership_intervals(spark, landed_dir, warehouse_root)
    adds = iv.filter(F.col("start_date") != F.lit(dt.date(1900, 1, 1))).select(
        "index_code", F.year("start_date").alias("year"), F.lit(1).alias("a"), F.lit(0).alias("r")
    )
    rems = iv.filter(F.col("end_date").isNotNull()).select(
        "index_code", F.year("end_date").alias("year"), F.lit(0).alias("a"), F.lit(1).alias("r")
    )
    return adds.unionByName(rems).groupBy("index_code", "year").agg(
        F.sum("a").cast("bigint").alias("added"), F.sum("r").cast("bigint").alias("removed")
    )


INDEX_TURNOVER_SQL = f"""
WITH i AS ({REBUILD_MEMBERSHIP_SQL}),
e AS (SELECT index_code, year(start_date)::INTEGER AS year, 1 AS a, 0 AS r FROM i WHERE start_date <> DATE '1900-01-01'
      UNION ALL SELECT index_code, year(end_date)::INTEGER, 0, 1 FROM i WHERE end_date IS NOT NULL)
SELECT index_code, year, sum(a)::BIGINT AS added, sum(r)::BIGINT AS removed FROM e GROUP BY ALL
"""


def all_time_members(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every symbol ever in each index, with its first start and interval count."""
    iv = membership_intervals(spark, landed_dir, warehouse_root)
    return iv.groupBy("index_code", "symbol").agg(
        F.min("start_date").alias("first_start"), F.count("*").alias("intervals")
    )


ALL_TIME_MEMBERS_SQL = f"""
SELECT index_code, symbol, min(start_date) AS first_start, count(*) AS intervals
FROM ({REBUILD_MEMBERSHIP_SQL}) GROUP BY ALL
"""


def interval_mismatches(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Seed members left without an open interval, and open members missing
    from the seed."""
    lt = landed(spark, landed_dir)
    members = cut_lineage(M.latest_snapshot(M.parse_holdings(lt.holdings_feed)))
    seed = members.select("index_code", "symbol").distinct()
    iv = M.rebuild_intervals(M.event_log(lt.change_events), members)
    open_syms = cut_lineage(iv.filter(F.col("end_date").isNull()).select("index_code", "symbol").distinct())
    a = seed.join(open_syms, ["index_code", "symbol"], "left_anti").withColumn("kind", F.lit("seed_not_open"))
    b = open_syms.join(seed, ["index_code", "symbol"], "left_anti").withColumn("kind", F.lit("open_not_in_seed"))
    return a.unionByName(b)


INTERVAL_MISMATCHES_SQL = f"""
WITH i AS ({REBUILD_MEMBERSHIP_SQL}),
hm AS ({PARSE_HOLDINGS_SQL}),
seed AS (SELECT DISTINCT hm.index_code, hm.symbol FROM hm
         JOIN (SELECT index_code, max(as_of_date) AS d FROM hm GROUP BY index_code) l
         ON hm.index_code = l.index_code AND hm.as_of_date = l.d),
op AS (SELECT DISTINCT index_code, symbol FROM i WHERE end_date IS NULL)
SELECT index_code, symbol, 'seed_not_open' AS kind FROM seed
WHERE NOT EXISTS (SELECT 1 FROM op WHERE op.index_code = seed.index_code AND op.symbol = seed.symbol)
UNION ALL
SELECT index_code, symbol, 'open_not_in_seed' FROM op
WHERE NOT EXISTS (SELECT 1 FROM seed WHERE op.index_code = seed.index_code AND op.symbol = seed.symbol)
"""


def approx_member_counts(
    spark: SparkSession, landed_dir: str, first_year: int = 2008, last_year: int = 2024, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct members of each index per year (HyperLogLog++).

    Each interval is expanded only to the years it overlaps, then the
    sketch merges map-side, so no per-index set of symbols is ever built.
    """
    iv = rebuilt_intervals(spark, landed_dir)
    ex = M.expand_years(iv.select("index_code", "symbol", "start_date", "end_date"), first_year, last_year)
    return ex.groupBy("index_code", F.col("year").cast("int").alias("year")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("members")
    )


def member_universe(
    intervals: DataFrame, index_code: str, d: dt.date | None
) -> DataFrame:
    """Valid, distinct symbols of one index, as of ``d`` or ever."""
    iv = intervals.filter(F.col("index_code") == index_code)
    if d is not None:
        iv = iv.filter(M.active_on(F.lit(d)))
    syms = iv.select(F.upper("symbol").alias("symbol")).filter(is_ticker("symbol")).distinct()
    return syms


def build_universe(
    spark: SparkSession,
    landed_dir: str,
    index_code: str = "TXC100",
    d=None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Symbol list of an index (as of a date, or ever), written to the universe
    table in place of the index's former list and returned sorted."""
    wh = warehouse(spark, warehouse_root, "build_universe")
    iv = rebuilt_intervals(spark, landed_dir)
    d = as_date(d)
    uni = member_universe(iv, index_code, d).select(
        F.lit(index_code).alias("index_code"),
        F.lit(d).cast("date").alias("asof"),
        "symbol",
        F.lit("equity").alias("asset_type"),
    )
    written = wh.overwrite(UNIVERSE, uni, emptied=[(index_code,)])
    return written.select("symbol", "asset_type").orderBy("symbol")


BUILD_UNIVERSE_SQL = f"""
SELECT DISTINCT upper(symbol) AS symbol, 'equity' AS asset_type FROM ({REBUILD_MEMBERSHIP_SQL})
WHERE index_code = 'TXC100' AND regexp_full_match(upper(symbol), '[A-Z.]{{1,6}}')
ORDER BY symbol
"""


def on_member_days(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """``rows`` (symbol, trade_date and others) on the days that their symbol
    belonged to each index, with the ``index_code``.

    The intervals of each (index, symbol) are first packed into disjoint
    islands, so the containment join never repeats a row and needs no
    distinct afterwards.  The join is an equi join on symbol with the date
    range as a residual condition: the packed intervals are small (a few per
    index and symbol) and adaptive execution broadcasts them when their
    measured size allows; otherwise the skew handling of the sort-merge join
    splits a hot symbol's rows across tasks.
    """
    islands = M.pack_intervals(intervals).withColumnRenamed("symbol", "member")
    belongs = (F.col("start_date") <= F.col("trade_date")) & (F.col("end_date").isNull() | (F.col("trade_date") < F.col("end_date")))
    return rows.join(islands, (F.col("symbol") == F.col("member")) & belongs).select("index_code", *rows.columns)


def member_bar_panel(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Survivorship-free price panel: every stored equity bar of a symbol on
    the New York trade dates it belonged to each index."""
    bars = equity_bars(spark, landed_dir, warehouse_root).select(
        "symbol", local_date("ts", NEW_YORK).alias("trade_date"), "close", "adj_close"
    )
    return on_member_days(bars, membership_intervals(spark, landed_dir, warehouse_root))


def _member_bar_panel_sql() -> str:
    return f"""
WITH b AS ({REFRESH_EQUITY_BARS_SQL}),
i AS ({REBUILD_MEMBERSHIP_SQL})
SELECT DISTINCT i.index_code, b.symbol, CAST(timezone('America/New_York', b.ts) AS DATE) AS trade_date,
       b.close, b.adj_close
FROM b JOIN i ON b.symbol = i.symbol
 AND i.start_date <= CAST(timezone('America/New_York', b.ts) AS DATE)
 AND (i.end_date IS NULL OR CAST(timezone('America/New_York', b.ts) AS DATE) < i.end_date)
"""


def member_coverage(
    spark: SparkSession, landed_dir: str, first: str = "2008-01", last: str = "2024-12", warehouse_root: str | None = None
) -> DataFrame:
    """Price coverage of each index's universe at every month end.

    Members on month end ``d`` are the distinct symbols of intervals that
    contain ``d``; a member is covered when the equity bar table holds a bar
    of it with a New York trade date in the same month, on or before ``d``.
    Reports members, covered and uncovered counts, so gaps in the price
    load of a survivorship-free universe show up per index and month.

    Bars are reduced to one row per (symbol, month) before the join, so the
    join input does not grow with bars per month and a hot symbol adds one
    row per month; members are the month-end expansion of the intervals.
    """
    iv = membership_intervals(spark, landed_dir, warehouse_root)
    members = M.expand_month_ends(iv.select("index_code", "symbol", "start_date", "end_date"), first, last).select(
        "index_code", "symbol", "d"
    ).distinct()
    day = local_date("ts", NEW_YORK)
    months = equity_bars(spark, landed_dir, warehouse_root).select(
        "symbol", F.last_day(day).alias("d"), F.lit(True).alias("has_bar")
    ).distinct()
    j = members.join(months, ["symbol", "d"], "left")
    return j.groupBy("index_code", "d").agg(
        F.count("*").alias("members"),
        F.count("has_bar").alias("covered"),
        F.count_if(F.col("has_bar").isNull()).alias("uncovered"),
    )


def _member_coverage_sql() -> str:
    return f"""
WITH i AS ({REBUILD_MEMBERSHIP_SQL}),
p AS ({_MONTH_ENDS_SQL}),
m AS (SELECT DISTINCT i.index_code, i.symbol, p.d FROM i JOIN p
      ON i.start_date <= p.d AND (i.end_date IS NULL OR p.d < i.end_date)),
b AS (SELECT DISTINCT symbol, last_day(CAST(timezone('America/New_York', ts) AS DATE)) AS d
      FROM ({REFRESH_EQUITY_BARS_SQL}))
SELECT m.index_code, m.d, count(*) AS members, count(b.symbol) AS covered,
       count(*) - count(b.symbol) AS uncovered
FROM m LEFT JOIN b ON m.symbol = b.symbol AND m.d = b.d
GROUP BY ALL
"""


# -- snapshots applied to intervals -------------------------------------------

def next_state(
    members: DataFrame, stored: DataFrame, intervals: DataFrame, min_size: int, ratio: float, late: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What snapshots change in a stored state.

    ``members`` are parsed snapshot rows, ``stored`` the snapshot rows and
    ``intervals`` the membership intervals there are.  Snapshots of a stored
    date are ignored.  Those older than the last applied one, and those that
    ``late`` lists as (index_code, as_of_date), are flagged and never applied.

    Returns the new snapshot rows with their verdicts, all intervals of the
    indexes that an accepted snapshot touches, and the changed intervals.
    Other indexes have no rows in the last two, so their intervals can stay.
    """
    date = ["index_code", "as_of_date"]
    applied = stored.filter(F.col("accepted") & ~F.col("late"))
    last_applied = applied.groupBy("index_code").agg(F.max("as_of_date").alias("last_date"))
    members = members.join(stored.select(*date).distinct(), date, "left_anti")
    stale = members.join(last_applied, "index_code").filter(F.col("as_of_date") <= F.col("last_date"))
    late_pairs = stale.select(*date).distinct()
    if late is not None:
        late_pairs = late_pairs.unionByName(late.select(*date)).distinct()
    # staged, as all that follows reads them several times
    fresh = cut_lineage(members.join(late_pairs, date, "left_anti"))
    last_rows = cut_lineage(applied.join(last_applied.withColumnRenamed("last_date", "as_of_date"), date, "left_semi"))
    prior_sizes = last_rows.groupBy("index_code").agg(F.count_distinct("symbol").alias("size"))
    verdict = cut_lineage(M.gate_snapshots(M.snapshot_sizes(fresh), min_size, ratio, prior=prior_sizes))
    flagged = (
        members.join(verdict.select(*date, "accepted"), date, "left")
        .join(late_pairs.withColumn("late", F.lit(True)), date, "left")
        .select(
            *date, "symbol", F.col("name").alias("company_name"), "sector", "weight",
            F.coalesce("accepted", F.lit(False)).alias("accepted"),
            F.coalesce("late", F.lit(False)).alias("late"),
        )
    )

    previous = last_rows.select(*date, "symbol", F.col("company_name").alias("name"), "sector")
    stored_open = intervals.filter(F.col("end_date").isNull())
    accepted = verdict.filter("accepted").select(*date)
    # materialised, as the caller writes the tables that it derives from
    changes = cut_lineage(M.apply_snapshots(fresh, accepted, stored_open=stored_open, previous=previous))
    # stored open rows continued by a run are replaced by their updated version
    row = ["index_code", "symbol", "start_date"]
    carried = changes.select(*row).join(stored_open.select(*row), row, "left_semi")
    kept = (
        intervals.join(changes.select("index_code").distinct(), "index_code", "left_semi")
        .join(carried.withColumn("_carried", F.lit(True)), row, "left")
        .filter(F.col("_carried").isNull() | F.col("end_date").isNotNull())
        .drop("_carried")
    )
    return cut_lineage(flagged), kept.unionByName(changes.drop("change"), allowMissingColumns=True), changes


def apply_snapshot_rows(wh, members: DataFrame, min_size: int = 80, ratio: float = 0.6) -> dict:
    """Gate new snapshots, store them, and apply the accepted ones to the
    interval table of the warehouse.  Returns the opened, closed and
    continued counts."""
    flagged, intervals, changes = next_state(members, wh.read(SNAPSHOTS), wh.read(CONSTITUENTS), min_size, ratio)
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    wh.append(SNAPSHOTS, flagged)
    wh.overwrite(CONSTITUENTS, intervals)
    discard(flagged, changes)
    log.info("apply_snapshots: %s", counts)
    return counts


def follow_snapshots(wh, members: DataFrame, late: DataFrame, indexes: list[tuple], min_size: int, ratio: float) -> None:
    """Store all snapshots of ``indexes`` with their verdicts, and the
    intervals that follow when those in time and accepted are applied to the
    state that these indexes had in the tables before they were followed.

    ``members`` holds every snapshot row of these indexes that arrived since.
    """
    followed = members.select("index_code").distinct()
    snapshots, intervals = (wh.read(spec).join(followed, "index_code", "left_semi") for spec in (SNAPSHOTS_BEFORE, CONSTITUENTS_BEFORE))
    flagged, changed, changes = next_state(members, snapshots, intervals, min_size, ratio, late)
    untouched = intervals.join(changes.select("index_code").distinct(), "index_code", "left_anti")
    wh.overwrite(SNAPSHOTS, snapshots.unionByName(flagged, allowMissingColumns=True), emptied=indexes)
    wh.overwrite(CONSTITUENTS, changed.unionByName(untouched), emptied=indexes)
    discard(flagged, changes)


def apply_snapshots(
    spark: SparkSession, landed_dir: str, min_size: int = 80, ratio: float = 0.6, warehouse_root: str | None = None
) -> DataFrame:
    """Maintain membership intervals from all landed holdings snapshots, in
    date order, after the size gate.  Rerunning changes nothing."""
    wh = warehouse(spark, warehouse_root, "apply_snapshots")
    wh.ensure(SNAPSHOTS)
    wh.ensure(CONSTITUENTS)
    lt = landed(spark, landed_dir)
    apply_snapshot_rows(wh, M.parse_holdings(one_feed(lt.holdings_feed, lt.holdings_full)), min_size, ratio)
    return wh.read(CONSTITUENTS).select(
        "index_code", "symbol", "start_date", "end_date", "company_name", "sector", "last_verified_asof"
    )


MEMBER_BAR_PANEL_SQL = _member_bar_panel_sql()

MEMBER_COVERAGE_SQL = _member_coverage_sql()
