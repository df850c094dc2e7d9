"""Quality reports over landed membership inputs and rebuild results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import clean_symbol, is_ticker
from tidemark.functions.text import strip_ws
from tidemark.operators import membership as M
from tidemark.operators import quality as Q
from tidemark.plans.common import landed
from tidemark.session import cut_lineage
from tidemark.tables import CHANGE_ACTIONS, EFFECTIVE_SESSIONS, SOURCE_TYPES


def check_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Violations of required-field, enum and ticker rules, per rule."""
    lt = landed(spark, landed_dir)
    ev = lt.change_events
    sym = strip_ws("symbol")
    ev_rules = {
        "action_enum": ~F.coalesce(F.col("action").isin(*CHANGE_ACTIONS), F.lit(False)),
        "session_enum": F.col("effective_session").isNotNull() & ~F.col("effective_session").isin(*EFFECTIVE_SESSIONS),
        "source_type_enum": F.col("source_type").isNotNull() & ~F.col("source_type").isin(*SOURCE_TYPES),
        "symbol_required": F.col("action").isin("ADD", "REMOVE") & (F.col("symbol").isNull() | (F.length(sym) == 0)),
        "date_required": F.col("effective_date").isNull(),
    }
    h = lt.holdings_feed
    ticker = clean_symbol("holding_ticker")
    h_rules = {
        "ticker_invalid": ~is_ticker(ticker),
        "fund_line": ticker == F.upper(strip_ws("fund_ticker")),
    }
    return Q.count_rule_violations(ev, "change_events", ev_rules).unionByName(
        Q.count_rule_violations(h, "holdings_feed", h_rules)
    )


CHECK_ROWS_SQL = r"""
WITH e AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE action IS NULL OR action NOT IN ('ADD','REMOVE','RENAME','TRANSFER','OTHER')) AS action_enum,
  count(*) FILTER (WHERE effective_session IS NOT NULL AND effective_session NOT IN ('PRIOR_TO_OPEN','AFTER_CLOSE','INTRADAY','UNKNOWN')) AS session_enum,
  count(*) FILTER (WHERE source_type IS NOT NULL AND source_type NOT IN ('WIKIPEDIA','PRESS_RELEASE','ETF','MANUAL')) AS source_type_enum,
  count(*) FILTER (WHERE action IN ('ADD','REMOVE') AND (symbol IS NULL OR regexp_replace(symbol, '^\s+|\s+$', '', 'g') = '')) AS symbol_required,
  count(*) FILTER (WHERE effective_date IS NULL) AS date_required FROM change_events),
h AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(upper(nullif(regexp_replace(holding_ticker, '^\s+|\s+$', '', 'g'), '')), '[A-Z.]{1,6}'), false)) AS ticker_invalid,
  count(*) FILTER (WHERE upper(nullif(regexp_replace(holding_ticker, '^\s+|\s+$', '', 'g'), '')) = upper(regexp_replace(fund_ticker, '^\s+|\s+$', '', 'g'))) AS fund_line
  FROM holdings_feed)
SELECT 'change_events' AS table_name, 'action_enum' AS rule, n AS rows, action_enum AS violations FROM e
UNION ALL SELECT 'change_events', 'session_enum', n, session_enum FROM e
UNION ALL SELECT 'change_events', 'source_type_enum', n, source_type_enum FROM e
UNION ALL SELECT 'change_events', 'symbol_required', n, symbol_required FROM e
UNION ALL SELECT 'change_events', 'date_required', n, date_required FROM e
UNION ALL SELECT 'holdings_feed', 'ticker_invalid', n, ticker_invalid FROM h
UNION ALL SELECT 'holdings_feed', 'fund_line', n, fund_line FROM h
"""


def check_unique(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Natural keys occurring more than once in holdings, events and pages."""
    lt = landed(spark, landed_dir)
    h = lt.holdings_feed.select(
        "index_code", "as_of_date", clean_symbol("holding_ticker").alias("symbol"),
        F.upper(strip_ws("fund_ticker")).alias("fund"),
    ).filter(is_ticker("symbol") & ~F.col("symbol").eqNullSafe(F.col("fund")))
    holdings = Q.duplicate_keys(
        h, "holdings_symbol", [F.col("index_code"), F.date_format("as_of_date", "yyyy-MM-dd"), F.col("symbol")]
    )
    events = Q.duplicate_keys(M.clean_events(lt.change_events), "event_hash", [F.col("event_hash")])
    pages = Q.duplicate_keys(lt.news_pages, "source_url", [F.col("url")])
    return holdings.unionByName(events).unionByName(pages)


def load_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per-index counts of a membership rebuild."""
    lt = landed(spark, landed_dir)
    raw = lt.change_events
    members = M.parse_holdings(lt.holdings_feed)
    # staged, as several counts read them
    seed, log_rows = cut_lineage(M.latest_snapshot(members)), cut_lineage(M.event_log(raw))
    iv = cut_lineage(M.rebuild_intervals(log_rows, seed))

    ev = raw.groupBy("index_code").agg(F.count("*").alias("events"))
    kept = log_rows.groupBy("index_code").agg(
        F.count("*").alias("unique_events"),
        F.count_if(F.col("symbol").isNull() | ~F.col("action").isin("ADD", "REMOVE")).alias("ignored"),
    )
    sd = seed.groupBy("index_code").agg(F.count_distinct("symbol").alias("seed"))
    ivc = iv.groupBy("index_code").agg(
        F.count("*").alias("intervals"),
        F.count_if(F.col("end_date").isNull()).alias("open_intervals"),
        F.count_if(F.col("start_date") == F.lit("1900-01-01").cast("date")).alias("unknown_start"),
    )
    codes = ivc.select("index_code").union(ev.select("index_code")).distinct()
    out = codes.join(ev, "index_code", "left").join(kept, "index_code", "left").join(sd, "index_code", "left").join(
        ivc, "index_code", "left"
    )
    cols = ["events", "unique_events", "ignored", "seed", "intervals", "open_intervals", "unknown_start"]
    return out.select("index_code", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _sql():
    from tidemark.plans import membership as PM

    unique = rf"""
WITH h AS (SELECT index_code, as_of_date, upper(nullif(regexp_replace(holding_ticker, '^\s+|\s+$', '', 'g'), '')) AS symbol,
                  upper(regexp_replace(fund_ticker, '^\s+|\s+$', '', 'g')) AS fund FROM holdings_feed),
k AS (SELECT 'holdings_symbol' AS check_name, concat_ws('|', index_code, strftime(as_of_date, '%Y-%m-%d'), symbol) AS key_text
      FROM h WHERE regexp_full_match(symbol, '[A-Z.]{{1,6}}') AND symbol IS DISTINCT FROM fund
      UNION ALL SELECT 'event_hash', event_hash FROM ({PM._CLEAN_EVENTS_SQL})
      UNION ALL SELECT 'source_url', url FROM news_pages)
SELECT check_name, key_text, count(*) AS rows FROM k GROUP BY ALL HAVING count(*) > 1
"""
    counts = f"""
WITH iv AS ({PM.REBUILD_MEMBERSHIP_SQL}),
lg AS ({PM.APPEND_EVENTS_SQL}),
hm AS ({PM.PARSE_HOLDINGS_SQL}),
seed AS (SELECT hm.index_code, count(DISTINCT hm.symbol) AS seed FROM hm
         JOIN (SELECT index_code, max(as_of_date) AS d FROM hm GROUP BY index_code) l
         ON hm.index_code = l.index_code AND hm.as_of_date = l.d GROUP BY hm.index_code),
codes AS (SELECT index_code FROM iv UNION SELECT index_code FROM change_events),
e AS (SELECT index_code, count(*) AS events FROM change_events GROUP BY ALL),
k AS (SELECT index_code, count(*) AS unique_events,
             count(*) FILTER (WHERE symbol IS NULL OR action NOT IN ('ADD', 'REMOVE')) AS ignored FROM lg GROUP BY ALL),
c AS (SELECT index_code, count(*) AS intervals, count(*) FILTER (WHERE end_date IS NULL) AS open_intervals,
             count(*) FILTER (WHERE start_date = DATE '1900-01-01') AS unknown_start FROM iv GROUP BY ALL)
SELECT codes.index_code, coalesce(events, 0) AS events, coalesce(unique_events, 0) AS unique_events,
       coalesce(ignored, 0) AS ignored, coalesce(seed, 0) AS seed, coalesce(intervals, 0) AS intervals,
       coalesce(open_intervals, 0) AS open_intervals, coalesce(unknown_start, 0) AS unknown_start
FROM codes LEFT JOIN e USING (index_code) LEFT JOIN k USING (index_code) LEFT JOIN seed USING (index_code)
LEFT JOIN c USING (index_code)
"""
    return unique, counts


CHECK_UNIQUE_SQL, LOAD_COUNTS_SQL = _sql()
