"""Price jobs: equity and crypto bar loads, registrations and bar reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators import calendars as C
from tidemark.operators import prices as P
from tidemark.operators.merge import last_by
from tidemark.plans.common import as_date, landed, log, warehouse
from tidemark.session import cut_lineage, discard
from tidemark.sources.landed import one_feed
from tidemark.storage import Warehouse
from tidemark.tables import CRYPTO, CRYPTO_BARS, EQUITIES, EQUITY_BARS, PRIMARY_SYMBOLS

# -- stored bar tables ------------------------------------------------------------


def read_equity_bars(wh: Warehouse) -> DataFrame:
    """Stored equity bars.  Fallback rows of a symbol that has since received
    primary landings are superseded and never returned."""
    bars = wh.read(EQUITY_BARS)
    registry = wh.read(PRIMARY_SYMBOLS).select("symbol")
    fallback = bars.filter(F.col("source") == "fallback").join(registry, "symbol", "left_anti")
    return bars.filter(F.col("source") == "primary").unionByName(fallback)


def merge_equity_bars(wh: Warehouse, bar_feed: DataFrame, bar_fallback: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge newly landed equity bars into the stored table.

    * Source choice per symbol over everything ever landed: symbols in the
      primary registry or in the new primary rows take no fallback rows, and
      their stored fallback rows are dropped.
    * The landed rows are parsed and the source chosen once; the staged rows
      feed the merge, the registry update and the coverage report, so the
      landed files are read and cleaned a single time.
    * Per (symbol, ts) the latest landing wins, NULL measures included, so
      a replayed or repeated landing changes nothing.
    * Only the year partitions touched by new rows (or holding superseded
      fallback rows) are read and rewritten.
    """
    registry = wh.read(PRIMARY_SYMBOLS).select("symbol")
    chosen = cut_lineage(P.choose_source(P.primary_bars(bar_feed), P.fallback_bars(bar_fallback), registry))
    new_primary_syms = P.primary_symbols(chosen.filter(F.col("source") == "primary"))
    _report_uncovered(chosen, calendar)

    new_rows = P.clean_aligned(chosen, calendar).drop("trade_date")
    new_rows = new_rows.withColumn("year", F.year(utc_date("ts")))
    if wh.exists(EQUITY_BARS):
        all_primary = registry.unionByName(new_primary_syms).distinct()
        stored = wh.read(EQUITY_BARS)
        superseded = stored.filter(F.col("source") == "fallback").join(new_primary_syms, "symbol", "left_semi")
        touched = new_rows.select("year").unionByName(superseded.select("year")).distinct()
        # the semi join prunes year partitions at run time; bars of a session
        # without a closing instant sit in the NULL partition, always merged
        old = stored.join(touched, "year", "left_semi").unionByName(stored.filter(F.col("year").isNull()))
        old = old.filter(F.col("source") == "primary").unionByName(
            old.filter(F.col("source") == "fallback").join(all_primary, "symbol", "left_anti")
        )
        merged = P.latest_landing(old.unionByName(new_rows))
        emptied = [tuple(r) for r in superseded.select("year").distinct().collect()]  # years
    else:
        merged, emptied = P.latest_landing(new_rows), []
    written = wh.overwrite(EQUITY_BARS, merged, emptied=emptied)
    wh.insert_missing(PRIMARY_SYMBOLS, new_primary_syms)
    discard(chosen)
    return written


def _report_uncovered(chosen: DataFrame, calendar: DataFrame) -> int:
    """Count and log chosen rows dated outside the calendar's coverage,
    which the close alignment would otherwise drop silently."""
    outside = chosen.filter(C.outside_coverage("trade_date", C.coverage_bounds(calendar)))
    n = outside.count()
    if n:
        log.warning("equity bars: %d landed rows are dated outside the calendar", n)
    return n


def merge_crypto_bars(wh: Warehouse, crypto_feed: DataFrame) -> DataFrame:
    """Merge newly landed crypto payloads; per (symbol, date) the latest
    landing wins, then the later list position."""
    new_rows = P.crypto_bars(crypto_feed).withColumn("year", F.year("date"))
    old = wh.stored_in_partitions(CRYPTO_BARS, new_rows)
    merged = P.latest_crypto(old.unionByName(new_rows))
    return wh.overwrite(CRYPTO_BARS, merged)


def refresh_equity_bars(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load landed primary and fallback equity bars into the keyed bar table,
    stamped at each session's close; the latest landing wins.  Rows dated
    outside the calendar's coverage are counted and logged."""
    wh = warehouse(spark, warehouse_root, "refresh_equity_bars")
    lt = landed(spark, landed_dir)
    merge_equity_bars(wh, lt.bar_feed, lt.bar_fallback, lt.calendar_days)
    return read_equity_bars(wh).select(*P.BAR_COLUMNS)


def equity_bars(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The stored equity bars of a warehouse or, without one, the table that a
    full load produces, computed without writing."""
    if warehouse_root:
        return read_equity_bars(Warehouse(spark, warehouse_root))
    lt = landed(spark, landed_dir)
    return P.equity_bars(lt.bar_feed, lt.bar_fallback, lt.calendar_days)


_NUM = r"CASE WHEN isnan(try_cast(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN NULL ELSE try_cast(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"


def _num(c: str) -> str:
    return _NUM.format(c=c)


def _bars_sql(landings: str = "TRUE", fallback_landings: str | None = None) -> str:
    """Cleaned, chosen and aligned bars of the landings matching ``landings``
    (a condition on landed_at; ``fallback_landings`` overrides it for the
    fallback feed), ranked per (symbol, ts) latest landing first."""
    fallback_landings = landings if fallback_landings is None else fallback_landings
    return f"""
WITH p AS (
  SELECT upper(nullif(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'), '')) AS symbol,
         CAST(try_cast(trim(date) AS TIMESTAMPTZ) AS DATE) AS trade_date,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low, {_num('close')} AS close,
         CAST(trunc({_num('volume')}) AS BIGINT) AS volume,
         CASE WHEN adj_key IS NOT NULL THEN {_num('adj_close')} ELSE {_num('close')} END AS adj_close,
         landed_at, landing_id
  FROM bar_feed WHERE {landings}),
f AS (
  SELECT upper(nullif(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'), '')) AS symbol,
         try_strptime(substr(trim(date_text), 1, 10), '%Y-%m-%d')::DATE AS trade_date,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low, {_num('close')} AS close,
         CAST(trunc({_num('volume')}) AS BIGINT) AS volume,
         CASE WHEN has_adj THEN {_num('adj_close')} ELSE {_num('close')} END AS adj_close,
         landed_at, landing_id
  FROM bar_fallback WHERE {fallback_landings}),
chosen AS (
  SELECT * FROM p WHERE symbol IS NOT NULL
  UNION ALL
  SELECT * FROM f WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM p WHERE symbol IS NOT NULL)),
aligned AS (
  SELECT c.*, cal.market_close AS ts FROM chosen c JOIN calendar_days cal ON cal.day = c.trade_date AND cal.is_session
  WHERE c.close IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY landed_at DESC, landing_id DESC,
                                open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                                volume DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
  FROM aligned)
"""


_BARS_SQL = _bars_sql()

REFRESH_EQUITY_BARS_SQL = _BARS_SQL + """
SELECT symbol, ts, open, high, low, close, volume, adj_close FROM ranked WHERE rn = 1
"""

FALLBACK_BARS_SQL = _bars_sql("FALSE", "TRUE") + """
SELECT symbol, ts, open, high, low, close, volume, adj_close FROM ranked WHERE rn = 1
"""


def equity_bar_marks(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Latest stored bar per symbol and the New York date the next
    incremental load starts from (inclusive)."""
    bars = equity_bars(spark, landed_dir, warehouse_root)
    last = bars.groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    return last.withColumn("mark", P.ny_trade_date("last_ts"))


EQUITY_BAR_MARKS_SQL = _BARS_SQL + """
SELECT symbol, max(ts) AS last_ts, CAST(timezone('America/New_York', max(ts)) AS DATE) AS mark
FROM ranked WHERE rn = 1 GROUP BY symbol
"""


def new_equity_rows_since_mark(
    spark: SparkSession, landed_dir: str, cutoff: str = "2024-07-01T00:00:00Z"
) -> DataFrame:
    """Landed equity rows at or after ``cutoff`` that pass each symbol's
    stored high-water mark (the table holds the landings before ``cutoff``)."""
    lt = landed(spark, landed_dir)
    cut = F.lit(cutoff).cast("timestamp")
    old_feed = lt.bar_feed.filter(F.col("landed_at") < cut)
    old_fb = lt.bar_fallback.filter(F.col("landed_at") < cut)
    stored = P.equity_bars(old_feed, old_fb, lt.calendar_days)
    marks = stored.groupBy("symbol").agg(P.ny_trade_date(F.max("ts")).alias("mark"))

    new_feed = lt.bar_feed.filter(F.col("landed_at") >= cut)
    new_fb = lt.bar_fallback.filter(F.col("landed_at") >= cut)
    chosen = P.choose_source(P.primary_bars(new_feed), P.fallback_bars(new_fb))
    rows = P.clean_aligned(chosen, lt.calendar_days)
    kept = rows.join(marks, "symbol", "left").filter(
        F.col("mark").isNull() | (F.col("trade_date") >= F.col("mark"))
    )
    one = last_by(kept.select("symbol", "ts", "landing_id", "landed_at", *P.MEASURES), ["symbol", "ts", "landing_id"],
                  ["landed_at"])
    return one.select("symbol", "ts", "landing_id", *P.MEASURES)


NEW_EQUITY_ROWS_SINCE_MARK_SQL = f"""
WITH old AS ({_bars_sql("landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}
             SELECT symbol, ts FROM ranked WHERE rn = 1),
marks AS (SELECT symbol, CAST(timezone('America/New_York', max(ts)) AS DATE) AS mark FROM old GROUP BY symbol),
new AS ({_bars_sql("landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'")}
        SELECT * FROM aligned),
kept AS (
  SELECT n.*, row_number() OVER (PARTITION BY n.symbol, n.ts, n.landing_id
           ORDER BY n.landed_at DESC, n.open DESC NULLS LAST, n.high DESC NULLS LAST, n.low DESC NULLS LAST,
                    n.close DESC NULLS LAST, n.volume DESC NULLS LAST, n.adj_close DESC NULLS LAST) AS k
  FROM new n LEFT JOIN marks m ON n.symbol = m.symbol
  WHERE m.mark IS NULL OR n.trade_date >= m.mark)
SELECT symbol, ts, landing_id, open, high, low, close, volume, adj_close FROM kept WHERE k = 1
"""


def bars_outside_calendar(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landed equity bar rows the close alignment would drop, with the reason."""
    lt = landed(spark, landed_dir)
    return outside_calendar(lt.bar_feed, lt.bar_fallback, lt.calendar_days)


def outside_calendar(bar_feed: DataFrame, bar_fallback: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = P.primary_bars(bar_feed).unionByName(P.fallback_bars(bar_fallback)).select("source", "symbol", "trade_date")
    # the calendar is a dimension bounded by its days, so it is broadcast
    days = F.broadcast(calendar.select(F.col("day").alias("trade_date"), "is_session"))
    j = rows.join(days, "trade_date", "left")
    reason = (
        F.when(F.col("trade_date").isNull(), "unparsed")
        .when(C.outside_coverage("trade_date", C.coverage_bounds(calendar)), "uncovered")
        .when(~F.coalesce(F.col("is_session"), F.lit(False)), "closed")
    )
    out = j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.groupBy("source", "symbol", "trade_date", "reason").agg(F.count("*").alias("rows")).withColumn(
        "source", F.when(F.col("source") == "primary", "primary").otherwise("fallback")
    )


BARS_OUTSIDE_CALENDAR_SQL = f"""
WITH r AS (
  SELECT 'primary' AS source, upper(nullif(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'), '')) AS symbol,
         CAST(try_cast(trim(date) AS TIMESTAMPTZ) AS DATE) AS trade_date FROM bar_feed
  UNION ALL
  SELECT 'fallback', upper(nullif(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'), '')),
         try_strptime(substr(trim(date_text), 1, 10), '%Y-%m-%d')::DATE FROM bar_fallback),
cov AS (SELECT min(day) AS lo, max(day) AS hi FROM calendar_days),
x AS (
  SELECT r.source, r.symbol, r.trade_date,
         CASE WHEN r.trade_date IS NULL THEN 'unparsed'
              WHEN r.trade_date < cov.lo OR r.trade_date > cov.hi THEN 'uncovered'
              WHEN NOT coalesce(c.is_session, false) THEN 'closed' END AS reason
  FROM r CROSS JOIN cov LEFT JOIN calendar_days c ON c.day = r.trade_date
  WHERE r.symbol IS NOT NULL)
SELECT source, symbol, trade_date, reason, count(*) AS rows FROM x WHERE reason IS NOT NULL GROUP BY ALL
"""


def bar_corrections(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stored equity bars restated by a later primary landing.

    Rows of one landing collapse first; then one window per (symbol, ts)
    compares consecutive landings NULL-safely.
    """
    lt = landed(spark, landed_dir)
    rows = P.clean_aligned(P.primary_bars(lt.bar_feed), lt.calendar_days)
    per_landing = last_by(
        # dealt out once by bar, which serves every step below
        rows.select("symbol", "ts", "landed_at", "landing_id", *P.MEASURES).repartition("symbol", "ts"),
        ["symbol", "ts", "landing_id"],
        ["landed_at"],
    )
    from pyspark.sql import Window

    w = Window.partitionBy("symbol", "ts").orderBy("landed_at", "landing_id")
    same = F.lit(True)
    for m in P.MEASURES:
        same = same & F.col(m).eqNullSafe(F.lag(m).over(w))
    flagged = per_landing.withColumn(
        "changed", F.when(F.lag("landing_id").over(w).isNull(), 0).when(same, 0).otherwise(1)
    )
    agg = flagged.groupBy("symbol", "ts").agg(
        F.count_distinct("landing_id").alias("landings"),
        F.sum("changed").cast("bigint").alias("changes"),
        F.min(F.struct("landed_at", "landing_id", "close"))["close"].alias("first_close"),
        F.max(F.struct("landed_at", "landing_id", "close"))["close"].alias("final_close"),
    )
    return agg.filter((F.col("landings") >= 2) & (F.col("changes") > 0))


BAR_CORRECTIONS_SQL = f"""
WITH b AS ({_bars_sql(fallback_landings="FALSE")}
           SELECT * FROM aligned),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts, landing_id
             ORDER BY landed_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                      close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST) AS k
    FROM b) WHERE k = 1),
seq AS (
  SELECT *, lag(landing_id) OVER w AS prev_id,
         (open IS NOT DISTINCT FROM lag(open) OVER w AND high IS NOT DISTINCT FROM lag(high) OVER w
          AND low IS NOT DISTINCT FROM lag(low) OVER w AND close IS NOT DISTINCT FROM lag(close) OVER w
          AND volume IS NOT DISTINCT FROM lag(volume) OVER w
          AND adj_close IS NOT DISTINCT FROM lag(adj_close) OVER w) AS same
  FROM one WINDOW w AS (PARTITION BY symbol, ts ORDER BY landed_at, landing_id))
SELECT symbol, ts, count(DISTINCT landing_id) AS landings,
       sum(CASE WHEN prev_id IS NOT NULL AND NOT same THEN 1 ELSE 0 END)::BIGINT AS changes,
       arg_min(close, (landed_at, landing_id)) AS first_close, arg_max(close, (landed_at, landing_id)) AS final_close
FROM seq GROUP BY symbol, ts
HAVING count(DISTINCT landing_id) >= 2
   AND count(DISTINCT struct_pack(open, high, low, close, volume, adj_close)) > 1
"""


def duplicate_landings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landings of ``bar_feed`` holding exact repeated rows."""
    feed = landed(spark, landed_dir).bar_feed
    # Rows are dealt out before they are counted: most differ, so counting them where they are read would hold whole files.
    per_row = feed.repartition(*feed.columns).groupBy(*feed.columns).count()
    per_landing = per_row.groupBy("landing_id").agg(
        F.sum("count").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return per_landing.filter(F.col("rows") > F.col("distinct_rows"))


DUPLICATE_LANDINGS_SQL = """
SELECT landing_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM (
  SELECT symbol, date, open, high, low, close, volume, adj_close, adj_key, landing_id, landed_at, count(*) AS n
  FROM bar_feed GROUP BY ALL)
GROUP BY landing_id HAVING sum(n) > count(*)
"""


# -- crypto ---------------------------------------------------------------------


def refresh_crypto_bars(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Flatten landed crypto payloads into daily bars and merge them."""
    wh = warehouse(spark, warehouse_root, "refresh_crypto_bars")
    merge_crypto_bars(wh, landed(spark, landed_dir).crypto_feed)
    return wh.read(CRYPTO_BARS).select("symbol", "date", *P.CRYPTO_MEASURES)


REFRESH_CRYPTO_BARS_SQL = r"""
WITH e AS (
  SELECT upper(nullif(regexp_replace(ticker, '^\s+|\s+$', '', 'g'), '')) AS symbol, landed_at, landing_id,
         unnest(price_data) AS e, generate_subscripts(price_data, 1) AS pos
  FROM crypto_feed),
r AS (
  SELECT symbol, CAST(try_cast(trim(e.date) AS TIMESTAMPTZ) AS DATE) AS date, e.open AS open, e.high AS high,
         e.low AS low, e.close AS close, e.volume AS volume, e.volume_notional AS volume_notional,
         CAST(trunc(e.trades_done) AS INTEGER) AS trades_done, landed_at, landing_id, pos
  FROM e WHERE symbol IS NOT NULL)
SELECT symbol, date, open, high, low, close, volume, volume_notional, trades_done FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, landing_id DESC, pos DESC) AS rn
  FROM r WHERE date IS NOT NULL) WHERE rn = 1
"""


# -- registrations --------------------------------------------------------------


def register_equities(wh: Warehouse, universe: DataFrame, symbol_meta: DataFrame) -> DataFrame:
    """Insert metadata rows for universe symbols not registered yet."""
    new = universe.join(wh.read(EQUITIES).select("symbol"), "symbol", "left_anti") if wh.exists(EQUITIES) else universe
    return wh.insert_missing(EQUITIES, P.equity_metadata(new, symbol_meta))


def register_crypto(wh: Warehouse, universe: DataFrame) -> DataFrame:
    return wh.insert_missing(CRYPTO, P.crypto_metadata(universe))


def register_equity_symbols(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Register every watchlist equity once, with the outcome of its lookup."""
    wh = warehouse(spark, warehouse_root, "register_equity_symbols")
    lt = landed(spark, landed_dir)
    register_equities(wh, P.watch_symbols(lt.watchlist, "equity"), lt.symbol_meta)
    return wh.read(EQUITIES).select("symbol", "name", "asset_class", "exchange", "currency", "provider", "status")


_META_SQL = r"""
WITH u AS (SELECT DISTINCT upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) AS symbol
           FROM watchlist WHERE asset_type = 'equity'),
m AS (SELECT upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) AS symbol, looked_up_at,
             nullif(name, '') AS name, nullif(exchange_code, '') AS exchange_code, nullif(exchange, '') AS exchange,
             nullif(quote_currency, '') AS quote_currency, nullif(price_currency, '') AS price_currency,
             nullif(http_error, '') AS http_error, nullif(short_name, '') AS short_name,
             nullif(long_name, '') AS long_name, nullif(fallback_exchange, '') AS fallback_exchange,
             row_number() OVER (PARTITION BY upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), ''))
                                ORDER BY looked_up_at) AS rn
      FROM symbol_meta),
j AS (SELECT u.symbol, m.*, CASE
        WHEN m.symbol IS NULL THEN 'none'
        WHEN m.http_error IS NOT NULL AND (contains(m.http_error, '404') OR contains(m.http_error, 'Not found')) THEN 'fallback'
        WHEN m.http_error IS NOT NULL THEN 'error'
        WHEN coalesce(m.name, m.exchange_code, m.exchange, m.quote_currency, m.price_currency) IS NULL THEN 'none'
        ELSE 'ok' END AS o
      FROM u LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON u.symbol = m.symbol WHERE u.symbol IS NOT NULL)
"""

REGISTER_EQUITY_SYMBOLS_SQL = _META_SQL + """
SELECT symbol,
       CASE o WHEN 'fallback' THEN coalesce(short_name, long_name) WHEN 'ok' THEN name END AS name,
       'stock' AS asset_class,
       CASE o WHEN 'fallback' THEN fallback_exchange WHEN 'ok' THEN coalesce(exchange_code, exchange) END AS exchange,
       CASE o WHEN 'ok' THEN coalesce(quote_currency, price_currency) END AS currency,
       CASE o WHEN 'fallback' THEN 'yfinance_fallback_meta' WHEN 'ok' THEN 'tiingo' ELSE 'unknown' END AS provider,
       CASE o WHEN 'fallback' THEN 'tiingo_not_found' WHEN 'ok' THEN 'ok' WHEN 'error' THEN 'metadata_error'
              ELSE 'metadata_exception' END AS status
FROM j
"""


def register_crypto_symbols(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Register every watchlist crypto pair once."""
    wh = warehouse(spark, warehouse_root, "register_crypto_symbols")
    register_crypto(wh, P.watch_symbols(landed(spark, landed_dir).watchlist, "crypto"))
    return wh.read(CRYPTO).select("symbol", "name", "exchange")


REGISTER_CRYPTO_SYMBOLS_SQL = r"""
SELECT DISTINCT upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) AS symbol,
       upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) AS name, 'TIINGO' AS exchange
FROM watchlist WHERE asset_type = 'crypto' AND nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
"""


def find_unregistered(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Watchlist equities with no metadata lookup yet."""
    lt = landed(spark, landed_dir)
    looked = lt.symbol_meta.select(P.clean_symbol("symbol").alias("symbol"))
    return P.watch_symbols(lt.watchlist, "equity").join(looked, "symbol", "left_anti")


FIND_UNREGISTERED_SQL = r"""
SELECT DISTINCT upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) AS symbol FROM watchlist
WHERE asset_type = 'equity' AND nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
  AND upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) NOT IN (
    SELECT upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) FROM symbol_meta
    WHERE nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') IS NOT NULL)
"""


# -- daily refresh chains -------------------------------------------------------


def _bar_stats(bars: DataFrame, universe: DataFrame, date_col) -> DataFrame:
    stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.min(date_col).alias("first_bar"), F.max(date_col).alias("last_bar")
    )
    return universe.join(stats, "symbol", "left").select(
        "symbol",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_bar",
        "last_bar",
    )


def load_prices_for(
    wh: Warehouse, lt, equities: DataFrame | None, cryptos: DataFrame | None
) -> None:
    """Register the universe, then load bars of listed symbols only."""
    if equities is not None:
        register_equities(wh, equities, lt.symbol_meta)
        merge_equity_bars(wh, _listed(lt.bar_feed, "symbol", equities), _listed(lt.bar_fallback, "symbol", equities),
                          lt.calendar_days)
    if cryptos is not None:
        register_crypto(wh, cryptos)
        merge_crypto_bars(wh, _listed(lt.crypto_feed, "ticker", cryptos))


def _listed(landed_rows: DataFrame, symbol_col: str, universe: DataFrame) -> DataFrame:
    """Landed rows whose cleaned symbol is in the universe (a semi join; the
    universe is a symbol list that adaptive execution broadcasts when small)."""
    u = universe.select(F.col("symbol").alias("_u"))
    return landed_rows.join(u, P.clean_symbol(landed_rows[symbol_col]) == u["_u"], "left_semi")


def refresh_prices(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Daily refresh for the watchlist: register new symbols, then load equity
    and crypto bars for listed symbols only.  Returns bar counts and date
    ranges per universe symbol."""
    wh = warehouse(spark, warehouse_root, "refresh_prices")
    lt = landed(spark, landed_dir)
    eq = P.watch_symbols(lt.watchlist, "equity")
    cr = P.watch_symbols(lt.watchlist, "crypto")
    load_prices_for(wh, lt, eq, cr)
    e = _bar_stats(read_equity_bars(wh), eq, utc_date("ts")).withColumn("asset_type", F.lit("equity"))
    c = _bar_stats(wh.read(CRYPTO_BARS), cr, F.col("date")).withColumn("asset_type", F.lit("crypto"))
    return e.unionByName(c).select("symbol", "asset_type", "bars", "first_bar", "last_bar")


def refresh_member_prices(
    spark: SparkSession,
    landed_dir: str,
    index_code: str = "TXC100",
    asof=None,
    warehouse_root: str | None = None,
    min_size: int = 80,
    ratio: float = 0.6,
) -> DataFrame:
    """Daily chain in one application: apply holdings snapshots to the
    membership tables, take the current members of one index, register them
    and load their equity bars.  DataFrames pass between the stages; there
    is no hand-over file."""
    from tidemark.plans import membership as PM
    from tidemark.tables import CONSTITUENTS

    wh = warehouse(spark, warehouse_root, "refresh_member_prices")
    lt = landed(spark, landed_dir)
    wh.ensure(CONSTITUENTS)
    from tidemark.tables import SNAPSHOTS

    wh.ensure(SNAPSHOTS)
    holdings = one_feed(lt.holdings_feed, lt.holdings_full)
    PM.apply_snapshot_rows(wh, PM.M.parse_holdings(holdings), min_size, ratio)
    d = as_date(asof) or holdings.agg(F.max("as_of_date")).first()[0]
    universe = PM.member_universe(wh.read(CONSTITUENTS), index_code, d)
    load_prices_for(wh, lt, universe, None)
    return _bar_stats(read_equity_bars(wh), universe, utc_date("ts"))


_UNIVERSE_SQL = r"""
SELECT DISTINCT upper(nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '')) AS symbol FROM watchlist
WHERE asset_type = '{asset_type}' AND nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
"""

REFRESH_PRICES_SQL = f"""
WITH eq AS ({_UNIVERSE_SQL.format(asset_type="equity")}),
cr AS ({_UNIVERSE_SQL.format(asset_type="crypto")}),
eb AS ({REFRESH_EQUITY_BARS_SQL}),
cb AS ({REFRESH_CRYPTO_BARS_SQL})
SELECT u.symbol, 'equity' AS asset_type, count(b.symbol) AS bars,
       min(CAST(timezone('UTC', b.ts) AS DATE)) AS first_bar, max(CAST(timezone('UTC', b.ts) AS DATE)) AS last_bar
FROM eq u LEFT JOIN eb b ON b.symbol = u.symbol GROUP BY u.symbol
UNION ALL
SELECT u.symbol, 'crypto', count(b.symbol), min(b.date), max(b.date)
FROM cr u LEFT JOIN cb b ON b.symbol = u.symbol GROUP BY u.symbol
"""

CHECK_REFERENCES_SQL = f"""
SELECT 'equity' AS asset_type, symbol, count(*) AS bars FROM ({REFRESH_EQUITY_BARS_SQL})
WHERE symbol NOT IN ({_UNIVERSE_SQL.format(asset_type="equity")}) GROUP BY symbol
UNION ALL
SELECT 'crypto', symbol, count(*) FROM ({REFRESH_CRYPTO_BARS_SQL})
WHERE symbol NOT IN ({_UNIVERSE_SQL.format(asset_type="crypto")}) GROUP BY symbol
"""


def check_references(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Stored bars whose symbol has no metadata row, per asset type."""
    lt = landed(spark, landed_dir)
    eq_bars = equity_bars(spark, landed_dir, warehouse_root)
    cr_bars = Warehouse(spark, warehouse_root).read(CRYPTO_BARS) if warehouse_root else P.latest_crypto(P.crypto_bars(lt.crypto_feed))
    eq_parent = P.watch_symbols(lt.watchlist, "equity")
    cr_parent = P.watch_symbols(lt.watchlist, "crypto")
    e = eq_bars.join(eq_parent, "symbol", "left_anti").groupBy("symbol").agg(F.count("*").alias("bars"))
    c = cr_bars.join(cr_parent, "symbol", "left_anti").groupBy("symbol").agg(F.count("*").alias("bars"))
    return e.select(F.lit("equity").alias("asset_type"), "symbol", "bars").unionByName(
        c.select(F.lit("crypto").alias("asset_type"), "symbol", "bars")
    )

