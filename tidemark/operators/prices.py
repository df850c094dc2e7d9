"""Daily price bars: cleaning, source choice, close alignment and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import NEW_YORK, blank_to_null, clean_symbol, local_date, parse_double, parse_whole, utc_date
from tidemark.functions.dates import instant
from tidemark.operators.calendars import align_to_close
from tidemark.operators.merge import last_by

MEASURES = ["open", "high", "low", "close", "volume", "adj_close"]
BAR_COLUMNS = ["symbol", "ts", *MEASURES]
CRYPTO_MEASURES = ["open", "high", "low", "close", "volume", "volume_notional", "trades_done"]


def _measures(df: DataFrame, adjusted_present) -> list:
    close = parse_double("close")
    # chosen by the presence of the adjusted field, so a NULL cell stays NULL
    adj = F.when(adjusted_present, parse_double("adj_close")).otherwise(close)
    return [
        parse_double("open").alias("open"),
        parse_double("high").alias("high"),
        parse_double("low").alias("low"),
        close.alias("close"),
        parse_whole("volume").alias("volume"),
        adj.alias("adj_close"),
    ]


def primary_bars(bar_feed: DataFrame) -> DataFrame:
    """Primary landings: trade date is the UTC date of the ISO instant."""
    return bar_feed.select(
        clean_symbol("symbol").alias("symbol"),
        utc_date(instant("date")).alias("trade_date"),
        *_measures(bar_feed, F.col("adj_key").isNotNull()),
        "landed_at",
        "landing_id",
        F.lit("primary").alias("source"),
    ).filter(F.col("symbol").isNotNull())


def fallback_bars(bar_fallback: DataFrame) -> DataFrame:
    """Fallback landings: trade date is the date part of a New York date,
    alone or with midnight and perhaps an offset; other texts are no date."""
    day = F.regexp_extract(F.trim("date_text"), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( 00:00:00([+-][0-9]{2}:[0-9]{2})?)?$", 1)
    return bar_fallback.select(
        clean_symbol("symbol").alias("symbol"),
        F.try_to_date(day, "yyyy-MM-dd").alias("trade_date"),
        *_measures(bar_fallback, F.coalesce(F.col("has_adj"), F.lit(False))),
        "landed_at",
        "landing_id",
        F.lit("fallback").alias("source"),
    ).filter(F.col("symbol").isNotNull())


def primary_symbols(primary: DataFrame) -> DataFrame:
    """Distinct symbols with any primary landing (partial aggregation keeps
    this small: one row per symbol)."""
    return primary.select("symbol").distinct()


def choose_source(primary: DataFrame, fallback: DataFrame, has_primary: DataFrame | None = None) -> DataFrame:
    """Per symbol, all primary rows when the symbol has any, else all
    fallback rows; never a row-by-row gap fill.

    The choice is made before cleaning.  ``has_primary`` may add symbols
    known from earlier loads.  The anti join is planned by Spark: with
    adaptive execution the distinct symbol list is broadcast when its
    measured size is under the broadcast threshold.
    """
    syms = primary_symbols(primary)
    if has_primary is not None:
        syms = syms.unionByName(has_primary.select("symbol")).distinct()
    return primary.unionByName(fallback.join(syms, "symbol", "left_anti"))


def clean_aligned(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Session bars with a close, stamped at the session close."""
    aligned = align_to_close(bars.filter(F.col("trade_date").isNotNull()), calendar)
    return aligned.filter(F.col("close").isNotNull())


def latest_landing(bars: DataFrame, key=("symbol", "ts")) -> DataFrame:
    """Per key, the row of the latest landing (landed_at, then landing_id)
    sets every measure, NULLs included; exact repeats collapse."""
    return last_by(bars, list(key), ["landed_at", "landing_id"])


def equity_bars(bar_feed: DataFrame, bar_fallback: DataFrame, calendar: DataFrame) -> DataFrame:
    """The whole equity bar load as one plan, with provenance columns."""
    chosen = choose_source(primary_bars(bar_feed), fallback_bars(bar_fallback))
    rows = clean_aligned(chosen, calendar).drop("trade_date")
    return latest_landing(rows)


def ny_trade_date(ts) -> F.Column:
    """New York calendar date of a closing instant."""
    return local_date(ts, NEW_YORK)


# -- crypto ------------------------------------------------------------------

def crypto_bars(crypto_feed: DataFrame) -> DataFrame:
    """Flatten payloads to one row per list element.

    ``pos`` keeps the element's position so that two elements for one day in
    one landing resolve to the later one.
    """
    flat = crypto_feed.select(
        clean_symbol("ticker").alias("symbol"),
        "landed_at",
        "landing_id",
        F.posexplode("price_data").alias("pos", "e"),
    )
    return flat.select(
        "symbol",
        utc_date(instant("e.date")).alias("date"),
        *[F.col(f"e.{m}").alias(m) for m in CRYPTO_MEASURES[:-1]],
        F.col("e.trades_done").try_cast("int").alias("trades_done"),
        "landed_at",
        "landing_id",
        F.col("pos").cast("bigint").alias("pos"),
    ).filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def latest_crypto(rows: DataFrame) -> DataFrame:
    return last_by(rows, ["symbol", "date"], ["landed_at", "landing_id", "pos"])


# -- metadata ----------------------------------------------------------------

def watch_symbols(watchlist: DataFrame, asset_type: str) -> DataFrame:
    """Distinct cleaned symbols of one asset type in the watchlist."""
    return (
        watchlist.filter(F.col("asset_type") == asset_type)
        .select(clean_symbol("symbol").alias("symbol"))
        .filter(F.col("symbol").isNotNull())
        .distinct()
    )


def equity_metadata(universe: DataFrame, symbol_meta: DataFrame) -> DataFrame:
    """One metadata row per universe symbol from its earliest lookup.

    Outcomes: a not-found error takes the secondary answer; any other error
    or an empty answer leaves the fields NULL; otherwise the primary answer
    is used.  ``provider`` and ``status`` record the outcome.
    """
    text_cols = ["name", "exchange_code", "exchange", "quote_currency", "price_currency", "http_error",
                 "short_name", "long_name", "fallback_exchange"]
    meta = symbol_meta.select(
        clean_symbol("symbol").alias("symbol"),
        "looked_up_at",
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text_cols],
    ).filter(F.col("symbol").isNotNull())
    first = meta.groupBy("symbol").agg(
        F.min(F.struct("looked_up_at", *text_cols)).alias("m")
    ).select("symbol", *[F.col(f"m.{c}").alias(c) for c in text_cols])
    j = universe.join(first.withColumn("_found", F.lit(True)), "symbol", "left")
    err = F.col("http_error")
    not_found = err.contains("404") | err.contains("Not found")
    empty = F.coalesce("name", "exchange_code", "exchange", "quote_currency", "price_currency").isNull()
    outcome = (
        F.when(F.col("_found").isNull(), "none")
        .when(err.isNotNull() & not_found, "fallback")
        .when(err.isNotNull(), "error")
        .when(empty, "none")
        .otherwise("ok")
    )
    j = j.withColumn("_o", outcome)
    o = F.col("_o")
    return j.select(
        "symbol",
        F.when(o == "fallback", F.coalesce("short_name", "long_name")).when(o == "ok", F.col("name")).alias("name"),
        F.lit("stock").alias("asset_class"),
        F.when(o == "fallback", F.col("fallback_exchange"))
        .when(o == "ok", F.coalesce("exchange_code", "exchange"))
        .alias("exchange"),
        F.when(o == "ok", F.coalesce("quote_currency", "price_currency")).alias("currency"),
        F.when(o == "fallback", "yfinance_fallback_meta").when(o == "ok", "tiingo").otherwise("unknown").alias("provider"),
        F.when(o == "fallback", "tiingo_not_found")
        .when(o == "ok", "ok")
        .when(o == "error", "metadata_error")
        .otherwise("metadata_exception")
        .alias("status"),
    )


def crypto_metadata(universe: DataFrame, exchange: str = "TIINGO") -> DataFrame:
    """A crypto pair is named by its symbol, with a constant exchange."""
    return universe.select("symbol", F.col("symbol").alias("name"), F.lit(exchange).alias("exchange"))
