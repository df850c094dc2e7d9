"""Stored tables: names, declared schemas, natural keys and layout.

The fourteen tables of the point-in-time store.  Some tables carry extra
provenance columns (landing time, landing id, source) that make repeated and
out-of-order merges idempotent; they follow the declared columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
    T.BooleanType(),
)

CHANGE_ACTIONS = ("ADD", "REMOVE", "RENAME", "TRANSFER", "OTHER")
EFFECTIVE_SESSIONS = ("PRIOR_TO_OPEN", "AFTER_CLOSE", "INTRADAY", "UNKNOWN")
SOURCE_TYPES = ("WIKIPEDIA", "PRESS_RELEASE", "ETF", "MANUAL")
ASSET_CLASSES = ("stock", "etf")


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    provenance: tuple[T.StructField, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + list(self.provenance))


def _prov(*cols) -> tuple[T.StructField, ...]:
    return tuple(T.StructField(n, t, True) for n, t in cols)


_LANDING = _prov(("landed_at", TS), ("landing_id", L))

EQUITIES = TableSpec(
    "price_data.equities_us",
    _schema(("symbol", S, False), ("name", S, True), ("asset_class", S, True), ("exchange", S, True),
            ("currency", S, True), ("sector", S, True), ("industry", S, True),
            ("provider", S, True), ("status", S, True)),
    ("symbol",),
)
EQUITY_BARS = TableSpec(
    "price_data.equities_us_daily",
    _schema(("symbol", S, False), ("ts", TS, False), ("open", D, True), ("high", D, True), ("low", D, True),
            ("close", D, True), ("volume", L, True), ("adj_close", D, True)),
    ("symbol", "ts"),
    ("year",),
    _LANDING + _prov(("source", S), ("year", I)),
)
# Symbols that ever had a primary landing: a symbol listed here takes no
# fallback bars, however the landings were split into runs.
PRIMARY_SYMBOLS = TableSpec(
    "price_data.primary_symbols",
    _schema(("symbol", S, False)),
    ("symbol",),
)
# Bars with all adjusted closes of a symbol on one basis.
REBASED_BARS = TableSpec(
    "price_data.equities_us_rebased",
    _schema(("symbol", S, False), ("ts", TS, False), ("close", D, True), ("landed_adj_close", D, True), ("adj_close", D, True)),
    ("symbol", "ts"),
    ("year",),
    _prov(("year", I)),
)
# What is known of each symbol from prices, memberships, the watchlist and lookups.
SECURITY_MASTER = TableSpec(
    "price_data.security_master",
    _schema(("symbol", S, False), ("name", S, True), ("sector", S, True), ("exchange", S, True), ("currency", S, True),
            ("indexes", T.ArrayType(S), False), ("bars", L, False), ("first_bar", DT, True), ("last_bar", DT, True)),
    ("symbol",),
    (),
    _prov(("asset_class", S), ("provider", S), ("status", S)),
)
CRYPTO = TableSpec(
    "price_data.crypto",
    _schema(("symbol", S, False), ("name", S, True), ("exchange", S, True)),
    ("symbol",),
)
CRYPTO_BARS = TableSpec(
    "price_data.crypto_daily",
    _schema(("symbol", S, False), ("date", DT, False), ("open", D, True), ("high", D, True), ("low", D, True),
            ("close", D, True), ("volume", D, True), ("volume_notional", D, True), ("trades_done", I, True)),
    ("symbol", "date"),
    ("year",),
    _LANDING + _prov(("pos", L), ("year", I)),
)
TREASURY_CMT = TableSpec(
    "interest_rates.treasury_cmt",
    _schema(("curve_code", S, False), ("date", DT, False), ("tenor", S, False), ("rate", T.DecimalType(5, 2), True)),
    ("curve_code", "date", "tenor"),
    ("year",),
    _prov(("landed_at", TS), ("year", I)),
)
LEVELS = TableSpec(
    "market_indices.levels",
    _schema(("series_code", S, False), ("date", DT, False), ("value", D, False)),
    ("series_code", "date"),
    ("year",),
    _prov(("landed_at", TS), ("year", I)),
)
RELEASE_CONTENT = TableSpec(
    "eco.release_content",
    _schema(("release_id", L, False), ("release_name", S, False), ("series_name", S, False),
            ("bls_series_id", S, True), ("fred_series_id", S, True), ("source", S, True), ("country_code", S, True)),
    ("release_name", "series_name"),
)
# Releases are spread over buckets by name, so that a merge rewrites those of the releases it brings.
RELEASE_SCHEDULE = TableSpec(
    "eco.release_schedule",
    _schema(("release_id", L, False), ("release_name", S, False), ("series_name", S, True),
            ("release_date", DT, False), ("reference_date", DT, False)),
    ("release_name", "reference_date"),
    ("bucket",),
    _prov(("bucket", I)),
)
RELEASE_DATA = TableSpec(
    "eco.release_data",
    _schema(("release_id", L, False), ("release_name", S, False), ("series_name", S, False),
            ("release_date", DT, False), ("reference_date", DT, False), ("value", D, True)),
    ("release_name", "series_name", "reference_date"),
    ("bucket",),
    _prov(("series_id", S), ("bucket", I)),
)
INDICES = TableSpec(
    "market_indices.indices",
    _schema(("index_id", L, False), ("code", S, False), ("name", S, False), ("provider", S, True),
            ("methodology_url", S, True), ("notes", S, True), ("created_at", TS, False)),
    ("code",),
)
SOURCES = TableSpec(
    "market_indices.sources",
    _schema(("source_id", L, False), ("source_type", S, False), ("title", S, True), ("url", S, False),
            ("published_date", DT, True), ("retrieved_at", TS, False), ("raw_text", S, True), ("checksum", S, True)),
    ("url",),
    (),
    # when the page was fetched that each field comes from
    _prov(("type_at", TS), ("title_at", TS), ("published_at", TS), ("text_at", TS)),
)
CHANGE_LOG = TableSpec(
    "market_indices.index_changes_raw",
    _schema(("change_id", L, False), ("index_code", S, False), ("action", S, False), ("company_name", S, True),
            ("symbol", S, True), ("sector", S, True), ("effective_date", DT, False),
            ("effective_session", S, False), ("announcement_date", DT, True), ("source_id", L, True),
            ("source_url", S, True), ("notes", S, True), ("event_hash", S, False)),
    ("event_hash",),
    ("index_code",),
)
CONSTITUENTS = TableSpec(
    "market_indices.index_constituents",
    _schema(("index_code", S, False), ("symbol", S, False), ("company_name", S, True), ("sector", S, True),
            ("start_date", DT, False), ("end_date", DT, True), ("added_change_id", L, True),
            ("removed_change_id", L, True), ("last_verified_asof", DT, True)),
    ("index_code", "symbol", "start_date", "end_date"),
    ("index_code",),
)
SNAPSHOTS = TableSpec(
    "market_indices.seed_snapshots",
    _schema(("index_code", S, False), ("as_of_date", DT, False), ("symbol", S, False), ("company_name", S, True),
            ("sector", S, True), ("weight", D, True), ("source_id", L, True), ("notes", S, True),
            ("accepted", B, True), ("late", B, True), ("arrived_at", TS, True)),
    ("index_code", "as_of_date", "symbol"),
    ("index_code",),
)
# What indexes had in these two tables before their snapshots were followed as a stream.
SNAPSHOTS_BEFORE = replace(SNAPSHOTS, name="market_indices.seed_snapshots_before")
CONSTITUENTS_BEFORE = replace(CONSTITUENTS, name="market_indices.index_constituents_before")
UNIVERSE = TableSpec(
    "market_indices.universe",
    _schema(("index_code", S, False), ("asof", DT, True), ("symbol", S, False), ("asset_type", S, False)),
    ("index_code", "symbol"),
    ("index_code",),
)
HOLDINGS = TableSpec(
    "market_indices.holdings",
    _schema(("ord", L, True), ("index_code", S, False), ("as_of_date", DT, False), ("fund_ticker", S, True),
            ("holding_ticker", S, True), ("name", S, True), ("sector", S, True), ("weight", D, True), ("landed_at", TS, True)),
    ("index_code", "as_of_date", "ord"),
    ("index_code",),
)

# Landings that incremental loads have taken rows from, and the latest stored date of each series.
LANDINGS = TableSpec(
    "loads.landings",
    _schema(("feed", S, False), ("landed_at", TS, False), ("landing_id", L, False)),
    ("feed", "landed_at", "landing_id"),
    ("feed",),
)
MARKS = TableSpec(
    "loads.marks",
    _schema(("dataset", S, False), ("series", S, False), ("mark", DT, False)),
    ("dataset", "series"),
    ("dataset",),
)

STORED_TABLES = (
    EQUITIES,
    EQUITY_BARS,
    CRYPTO,
    CRYPTO_BARS,
    TREASURY_CMT,
    LEVELS,
    RELEASE_CONTENT,
    RELEASE_SCHEDULE,
    RELEASE_DATA,
    INDICES,
    SOURCES,
    CHANGE_LOG,
    CONSTITUENTS,
    SNAPSHOTS,
)

BY_NAME = {t.name: t for t in STORED_TABLES + (PRIMARY_SYMBOLS, REBASED_BARS, SECURITY_MASTER, UNIVERSE, HOLDINGS, SNAPSHOTS_BEFORE, CONSTITUENTS_BEFORE, LANDINGS, MARKS)}
