"""Daily incremental load of bars, levels and curves.

A run reads only landings that no earlier run has read, and takes from them only rows past what is stored of each
series.  The warehouse keeps a record of loaded landings and, for each series, its latest stored date (its mark).
Both are written after the rows, so a run that was stopped can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators import prices as P
from tidemark.operators import rates as R
from tidemark.plans import prices, rates
from tidemark.plans.common import as_date, landed, log, warehouse
from tidemark.session import cut_lineage, discard
from tidemark.storage import Warehouse
from tidemark.tables import CRYPTO_BARS, EQUITY_BARS, LANDINGS, LEVELS, MARKS, TREASURY_CMT, TableSpec


@dataclass(frozen=True)
class Dataset:
    """A keyed table filled from landings.

    ``clean`` turns new landed rows into stored rows, ``winners`` keeps one for each key, ``day`` is a stored row's date
    and ``newest`` the latest date of a group of them.
    The day of the mark itself is loaded again where ``again`` is set, as it may have been incomplete.
    """

    name: str
    feeds: tuple[str, ...]
    table: TableSpec
    series: str
    clean: Callable[..., DataFrame]
    winners: Callable[[DataFrame], DataFrame]
    day: Column
    newest: Column
    again: bool = False


def _equity(bar_feed: DataFrame, bar_fallback: DataFrame, calendar: DataFrame) -> DataFrame:
    """Session bars; a symbol that the primary provider lacks in these landings takes fallback bars."""
    chosen = P.choose_source(P.primary_bars(bar_feed), P.fallback_bars(bar_fallback))
    return P.clean_aligned(chosen, calendar).drop("trade_date").withColumn("year", F.year(utc_date("ts")))


def datasets(calendar: DataFrame) -> list[Dataset]:
    with_year = lambda rows: rows.withColumn("year", F.year("date"))
    return [
        Dataset("equity", ("bar_feed", "bar_fallback"), EQUITY_BARS, "symbol", lambda a, b: _equity(a, b, calendar), P.latest_landing, P.ny_trade_date("ts"), P.ny_trade_date(F.max("ts")), again=True),
        Dataset("crypto", ("crypto_feed",), CRYPTO_BARS, "symbol", lambda a: with_year(P.crypto_bars(a)), P.latest_crypto, F.col("date"), F.max("date")),
        Dataset("level", ("level_feed",), LEVELS, "series_code", R.level_rows, lambda rows: with_year(R.latest_levels(rows)), F.col("date"), F.max("date")),
        Dataset("curve", ("curve_feed",), TREASURY_CMT, "curve_code", R.curve_rows, lambda rows: with_year(R.latest_rates(rows)), F.col("date"), F.max("date")),
    ]


def unread(wh: Warehouse, feed: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of landings that no run has recorded, and those landings.

    The landings are found from their two columns alone.  Their span of landing times then lets the scan of whole rows
    skip files and row groups of loaded ones.
    """
    key = {"landed_at": F.col("landed_at"), "landing_id": F.coalesce("landing_id", F.lit(0)) if "landing_id" in rows.columns else F.lit(0).cast("long")}
    known = wh.read(LANDINGS).where(F.col("feed") == feed).select(*key)
    new = cut_lineage(rows.select(*(c.alias(name) for name, c in key.items())).distinct().join(known, list(key), "left_anti"))
    first, last = new.agg(F.min("landed_at"), F.max("landed_at")).first()
    names = {name: F.col(f"new_{name}") for name in key}
    match = reduce(Column.__and__, (key[name] == names[name] for name in key))
    span = F.col("landed_at").between(F.lit(first), F.lit(last))
    return rows.where(span).join(new.select(*(F.col(name).alias(f"new_{name}") for name in key)), match, "left_semi"), new


def marks(wh: Warehouse, data: Dataset) -> DataFrame:
    """The latest stored date of each series, from the record or, before it exists, from the table itself."""
    known = wh.read(MARKS).where(F.col("dataset") == data.name).select("series", "mark")
    if known.isEmpty():
        return wh.read(data.table).groupBy(F.col(data.series).alias("series")).agg(data.newest.alias("mark"))
    return known


def load_dataset(wh: Warehouse, data: Dataset, feeds: list[DataFrame], start=None) -> DataFrame:
    """Take new rows into the table; return series, mark before the run and the number of keys taken, stored.

    Taken rows replace stored ones of the same key.  ``start`` takes the place of all marks.
    """
    before = cut_lineage(marks(wh, data))
    rows = data.clean(*feeds).join(before.withColumnRenamed("series", data.series), data.series, "left")
    since = F.lit(as_date(start)) if start else F.col("mark")
    past = data.day >= since if data.again or start else data.day > since
    taken = cut_lineage(data.winners(rows.where(since.isNull() | past).drop("mark")))
    # One pass over the taken rows counts them and tells which partitions they touch.
    by_partition = taken.groupBy(F.col(data.series).alias("series"), *data.table.partition_by)
    summary = cut_lineage(by_partition.agg(F.count("*").alias("taken"), data.newest.alias("newest")))
    stored = wh.stored_in_partitions(data.table, summary)
    key = list(data.table.key)
    if summary.isEmpty():
        log.info("%s: nothing new", data.name)
    elif not wh.exists(data.table):
        wh.append(data.table, taken)
    elif data.again or start:
        wh.overwrite(data.table, stored.join(taken.select(*key), key, "left_anti").unionByName(taken.select(*stored.columns)))
    else:  # later dates than any stored ones: nothing is rewritten
        wh.append(data.table, taken.join(stored.select(*key), key, "left_anti"))
    counts = summary.groupBy("series").agg(F.sum("taken").alias("taken"), F.max("newest").alias("newest"))
    report = cut_lineage(before.join(counts, "series", "full").select("series", "mark", F.coalesce("taken", F.lit(0)).alias("taken"), F.greatest("mark", "newest").alias("newest")))
    wh.overwrite(MARKS, report.select(F.lit(data.name).alias("dataset"), "series", F.col("newest").alias("mark")))
    discard(taken, summary, before)
    return report


def load_new_landings(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None, until=None, start=None) -> DataFrame:
    """Load what landed since the last run, up to ``until`` (a timestamp, exclusive) if given.

    With ``start``, a date, equity history is restated from that day on, from all landings, read before or not.
    Returns a row for each dataset and stored series: its mark before the run, keys taken, rows stored and latest date.
    """
    wh, lt = warehouse(spark, warehouse_root, "load_new_landings"), landed(spark, landed_dir)
    parts = []
    for data in datasets(lt.calendar_days):
        feeds, found = [], {}
        for name in data.feeds:
            rows = getattr(lt, name)
            rows = rows if until is None else rows.where(F.col("landed_at") < F.lit(until).cast("timestamp"))
            new_rows, new = unread(wh, name, rows)
            feeds.append(rows if start and data.name == "equity" else new_rows)
            found[name] = new
        report = load_dataset(wh, data, feeds, start if data.name == "equity" else None)
        wh.append(LANDINGS, reduce(DataFrame.unionByName, [new.withColumn("feed", F.lit(name)) for name, new in found.items()]))
        discard(*found.values())
        totals = wh.read(data.table).groupBy(F.col(data.series).alias("series")).agg(F.count("*").alias("stored_rows"), data.newest.alias("last_date"))
        joined = totals.join(report, "series", "left")
        parts.append(joined.select(F.lit(data.name).alias("dataset"), "series", "mark", F.coalesce("taken", F.lit(0)).alias("taken"), "stored_rows", "last_date"))
    return reduce(DataFrame.unionByName, parts)


def incremental_refresh(spark: SparkSession, landed_dir: str, cutoff: str = "2024-07-01T00:00:00Z", warehouse_root: str | None = None) -> DataFrame:
    """Load landings before ``cutoff`` as history, then all later ones as one daily run, whose report is returned."""
    root = warehouse(spark, warehouse_root, "incremental_refresh").root
    load_new_landings(spark, landed_dir, root, until=cutoff)
    return load_new_landings(spark, landed_dir, root)


def _report_sql(dataset: str, before: str, landed_since: str, mark: str) -> str:
    """Keys (series, k, day) stored before the run, and those of later landings that pass the series' mark."""
    return f"""
SELECT '{dataset}' AS dataset, series, max(day) FILTER (old) AS mark, count(*) FILTER (new) AS taken,
       count(*) AS stored_rows, max(day) AS last_date
FROM (SELECT series, k, day, bool_or(old) AS old, bool_or(new) AS new FROM (
        SELECT DISTINCT series, k, day, true AS old, false AS new FROM ({before})
        UNION ALL
        SELECT DISTINCT n.series, n.k, n.day, false, true FROM ({landed_since}) n
        LEFT JOIN (SELECT series, max(day) AS mark FROM ({before}) GROUP BY series) m ON m.series = n.series
        WHERE m.mark IS NULL OR n.day {mark} m.mark)
      GROUP BY ALL)
GROUP BY series"""


_EARLY, _LATE = (f"landed_at {sign} TIMESTAMPTZ '2024-07-01 00:00:00+00'" for sign in ("<", ">="))
_BAR_KEYS = "SELECT symbol AS series, ts AS k, CAST(timezone('America/New_York', ts) AS DATE) AS day FROM aligned"
_CRYPTO_KEYS = """SELECT upper(trim(ticker)) AS series, NULL AS k, CAST(try_cast(e.date AS TIMESTAMPTZ) AS DATE) AS day
FROM (SELECT ticker, unnest(price_data) AS e FROM crypto_feed WHERE {}) WHERE try_cast(e.date AS TIMESTAMPTZ) IS NOT NULL"""
_LEVEL_KEYS = rates._LEVEL_ROWS_SQL + "SELECT series_code AS series, NULL AS k, date AS day FROM lv WHERE {}"
_CURVE_KEYS = rates._CURVE_ROWS_SQL + "SELECT curve_code AS series, tenor AS k, date AS day FROM r WHERE {}"

INCREMENTAL_REFRESH_SQL = "\nUNION ALL".join(
    [
        _report_sql("equity", prices._bars_sql(_EARLY) + _BAR_KEYS, prices._bars_sql(_LATE) + _BAR_KEYS, ">="),
        *(_report_sql(name, sql.format(_EARLY), sql.format(_LATE), ">") for name, sql in (("crypto", _CRYPTO_KEYS), ("level", _LEVEL_KEYS), ("curve", _CURVE_KEYS))),
    ]
)
