"""Index membership: event log, interval replay, snapshots and as-of queries.

Intervals are half-open ``[start_date, end_date)``; a NULL end means the
membership is still open.  An unknown start is stored as 1900-01-01.

Every operator works on all indexes and symbols at once.  The sequential
rules of a membership history (replaying ADD/REMOVE events, applying daily
snapshots one after another) are rewritten as window and group operations
keyed by (index, symbol), so the work spreads over the cluster instead of
looping per index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    UNKNOWN_START,
    blank_to_null,
    clean_symbol,
    event_hash,
    is_ticker,
)
from tidemark.functions.text import strip_ws
from tidemark.operators.merge import first_by

INTERVAL_KEY = ["index_code", "symbol", "start_date", "end_date"]


# -- holdings --------------------------------------------------------------

def parse_holdings(holdings: DataFrame) -> DataFrame:
    """Fund holdings lines -> one member row per (index, snapshot date, symbol).

    Cash lines, blank tickers, malformed tickers and the fund's own ticker are
    dropped; NULL stays NULL (never the text 'nan').  The first line of the
    file (smallest ``ord``) wins for a repeated holding.
    """
    rows = holdings.select(
        "index_code",
        "as_of_date",
        clean_symbol("holding_ticker").alias("symbol"),
        F.upper(strip_ws("fund_ticker")).alias("fund"),
        blank_to_null("name").alias("name"),
        blank_to_null("sector").alias("sector"),
        "weight",
        "ord",
    ).filter(is_ticker("symbol") & ~F.col("symbol").eqNullSafe(F.col("fund")))
    kept = first_by(rows.drop("fund"), ["index_code", "as_of_date", "symbol"], ["ord"])
    return kept.select("index_code", "as_of_date", "symbol", "name", "sector", "weight")


def latest_snapshot(members: DataFrame) -> DataFrame:
    """Rows of each index's newest snapshot date (the rebuild seed)."""
    newest = members.groupBy("index_code").agg(F.max("as_of_date").alias("as_of_date"))
    return members.join(newest, ["index_code", "as_of_date"], "left_semi")


def snapshot_asof(members: DataFrame, d: dt.date) -> DataFrame:
    """Members of the latest snapshot on or before ``d``, per index."""
    before = members.filter(F.col("as_of_date") <= F.lit(d))
    return latest_snapshot(before)


def snapshot_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("index_code", "as_of_date").agg(F.count_distinct("symbol").alias("size"))


# -- event log -------------------------------------------------------------

def _empty_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def clean_events(events: DataFrame) -> DataFrame:
    """Landed change events with symbols cleaned, empty fields NULL and a hash.

    The hash covers index, action, symbol, company, effective date and source
    url, so repeats that differ only in sector, session or notes share it.
    """
    cleaned = events.withColumns(
        {
            "symbol": clean_symbol("symbol"),
            "company_name": _empty_null("company_name"),
            "sector": _empty_null("sector"),
            "notes": _empty_null("notes"),
            "effective_session": F.coalesce(F.col("effective_session"), F.lit("UNKNOWN")),
        }
    )
    return cleaned.withColumn(
        "event_hash",
        event_hash("index_code", "action", "symbol", "company_name", "effective_date", "source_url"),
    )


def dedupe_events(cleaned: DataFrame) -> DataFrame:
    """One event per hash, the earliest arrival (smallest ``event_seq``) kept;
    its ``event_seq`` becomes the ``change_id``."""
    first = first_by(cleaned, ["event_hash"], ["event_seq"])
    return first.withColumn("change_id", F.col("event_seq"))


EVENT_LOG_COLUMNS = [
    "change_id",
    "event_hash",
    "index_code",
    "action",
    "symbol",
    "company_name",
    "sector",
    "effective_date",
    "effective_session",
    "announcement_date",
    "source_url",
    "notes",
]


def event_log(events: DataFrame) -> DataFrame:
    """Landed events -> deduplicated event log rows."""
    return dedupe_events(clean_events(events)).select(*EVENT_LOG_COLUMNS)


def arrival_sequence(log: DataFrame) -> DataFrame:
    """Arrival number of each event within its (index, symbol), from 1 in
    ``change_id`` order; NULL symbols form their own group."""
    w = Window.partitionBy("index_code", "symbol").orderBy("change_id")
    return log.withColumn("seq_in_symbol", F.row_number().over(w).cast("bigint"))


# -- replay of ADD / REMOVE events -----------------------------------------

def replay_intervals(log: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Replay ADD/REMOVE events into membership intervals.

    ``log`` needs index_code, symbol, action, effective_date and change_id.
    Per (index, symbol), events are ordered by (effective_date, change_id);
    a *segment* is the number of REMOVEs strictly before an event.  Each
    segment gives one interval: it starts at its earliest ADD (unknown when
    it has none), is opened by the last-arriving ADD on that date, and ends at
    its REMOVE; a segment without REMOVE stays open.  One window and one
    aggregate, both keyed by (index, symbol), replace the per-event fold.

    ``seed`` (index_code, symbol) lists current members from a snapshot: a
    seed symbol with no ADD or REMOVE at all gets one open interval from the
    unknown start.  Intervals equal in (index, symbol, start, end) keep the
    smaller closing event.
    """
    ev = log.filter(F.col("symbol").isNotNull() & F.col("action").isin("ADD", "REMOVE")).select(
        "index_code", "symbol", "action", "effective_date", "change_id"
    )
    is_rm = (F.col("action") == "REMOVE").cast("int")
    w = Window.partitionBy("index_code", "symbol").orderBy("effective_date", "change_id")
    ev = ev.withColumn(
        "segment",
        F.coalesce(F.sum(is_rm).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    is_add = F.col("action") == "ADD"
    seg = ev.groupBy("index_code", "symbol", "segment").agg(
        # earliest ADD date, and on that date the last-arriving ADD
        F.min(F.when(is_add, F.struct(F.col("effective_date").alias("d"), (-F.col("change_id")).alias("neg_id"))))
        .alias("first_add"),
        F.max(F.when(~is_add, F.struct(F.col("effective_date").alias("d"), F.col("change_id").alias("id"))))
        .alias("remove"),
    )
    intervals = seg.select(
        "index_code",
        "symbol",
        F.coalesce(F.col("first_add.d"), F.lit(UNKNOWN_START)).alias("start_date"),
        F.col("remove.d").alias("end_date"),
        (-F.col("first_add.neg_id")).alias("added_change_id"),
        F.col("remove.id").alias("removed_change_id"),
    )
    if seed is not None:
        quiet = seed.select("index_code", "symbol").distinct().join(
            ev.select("index_code", "symbol").distinct(), ["index_code", "symbol"], "left_anti"
        )
        intervals = intervals.unionByName(
            quiet.select(
                "index_code",
                "symbol",
                F.lit(UNKNOWN_START).alias("start_date"),
                F.lit(None).cast("date").alias("end_date"),
                F.lit(None).cast("bigint").alias("added_change_id"),
                F.lit(None).cast("bigint").alias("removed_change_id"),
            )
        )
    # equal keys (e.g. two unmatched REMOVEs on one date) keep the smaller REMOVE
    best = intervals.groupBy(*INTERVAL_KEY).agg(
        F.min(F.struct("removed_change_id", "added_change_id")).alias("_b")
    )
    return best.select(*INTERVAL_KEY, "_b.added_change_id", "_b.removed_change_id")


def enrich_intervals(intervals: DataFrame, seed: DataFrame) -> DataFrame:
    """Put the seed's company name and sector on every interval of its symbols
    (NULL for symbols not in the seed)."""
    attrs = seed.select(
        "index_code", "symbol", F.col("name").alias("company_name"), "sector"
    )
    return intervals.join(attrs, ["index_code", "symbol"], "left")


def rebuild_intervals(log: DataFrame, members: DataFrame) -> DataFrame:
    """Full rebuild per index: seed from each index's newest snapshot, replay
    the event log, and attach the seed's names and sectors."""
    seed = latest_snapshot(members)
    ivals = replay_intervals(log, seed)
    return enrich_intervals(ivals, seed).select(
        "index_code",
        "symbol",
        "start_date",
        "end_date",
        "added_change_id",
        "removed_change_id",
        "company_name",
        "sector",
    )


# -- as-of queries over intervals -----------------------------------------

def active_on(d: Column) -> Column:
    """Interval containment: start <= d and (end is NULL or d < end)."""
    return (F.col("start_date") <= d) & (F.col("end_date").isNull() | (d < F.col("end_date")))


def members_asof(intervals: DataFrame, index_code: str, d) -> DataFrame:
    """Members of one index on one date; overlapping intervals repeat a symbol."""
    return intervals.filter((F.col("index_code") == index_code) & active_on(F.lit(d)))


def month_ends(first_month: str, last_month: str) -> Column:
    """Array of the last calendar day of each month in [first, last] (YYYY-MM)."""
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    return F.transform(
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m)
    )


def expand_month_ends(intervals: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One row per (interval, month end d) with the interval active on d.

    Each interval generates only the probe dates it covers: its bounds are
    clamped to the probe range and the month ends between them are exploded.
    No interval is paired with a date it does not contain, so the work is
    proportional to the output and needs no join with the date list.
    """
    lo = F.to_date(F.lit(first_month + "-01"))
    hi = F.last_day(F.to_date(F.lit(last_month + "-01")))
    # first month end >= start, and last month end < end
    first_d = F.greatest(F.last_day("start_date"), F.last_day(lo))
    end_excl = F.coalesce(F.col("end_date"), F.date_add(hi, 1))
    last_end = F.date_sub(end_excl, 1)
    # last month end <= last_end
    last_d = F.when(F.last_day(last_end) == last_end, last_end).otherwise(
        F.last_day(F.add_months(last_end, -1))
    )
    last_d = F.least(last_d, hi)
    months = F.when(
        first_d <= last_d,
        F.transform(
            F.sequence(F.trunc(first_d, "month"), F.trunc(last_d, "month"), F.expr("INTERVAL 1 MONTH")),
            lambda m: F.last_day(m),
        ),
    )
    return intervals.select("*", F.explode(months).alias("d"))


def expand_years(intervals: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One row per (interval, year) in [first_year, last_year] where the
    interval starts on or before 31 December and ends after 1 January."""
    y0 = F.greatest(F.year("start_date"), F.lit(first_year))
    y1 = F.least(
        F.coalesce(F.year(F.date_sub(F.col("end_date"), 1)), F.lit(last_year)), F.lit(last_year)
    )
    return intervals.select("*", F.explode(F.when(y0 <= y1, F.sequence(y0, y1))).alias("year"))


def pack_intervals(intervals: DataFrame) -> DataFrame:
    """Union of overlapping or touching intervals per (index, symbol).

    The result is disjoint, so a containment join against it never repeats
    a row.  A running maximum of end dates finds where a new island starts.
    """
    far = F.lit(dt.date(9999, 12, 31))
    iv = intervals.select("index_code", "symbol", "start_date", F.coalesce("end_date", far).alias("e"))
    w = Window.partitionBy("index_code", "symbol").orderBy("start_date", "e")
    prev_max = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("new_island", F.when(prev_max.isNull() | (F.col("start_date") > prev_max), 1).otherwise(0))
    iv = iv.withColumn("island", F.sum("new_island").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    packed = iv.groupBy("index_code", "symbol", "island").agg(
        F.min("start_date").alias("start_date"), F.max("e").alias("e")
    )
    return packed.select(
        "index_code", "symbol", "start_date", F.when(F.col("e") != far, F.col("e")).alias("end_date")
    )


# -- snapshots -------------------------------------------------------------

def gate_snapshots(
    sizes: DataFrame,
    min_size: int = 80,
    ratio: float = 0.6,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Accept or reject each snapshot by its size.

    A snapshot is accepted when its size is at least ``min_size`` and at
    least ``floor(ratio * size of the last accepted earlier snapshot)``.
    The rule depends on the last *accepted* size, so it is a fold in date
    order.  The fold runs with ``aggregate`` over each index's array of
    (date, size) pairs: one small element per snapshot date, never the
    member rows, so an index's array is bounded by its number of snapshot
    dates (at most one per session, about 252 a year) whatever the size of
    the holdings.  ``prior`` (index_code, size) gives the last accepted size
    already stored, for incremental runs.
    """
    per_index = sizes.groupBy("index_code").agg(
        F.array_sort(F.collect_list(F.struct("as_of_date", "size"))).alias("snaps")
    )
    if prior is not None:
        per_index = per_index.join(prior.select("index_code", F.col("size").alias("prior_size")), "index_code", "left")
    else:
        per_index = per_index.withColumn("prior_size", F.lit(None).cast("bigint"))

    init = F.struct(
        F.col("prior_size").cast("bigint").alias("last"),
        F.array().cast("array<struct<as_of_date:date,size:bigint,prev_size:bigint,accepted:boolean>>").alias("out"),
    )

    def step(acc, s):
        ok = (s["size"] >= F.lit(min_size)) & (
            acc["last"].isNull() | (s["size"] >= F.floor(F.lit(ratio) * acc["last"]))
        )
        row = F.struct(
            s["as_of_date"].alias("as_of_date"),
            s["size"].cast("bigint").alias("size"),
            acc["last"].alias("prev_size"),
            ok.alias("accepted"),
        )
        return F.struct(
            F.when(ok, s["size"].cast("bigint")).otherwise(acc["last"]).alias("last"),
            F.concat(acc["out"], F.array(row)).alias("out"),
        )

    folded = per_index.select("index_code", F.aggregate("snaps", init, step).alias("f"))
    return folded.select("index_code", F.inline("f.out"))


def diff_snapshots(members: DataFrame) -> DataFrame:
    """Symbols added, removed and continued against the previous snapshot of
    the same index (no gate).  One full outer join of each snapshot with its
    predecessor replaces three set operations."""
    dates = members.select("index_code", "as_of_date").distinct()
    w = Window.partitionBy("index_code").orderBy("as_of_date")
    dates = dates.withColumn("prev_date", F.lag("as_of_date").over(w))
    nxt = dates.filter(F.col("prev_date").isNotNull()).select(
        "index_code", F.col("prev_date").alias("src_date"), F.col("as_of_date").alias("next_date")
    )
    cur = members.select("index_code", "as_of_date", "symbol").join(dates, ["index_code", "as_of_date"])
    prev = (
        members.select("index_code", F.col("as_of_date").alias("src_date"), "symbol")
        .join(nxt, ["index_code", "src_date"])
        .select("index_code", F.col("next_date").alias("as_of_date"), "symbol", F.lit(True).alias("in_prev"))
    )
    cur = cur.withColumn("in_cur", F.lit(True))
    j = cur.join(prev, ["index_code", "as_of_date", "symbol"], "full_outer")
    j = j.join(dates.select("index_code", "as_of_date", F.col("prev_date").alias("pd")), ["index_code", "as_of_date"])
    return j.select(
        "index_code",
        "as_of_date",
        F.col("pd").alias("prev_date"),
        "symbol",
        F.when(F.col("in_prev").isNull(), "added")
        .when(F.col("in_cur").isNull(), "removed")
        .otherwise("continued")
        .alias("status"),
    )


def apply_snapshots(
    members: DataFrame,
    accepted: DataFrame,
    stored_open: DataFrame | None = None,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Membership intervals maintained from accepted snapshots in date order.

    ``members`` holds parsed snapshot rows; ``accepted`` the (index_code,
    as_of_date) pairs that passed the gate.  ``previous`` optionally holds the
    members of each index's last snapshot already applied, and
    ``stored_open`` the open interval rows already stored for those indexes;
    together they are the state an incremental run continues from.

    Applying snapshots one by one (close removed symbols at the day after
    the previous snapshot, open added symbols there, refresh continued ones)
    is equivalent to this: number the snapshots of each index 0..n (0 is the
    previous state), split each symbol's presence into runs of consecutive
    snapshots, and turn each run i..j into one interval

    * start: the first snapshot's date when i is the index's first snapshot,
      else the day after snapshot i-1;
    * end: NULL when j is the last snapshot, else the day after snapshot j;
    * name and sector: the first non-NULL values over snapshots i..j
      (a stored non-NULL value is never replaced);
    * last verified: the date of snapshot j when j > i, else NULL.

    A run that continues a stored open row updates that row instead.
    Returns the changed and new interval rows with a column ``change``
    ('opened', 'closed', 'continued', 'kept').
    """
    snaps = members.join(accepted.select("index_code", "as_of_date"), ["index_code", "as_of_date"], "left_semi")
    snaps = snaps.select("index_code", "as_of_date", "symbol", "name", "sector")
    if previous is not None:
        prev_rows = previous.select("index_code", "as_of_date", "symbol", "name", "sector")
        # only indexes that receive new snapshots continue from their previous state
        prev_rows = prev_rows.join(snaps.select("index_code").distinct(), "index_code", "left_semi")
        seq = prev_rows.withColumn("is_prev", F.lit(True)).unionByName(snaps.withColumn("is_prev", F.lit(False)))
    else:
        seq = snaps.withColumn("is_prev", F.lit(False))

    dates = seq.select("index_code", "as_of_date", "is_prev").distinct()
    wd = Window.partitionBy("index_code").orderBy("as_of_date")
    dates = dates.select(
        "index_code",
        "as_of_date",
        "is_prev",
        F.row_number().over(wd).alias("r"),
        F.lag("as_of_date").over(wd).alias("prev_date"),
        F.lead("as_of_date").over(wd).alias("next_date"),
    )
    rows = seq.drop("is_prev").join(dates, ["index_code", "as_of_date"])
    ws = Window.partitionBy("index_code", "symbol").orderBy("r")
    rows = rows.withColumn("run", F.col("r") - F.row_number().over(ws))

    def first_non_null(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull() & ~F.col("is_prev"), F.struct("r", c)))[c]

    runs = rows.groupBy("index_code", "symbol", "run").agg(
        F.min(F.struct("r", "as_of_date", "prev_date", "is_prev")).alias("first"),
        F.max(F.struct("r", "as_of_date", "next_date")).alias("last"),
        first_non_null("name").alias("name"),
        first_non_null("sector").alias("sector"),
    )
    runs = runs.select(
        "index_code",
        "symbol",
        F.col("first.is_prev").alias("from_prev"),
        F.col("first.as_of_date").alias("first_date"),
        F.col("first.prev_date").alias("first_prev_date"),
        F.col("last.as_of_date").alias("last_date"),
        F.col("last.next_date").alias("after_last"),
        F.col("first.r").alias("i"),
        F.col("last.r").alias("j"),
        "name",
        "sector",
    )
    start = F.when(F.col("first_prev_date").isNull(), F.col("first_date")).otherwise(
        F.date_add("first_prev_date", 1)
    )
    end = F.when(F.col("after_last").isNotNull(), F.date_add("last_date", 1))
    verified = F.when(F.col("j") > F.col("i"), F.col("last_date"))

    if stored_open is None:
        new = runs.filter(~F.col("from_prev")).select(
            "index_code",
            "symbol",
            F.col("name").alias("company_name"),
            "sector",
            start.alias("start_date"),
            end.alias("end_date"),
            F.lit(None).cast("bigint").alias("added_change_id"),
            F.lit(None).cast("bigint").alias("removed_change_id"),
            verified.alias("last_verified_asof"),
            F.when(end.isNull(), "opened").otherwise("closed").alias("change"),
        )
        return new

    # Incremental: a symbol's first run in the new sequence carries its
    # stored open row, if one exists; later runs always insert.
    wr = Window.partitionBy("index_code", "symbol").orderBy("i")
    runs = runs.withColumn("first_run", F.row_number().over(wr) == 1)
    open_rows = stored_open.select(
        "index_code",
        "symbol",
        F.col("start_date").alias("o_start"),
        F.col("company_name").alias("o_name"),
        F.col("sector").alias("o_sector"),
        F.col("last_verified_asof").alias("o_verified"),
        F.col("added_change_id").alias("o_added"),
        F.col("removed_change_id").alias("o_removed"),
        F.lit(True).alias("has_open"),
    )
    runs = runs.join(open_rows, ["index_code", "symbol"], "left")
    carries = F.col("first_run") & F.col("has_open").isNotNull()
    # updates come from the snapshots after the run's first one
    upd_verified = F.when(F.col("j") > F.col("i"), F.col("last_date"))
    carried = runs.filter(carries).select(
        "index_code",
        "symbol",
        F.coalesce("o_name", F.when(F.col("j") > F.col("i"), F.col("name"))).alias("company_name"),
        F.coalesce("o_sector", F.when(F.col("j") > F.col("i"), F.col("sector"))).alias("sector"),
        F.col("o_start").alias("start_date"),
        end.alias("end_date"),
        F.col("o_added").alias("added_change_id"),
        F.col("o_removed").alias("removed_change_id"),
        F.greatest("o_verified", upd_verified).alias("last_verified_asof"),
        F.when(end.isNull(), "continued").otherwise("closed").alias("change"),
    )
    inserted = runs.filter(~carries & ~F.col("from_prev")).select(
        "index_code",
        "symbol",
        F.col("name").alias("company_name"),
        "sector",
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(None).cast("bigint").alias("added_change_id"),
        F.lit(None).cast("bigint").alias("removed_change_id"),
        verified.alias("last_verified_asof"),
        F.when(end.isNull(), "opened").otherwise("closed").alias("change"),
    )
    return carried.unionByName(inserted)
