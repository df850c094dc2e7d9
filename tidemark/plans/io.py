"""Table-level jobs: delimited export and load, SQL over stored tables,
table creation and cascading deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import membership as M
from tidemark.plans.common import landed, log, warehouse
from tidemark.sources.delimited import export_delimited, load_delimited, read_delimited
from tidemark.sources.landed import LANDED_TABLES, read_landed
from tidemark.storage import Warehouse
from tidemark.tables import CHANGE_LOG, CONSTITUENTS, SNAPSHOTS, SOURCES, STORED_TABLES, TableSpec


def export_csv(spark: SparkSession, landed_dir: str, sep: str = ",", warehouse_root: str | None = None) -> DataFrame:
    """Export the change events to delimited files with a header and return
    them read back with the table's schema (NULL and '' kept apart)."""
    wh = warehouse(spark, warehouse_root, "export_csv")
    events = read_landed(spark, landed_dir, "change_events")
    path = f"{wh.root}/exports/change_events"
    export_delimited(events, path, sep)
    return read_delimited(spark, path, events.schema, sep)


def load_csv(spark: SparkSession, landed_dir: str, sep: str = ",", warehouse_root: str | None = None) -> DataFrame:
    """Append a delimited file to an empty typed table by column position,
    all rows or none, and return the table after the load."""
    wh = warehouse(spark, warehouse_root, "load_csv")
    events = read_landed(spark, landed_dir, "change_events")
    path = f"{wh.root}/exports/change_events"
    export_delimited(events, path, sep)
    target = f"{wh.root}/loaded/change_events"
    spark.createDataFrame([], events.schema).write.mode("errorifexists").parquet(target)
    append_delimited(spark, path, target, events.schema, sep)
    return spark.read.schema(events.schema).parquet(target)


def append_delimited(spark: SparkSession, path: str, target: str, schema, sep: str = ",") -> int:
    """Type every row of the delimited files first (any bad field raises and
    nothing is written), then append them to the Parquet table ``target``."""
    rows = load_delimited(spark, path, schema, sep)
    rows.write.mode("append").parquet(target)
    n = rows.count()
    log.info("load_csv: appended %d rows to %s", n, target)
    return n


# -- SQL over stored tables -------------------------------------------------------


def in_list(name: str, values) -> tuple[str, dict]:
    """Placeholders and arguments for an IN list: ``IN ({placeholders})``."""
    values = list(values)
    names = [f"{name}_{i}" for i in range(len(values))]
    return ", ".join(f":{n}" for n in names), dict(zip(names, values))


def register_views(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> list[str]:
    """Register landed tables, and the stored tables of a warehouse when one
    is given, as temporary views named after them (``price_data.x`` as
    ``price_data_x``)."""
    names = []
    for t in LANDED_TABLES:
        read_landed(spark, landed_dir, t).createOrReplaceTempView(t)
        names.append(t)
    if warehouse_root:
        wh = Warehouse(spark, warehouse_root)
        for spec in STORED_TABLES:
            if wh.exists(spec):
                view = spec.name.replace(".", "_")
                wh.read(spec).createOrReplaceTempView(view)
                names.append(view)
    return names


DEFAULT_QUERY = """
SELECT upper(trim(b.symbol)) AS symbol, count(*) AS landed_rows, min(b.landed_at) AS first_landed,
       max(b.landed_at) AS last_landed
FROM bar_feed b
WHERE upper(trim(b.symbol)) IN (SELECT upper(trim(w.symbol)) FROM watchlist w WHERE w.asset_type IN ({types}))
  AND b.landed_at >= :since
GROUP BY upper(trim(b.symbol))
"""


def query_tables(
    spark: SparkSession,
    landed_dir: str,
    query: str | None = None,
    args: dict | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Run caller-written parameterised SQL over the registered views.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text; ``in_list`` expands an IN list into one marker per value.  The
    default query counts landed bars since 2020 of the watchlist symbols of
    the asset types bound to its IN list; the universe itself is a subquery,
    so no symbol list passes through the driver.
    """
    register_views(spark, landed_dir, warehouse_root)
    if query is None:
        placeholders, list_args = in_list("type", ["equity"])
        query = DEFAULT_QUERY.format(types=placeholders)
        args = {**list_args, "since": dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)}
    return spark.sql(query, args=args or {})


# -- table creation -------------------------------------------------------------


def create_tables(spark: SparkSession, landed_dir: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Create the fourteen stored tables empty and describe them.

    Returns one row per declared column: table, position, name, type,
    nullability and position in the natural key.
    """
    wh = warehouse(spark, warehouse_root, "create_tables")
    rows = []
    for spec in STORED_TABLES:
        wh.ensure(spec)
        stored = wh.read(spec).schema
        for pos, f in enumerate(spec.schema.fields, start=1):
            rows.append(
                (
                    spec.name,
                    pos,
                    f.name,
                    stored[f.name].dataType.simpleString(),
                    f.nullable,
                    spec.key.index(f.name) + 1 if f.name in spec.key else None,
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, nullable boolean, key_position int",
    )


# -- cascading delete -----------------------------------------------------------


def delete_index(wh: Warehouse, index_code: str) -> None:
    """Delete one index's events, intervals and snapshots together.

    References from remaining intervals to events that no longer exist
    become NULL.  These tables are dimension-sized (events, intervals and
    snapshot rows of indexes), so each is rewritten whole.
    """
    keep = F.col("index_code") != index_code
    log_rows = wh.read(CHANGE_LOG).filter(keep)
    ids = log_rows.select(F.col("change_id").alias("_id"))
    iv = wh.read(CONSTITUENTS).filter(keep)
    for ref in ("added_change_id", "removed_change_id"):
        iv = iv.join(ids.withColumn(ref, F.col("_id")).withColumn("_ok_" + ref, F.lit(True)).drop("_id"), ref, "left")
        iv = iv.withColumn(ref, F.when(F.col("_ok_" + ref), F.col(ref))).drop("_ok_" + ref)
    snaps = wh.read(SNAPSHOTS).filter(keep)
    # events last: while their index is still stored, a job that was stopped can be run again
    for spec, df in ((CONSTITUENTS, iv), (SNAPSHOTS, snaps), (CHANGE_LOG, log_rows)):
        wh.overwrite(spec, df, partitions_only=False)


def cascade_delete(
    spark: SparkSession, landed_dir: str, index_code: str = "DVX50", warehouse_root: str | None = None
) -> DataFrame:
    """Delete one index from the event log, intervals and snapshots, and count
    the rows left per table and index.  Tables that the warehouse lacks are
    first filled from the landed data; existing ones only lose the index."""
    wh = warehouse(spark, warehouse_root, "cascade_delete")
    lt = landed(spark, landed_dir)
    members = M.parse_holdings(lt.holdings_feed)
    log_rows = M.event_log(lt.change_events)
    snapshots = members.withColumnRenamed("name", "company_name").withColumns({"accepted": F.lit(True), "late": F.lit(False)})
    filled = ((CHANGE_LOG, log_rows), (CONSTITUENTS, M.rebuild_intervals(log_rows, members)), (SNAPSHOTS, snapshots))
    for spec, rows in filled:
        if not wh.exists(spec):
            wh.overwrite(spec, rows)
    delete_index(wh, index_code)
    parts = []
    for label, spec in (("events", CHANGE_LOG), ("intervals", CONSTITUENTS), ("snapshots", SNAPSHOTS)):
        parts.append(wh.read(spec).groupBy("index_code").agg(F.count("*").alias("rows"))
                     .select(F.lit(label).alias("table_name"), "index_code", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cascade_delete_sql(index_code: str = "DVX50") -> str:
    from tidemark.plans import membership as PM

    return f"""
SELECT 'events' AS table_name, index_code, count(*) AS rows FROM ({PM.APPEND_EVENTS_SQL})
WHERE index_code <> '{index_code}' GROUP BY ALL
UNION ALL
SELECT 'intervals', index_code, count(*) FROM ({PM.REBUILD_MEMBERSHIP_SQL}) WHERE index_code <> '{index_code}' GROUP BY ALL
UNION ALL
SELECT 'snapshots', index_code, count(*) FROM ({PM.PARSE_HOLDINGS_SQL}) WHERE index_code <> '{index_code}' GROUP BY ALL
"""


CASCADE_DELETE_SQL = cascade_delete_sql()


# -- withdrawing a source ---------------------------------------------------------


def remove_sources(wh: Warehouse, url_prefix: str) -> None:
    """Delete the sources whose url starts with ``url_prefix``.  What refers to them stays, without the reference."""
    gone = wh.read(SOURCES).filter(F.col("url").startswith(url_prefix)).select("source_id", F.lit(True).alias("gone"))
    cleared = F.col("gone") | F.coalesce(F.col("source_url").startswith(url_prefix), F.lit(False))
    for spec, lost in ((CHANGE_LOG, cleared), (SNAPSHOTS, F.col("gone"))):
        rows = wh.read(spec).join(gone, "source_id", "left").withColumn("lost", F.coalesce(lost, F.lit(False)))
        touched = rows.filter("lost").select("index_code").distinct()
        references = [c for c in ("source_id", "source_url") if c in spec.columns]
        kept = {c: F.when(~F.col("lost"), F.col(c)) for c in references}
        wh.overwrite(spec, rows.join(touched, "index_code", "left_semi").withColumns(kept))
    # last, so that a job that was stopped finds them again
    wh.overwrite(SOURCES, wh.read(SOURCES).filter(~F.col("url").startswith(url_prefix)))


def delete_source(
    spark: SparkSession, landed_dir: str, url_prefix: str = "https://wiki.example-encyclo.test/", warehouse_root: str | None = None
) -> DataFrame:
    """Withdraw a source site and return the event log, which keeps all events.
    A warehouse without a log is first filled from the landed events."""
    from tidemark.plans.membership import append_with_sources

    wh = warehouse(spark, warehouse_root, "delete_source")
    if not wh.exists(CHANGE_LOG):
        append_with_sources(wh, landed(spark, landed_dir).change_events)
    remove_sources(wh, url_prefix)
    return wh.read(CHANGE_LOG).select("change_id", "event_hash", "index_code", "source_url")


def _delete_source_sql() -> str:
    from tidemark.plans.membership import APPEND_EVENTS_SQL

    return f"""
SELECT change_id, event_hash, index_code,
       CASE WHEN NOT starts_with(source_url, 'https://wiki.example-encyclo.test/') THEN source_url END AS source_url
FROM ({APPEND_EVENTS_SQL})
"""


DELETE_SOURCE_SQL = _delete_source_sql()
