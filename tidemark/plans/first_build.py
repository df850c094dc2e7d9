"""First membership build of registered indexes, from fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import event_hash
from tidemark.operators import extract as X
from tidemark.operators import membership as M
from tidemark.operators.merge import first_by
from tidemark.plans.common import landed, log, warehouse
from tidemark.plans.membership import replace_intervals
from tidemark.plans.pages import merge_source_rows, source_rows
from tidemark.session import cut_lineage, discard
from tidemark.sources.pages import page_table_rows
from tidemark.storage import Warehouse
from tidemark.tables import CHANGE_LOG, INDICES, SNAPSHOTS

INDEXES = ("TXC100", "MDX400", "SMX600", "DVX50")
#: What makes two scraped changes the same event.
CHANGE = ["index_code", "action", "symbol", "effective_date"]


def register_indexes(wh: Warehouse, codes: tuple[str, ...]) -> DataFrame:
    """Add the codes that the index registry lacks, and return the registered code of each."""
    new = wh.spark.createDataFrame([(code,) for code in codes], "code string")
    new = new.select(F.xxhash64("code").alias("index_id"), "code", F.col("code").alias("name"), F.current_timestamp().alias("created_at"))
    wh.insert_missing(INDICES, new)
    return wh.read(INDICES).filter(F.col("code").isin(*codes)).select("code")


def split_by_index(rows: DataFrame, named: Column, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of registered indexes, with their ``index_code``, and all others, with the name that isn't registered.

    ``named`` is what a row calls its index, in any case.
    """
    known = registry.select(F.lower("code").alias("_name"), F.col("code").alias("index_code"))
    rows = rows.withColumn("_named", F.lower(named)).drop("index_code")
    accepted = rows.join(known, F.col("_named") == F.col("_name")).drop("_name", "_named")
    refused = rows.join(known, F.col("_named") == F.col("_name"), "left_anti").withColumnRenamed("_named", "refused_index")
    return accepted, refused


def page_index(url: str = "url") -> Column:
    """The index that a page belongs to: the first segment of its path."""
    return F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/+([^/?#]+)", 1)


def append_page_changes(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Log scraped changes that the event log lacks, each once and as it first arrived; returns them.

    Ids ascend in order of arrival and follow those already stored.
    """
    arrival = ["fetched_at", "url", "seq"]
    first = first_by(changes.select(*CHANGE, *arrival), CHANGE, arrival)
    new = first.join(wh.read(CHANGE_LOG).select(*CHANGE), CHANGE, "left_anti")
    last_id = wh.read(CHANGE_LOG).agg(F.max("change_id")).first()[0] or 0
    numbered = new.repartitionByRange(*arrival).sortWithinPartitions(*arrival).withColumn("change_id", F.monotonically_increasing_id() + last_id + 1)
    none = F.lit(None).cast("string")
    return wh.append(
        CHANGE_LOG,
        numbered.select(
            "change_id", *CHANGE, F.lit("UNKNOWN").alias("effective_session"), F.col("url").alias("source_url"), F.xxhash64("url").alias("source_id"),
            event_hash("index_code", "action", "symbol", none, "effective_date", none).alias("event_hash"),
        ),
    )


def page_members(members: DataFrame) -> DataFrame:
    """Each index's members on its latest fetched page that lists any, as snapshot rows."""
    page = members.groupBy("index_code").agg(F.max(F.struct("fetched_at", "url")).alias("page")).select("index_code", "page.*")
    listed = first_by(members.join(page, ["index_code", "fetched_at", "url"], "left_semi"), ["index_code", "symbol"], ["pos"])
    return listed.select("index_code", F.to_date("fetched_at").alias("as_of_date"), "symbol", "name", "sector", F.xxhash64("url").alias("source_id"))


def rebuild_from_pages(spark: SparkSession, landed_dir: str, indexes: tuple[str, ...] = INDEXES, warehouse_root: str | None = None) -> DataFrame:
    """Build the membership of ``indexes`` from landed pages and holdings.

    Changes scraped from pages fill the event log.  Each index is seeded by its newest holdings snapshot or, without
    one, by its newest member page.  The replay of the log from there replaces the stored intervals.  Pages and holdings
    of other indexes are counted in the log file and stored nowhere.  Returns the intervals with the pages that opened
    and closed them.
    """
    wh, lt = warehouse(spark, warehouse_root, "rebuild_from_pages"), landed(spark, landed_dir)
    registry = register_indexes(wh, indexes)
    pages, other_pages = split_by_index(lt.news_pages, page_index(), registry)
    holdings, other_holdings = split_by_index(M.parse_holdings(lt.holdings_feed), F.col("index_code"), registry)
    for kind, refused in (("pages", other_pages), ("holdings", other_holdings)):
        for row in refused.groupBy("refused_index").count().orderBy(F.desc("count")).limit(20).collect():
            log.warning("%d %s of the unregistered index %r are left out", row["count"], kind, row["refused_index"])

    merge_source_rows(wh, source_rows(pages))
    tables = cut_lineage(page_table_rows(pages))  # pages are parsed once
    changes, _ = split_by_index(X.change_events(tables), page_index(), registry)
    append_page_changes(wh, changes)
    listed, _ = split_by_index(X.members_by_header(tables), page_index(), registry)
    from_holdings = M.latest_snapshot(holdings)
    from_pages = page_members(listed).join(from_holdings.select("index_code"), "index_code", "left_anti")
    seed = cut_lineage(from_holdings.unionByName(from_pages, allowMissingColumns=True))
    stored = seed.withColumnRenamed("name", "company_name").withColumns({"accepted": F.lit(True), "late": F.lit(False)})
    wh.insert_missing(SNAPSHOTS, stored)

    events = wh.read(CHANGE_LOG).join(registry.withColumnRenamed("code", "index_code"), "index_code", "left_semi")
    intervals = cut_lineage(M.rebuild_intervals(events, seed))
    replace_intervals(wh, intervals, events.select("index_code").union(seed.select("index_code")).distinct())
    for side in ("added", "removed"):
        source = events.select("index_code", F.col("change_id").alias(f"{side}_change_id"), F.col("source_url").alias(f"{side}_url"))
        intervals = intervals.join(source, ["index_code", f"{side}_change_id"], "left")
    discard(tables, seed)
    return intervals.select("index_code", "symbol", "start_date", "end_date", "company_name", "sector", "added_url", "removed_url")
