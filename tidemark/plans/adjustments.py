"""Adjusted prices on one basis, and reports that need them.

A provider restates all adjusted closes of a symbol after each dividend or split, but a daily load brings only the last
days.  So the stored closes of one symbol rest on as many bases as it had landings.  A day that two landings share shows
by how much the later basis differs from the earlier one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import NEW_YORK, clean_symbol, local_date, utc_date
from tidemark.operators import prices as P
from tidemark.plans.common import landed, warehouse
from tidemark.storage import Warehouse
from tidemark.tables import CRYPTO_BARS, REBASED_BARS

REBASED_COLUMNS = ["symbol", "ts", "close", "landed_adj_close", "adj_close"]
_LANDING = ["landed", "landing_id"]


def bar_versions(rows: DataFrame) -> DataFrame:
    """One row per bar and landing, with its factor (adjusted by plain close) and the landing that brought the bar before.

    A factor needs two closes above 0.  Of several rows of a landing for one bar, that with the greatest adjusted close
    counts, then the greatest close.  Landings without a time or number come first.
    """
    first = F.lit(-(1 << 63))
    named = rows.select("symbol", "ts", "close", "adj_close", F.coalesce(F.unix_micros("landed_at"), first).alias("landed"), F.coalesce("landing_id", first).alias("landing_id"))
    # dealt out once by bar, which serves both the groups and the window
    best = named.repartition("symbol", "ts").groupBy("symbol", "ts", *_LANDING).agg(F.max(F.struct("adj_close", "close")).alias("best"))
    versions = best.select("symbol", "ts", *_LANDING, "best.close", "best.adj_close")
    versions = versions.withColumn("factor", F.when((F.col("adj_close") > 0) & (F.col("close") > 0), F.col("adj_close") / F.col("close")))
    bar = Window.partitionBy("symbol", "ts").orderBy(*_LANDING)
    before = {f"{c}_before": F.lag(c).over(bar) for c in (*_LANDING, "factor")}
    return versions.withColumns(before | {"stored": F.lead("landing_id").over(bar).isNull()})


def landing_scales(landings: pd.DataFrame) -> pd.DataFrame:
    """By how much to multiply what each landing of one symbol brought, so that all rest on the last one's basis.

    A landing's basis is ``ratio`` times that of the earlier landing it is tied to; without a tie it is taken to be that
    of the landing just before.
    """
    landings = landings.sort_values(_LANDING, ignore_index=True)
    place = {key: k for k, key in enumerate(zip(landings["landed"], landings["landing_id"], strict=True))}
    basis = np.ones(len(landings))
    for k, (ratio, *tied) in enumerate(zip(landings["ratio"], landings["tied_landed"], landings["tied_id"], strict=True)):
        if not np.isnan(ratio):
            basis[k] = basis[place[tuple(tied)]] * ratio
        elif k:
            basis[k] = basis[k - 1]
    return landings[["symbol", *_LANDING]].assign(scale=basis[-1] / basis)


def rebase(rows: DataFrame) -> DataFrame:
    """Stored bars from landed ones, with all adjusted closes of a symbol on the basis of its last landing.

    ``rows`` are session bars (symbol, ts, close, adj_close, landed_at, landing_id).  A landing is tied to the stored
    bars by the latest day that both have with a factor.  Only the list of a symbol's landings, not its bars, is
    gathered in one task.
    """
    versions = bar_versions(rows)
    tie = F.struct("ts", F.col("landed_before").alias("landed"), F.col("landing_id_before").alias("id"), (F.col("factor") / F.col("factor_before")).alias("ratio"))
    both = F.col("factor").isNotNull() & F.col("factor_before").isNotNull()
    ties = versions.groupBy("symbol", *_LANDING).agg(F.max(F.when(both, tie)).alias("tie"))
    # a landing without a tie names itself, as a NULL would turn the numbers into floats
    tied = [F.coalesce("tie.landed", "landed").alias("tied_landed"), F.coalesce("tie.id", "landing_id").alias("tied_id")]
    ties = ties.select("symbol", *_LANDING, *tied, "tie.ratio")
    scales = ties.groupBy("symbol").applyInPandas(landing_scales, "symbol string, landed long, landing_id long, scale double")
    stored = versions.where("stored").join(scales, ["symbol", *_LANDING])
    return stored.select("symbol", "ts", "close", F.col("adj_close").alias("landed_adj_close"), (F.col("adj_close") * F.col("scale")).alias("adj_close"))


def _rebased(spark: SparkSession, landed_dir: str) -> DataFrame:
    lt = landed(spark, landed_dir)
    return rebase(P.clean_aligned(P.choose_source(P.primary_bars(lt.bar_feed), P.fallback_bars(lt.bar_fallback)), lt.calendar_days))


def rebase_adjusted_bars(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write every symbol's bars with adjusted closes on one basis, so that old and new prices compare."""
    wh = warehouse(spark, warehouse_root, "rebase_adjusted_bars")
    bars = _rebased(spark, landed_dir).withColumn("year", F.year(utc_date("ts")))
    return wh.overwrite(REBASED_BARS, bars, partitions_only=False).select(*REBASED_COLUMNS)


# -- watchlist -------------------------------------------------------------------


def price_summary(prices: DataFrame) -> DataFrame:
    """Latest price, return over one year and deepest fall from a peak for each (asset_type, symbol).

    ``prices`` has one price a day; those that are missing or not above 0 don't count.  The return compares with the
    latest price at least a year old.
    """
    known = prices.where("date IS NOT NULL AND price > 0 AND NOT isnan(price)")
    item = Window.partitionBy("asset_type", "symbol")
    known = known.withColumns({"peak": F.max("price").over(item.orderBy("date")), "last_date": F.max("date").over(item)})
    year_old = F.when(F.col("date") <= F.add_months("last_date", -12), F.struct("date", "price"))
    latest = F.max(F.struct("date", "price"))
    return known.groupBy("asset_type", "symbol").agg(
        F.count("*").alias("prices"),
        F.max("date").alias("last_date"),
        latest["price"].alias("last_price"),
        (latest["price"] / F.max(year_old)["price"] - 1).alias("ret_1y"),
        F.min(F.col("price") / F.col("peak") - 1).alias("max_fall"),
    )


def watchlist_report(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Latest price, one-year return and deepest fall of every watched equity and crypto pair.

    Prices come from the tables of a warehouse, if one is given, else from the landed files.  Who has no price is listed
    with none.
    """
    lt = landed(spark, landed_dir)
    watched = lt.watchlist.select("asset_type", clean_symbol("symbol").alias("symbol")).where("symbol IS NOT NULL").distinct()
    if warehouse_root:
        wh = Warehouse(spark, warehouse_root)
        equities, pairs = wh.read(REBASED_BARS), wh.read(CRYPTO_BARS)
    else:
        equities, pairs = _rebased(spark, landed_dir), P.latest_crypto(P.crypto_bars(lt.crypto_feed))
    equities = equities.select(F.lit("equity").alias("asset_type"), "symbol", local_date("ts", NEW_YORK).alias("date"), F.col("adj_close").alias("price"))
    pairs = pairs.select(F.lit("crypto").alias("asset_type"), "symbol", "date", F.col("close").alias("price"))
    summary = price_summary(equities.unionByName(pairs).join(watched, ["asset_type", "symbol"], "left_semi"))
    return watched.join(summary, ["asset_type", "symbol"], "left").withColumn("prices", F.coalesce("prices", F.lit(0)))
