"""Daily returns of symbols and indexes, and holes in price histories.

A return compares a close with the close of the session just before.  Sessions are numbered, so that a missing bar is
seen as a jump in numbers and no older close stands in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import NEW_YORK, UNKNOWN_START, local_date
from tidemark.plans.common import landed
from tidemark.plans.membership import MEMBER_BAR_PANEL_SQL, REBUILD_MEMBERSHIP_SQL, membership_intervals, on_member_days
from tidemark.plans.prices import REFRESH_EQUITY_BARS_SQL, equity_bars


def session_numbers(calendar: DataFrame) -> DataFrame:
    """Session days with their number from 1; as many rows as the calendar has days, so they can be broadcast."""
    days = calendar.where("is_session").select(F.col("day").alias("trade_date"))
    return days.withColumn("session", F.row_number().over(Window.orderBy("trade_date")))


def session_closes(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Each symbol's closes by session number."""
    bars = equity_bars(spark, landed_dir, warehouse_root).select("symbol", local_date("ts", NEW_YORK).alias("trade_date"), "close")
    return bars.join(F.broadcast(session_numbers(landed(spark, landed_dir).calendar_days)), "trade_date")


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``ret``, the change since the session before; NULL without a close above 0 there."""
    before = Window.partitionBy("symbol").orderBy("session")
    known = (F.lag("session").over(before) == F.col("session") - 1) & (F.lag("close").over(before) > 0)
    return closes.withColumn("ret", F.when(known, F.col("close") / F.lag("close").over(before) - 1))


def index_returns(returns: DataFrame, intervals: DataFrame) -> DataFrame:
    """Plain mean of the members' returns for each index and day."""
    members = on_member_days(returns.select("symbol", "trade_date", "ret"), intervals)
    return members.groupBy("index_code", "trade_date").agg(F.count("*").alias("members"), F.count("ret").alias("priced"), F.avg("ret").alias("ret"))


def index_equal_weight_returns(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Daily equal-weighted return of each index over those who were members that day."""
    returns = daily_returns(session_closes(spark, landed_dir, warehouse_root))
    return index_returns(returns, membership_intervals(spark, landed_dir, warehouse_root))


def bar_gaps(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Runs of sessions without a bar between a symbol's first and last one."""
    closes = session_closes(spark, landed_dir, warehouse_root)
    following = F.lead("session").over(Window.partitionBy("symbol").orderBy("session"))
    gaps = closes.withColumn("next", following).where("next > session + 1")
    days = session_numbers(landed(spark, landed_dir).calendar_days)
    first, last = (F.broadcast(days.select(F.col("session").alias(f"{end}_session"), F.col("trade_date").alias(end))) for end in ("gap_start", "gap_end"))
    found = gaps.join(first, F.col("gap_start_session") == F.col("session") + 1).join(last, F.col("gap_end_session") == F.col("next") - 1)
    return found.select("symbol", "gap_start", "gap_end", (F.col("next") - F.col("session") - 1).cast("long").alias("sessions"))


def index_change_study(spark: SparkSession, landed_dir: str, window: int = 10, warehouse_root: str | None = None) -> DataFrame:
    """Average return of symbols that join or leave an index, by session around the change, beside the index's own.

    Session 0 is the change's date or the next session after it; changes after the calendar's end have none.
    """
    calendar, intervals = landed(spark, landed_dir).calendar_days, membership_intervals(spark, landed_dir, warehouse_root)
    returns = daily_returns(session_closes(spark, landed_dir, warehouse_root)).where("ret IS NOT NULL")
    joined = intervals.where(F.col("start_date") != UNKNOWN_START).select("index_code", "symbol", F.lit("ADD").alias("action"), F.col("start_date").alias("day"))
    left = intervals.where("end_date IS NOT NULL").select("index_code", "symbol", F.lit("REMOVE").alias("action"), F.col("end_date").alias("day"))
    days = calendar.join(session_numbers(calendar).withColumnRenamed("trade_date", "day"), "day", "left")
    following = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.select("day", F.min("session").over(following).alias("first_session"))  # as many rows as the calendar
    around = F.explode(F.sequence(F.lit(-window), F.lit(window))).alias("day_offset")
    changes = joined.union(left).distinct().join(F.broadcast(days), "day").select("index_code", "symbol", "action", "first_session", around)
    changes = changes.withColumn("session", F.col("first_session") + F.col("day_offset"))
    own = changes.join(returns, ["symbol", "session"])
    index = index_returns(returns, intervals).select("index_code", "trade_date", F.col("ret").alias("index_ret"))
    return own.join(index, ["index_code", "trade_date"]).groupBy("index_code", "action", "day_offset").agg(
        F.count("*").alias("changes"), F.avg("ret").alias("mean_ret"), F.avg("index_ret").alias("mean_index_ret")
    )


RETURNS_SQL = f"""
s AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM calendar_days WHERE is_session),
c AS (SELECT b.symbol, s.day, s.n, b.close FROM ({REFRESH_EQUITY_BARS_SQL}) b
      JOIN s ON s.day = CAST(timezone('America/New_York', b.ts) AS DATE)),
r AS (SELECT c.symbol, c.day, c.n, c.close / p.close - 1 AS ret FROM c JOIN c p ON p.symbol = c.symbol AND p.n = c.n - 1 AND p.close > 0),
ix AS (SELECT m.index_code, m.trade_date, count(*) AS members, count(r.ret) AS priced, avg(r.ret) AS ret
       FROM ({MEMBER_BAR_PANEL_SQL}) m LEFT JOIN r ON r.symbol = m.symbol AND r.day = m.trade_date GROUP BY ALL)
"""

INDEX_EQUAL_WEIGHT_RETURNS_SQL = f"WITH {RETURNS_SQL} SELECT * FROM ix"

BAR_GAPS_SQL = f"""
WITH {RETURNS_SQL},
missing AS (
  SELECT x.symbol, s.day, s.n - row_number() OVER (PARTITION BY x.symbol ORDER BY s.n) AS run
  FROM (SELECT symbol, min(n) AS low, max(n) AS high FROM c GROUP BY symbol) x JOIN s ON s.n BETWEEN x.low AND x.high
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.symbol = x.symbol AND c.n = s.n))
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS sessions FROM missing GROUP BY symbol, run
"""

INDEX_CHANGE_STUDY_SQL = f"""
WITH {RETURNS_SQL},
i AS ({REBUILD_MEMBERSHIP_SQL}),
ch AS (SELECT index_code, symbol, 'ADD' AS action, start_date AS d FROM i WHERE start_date <> DATE '1900-01-01'
       UNION SELECT index_code, symbol, 'REMOVE', end_date FROM i WHERE end_date IS NOT NULL),
z AS (SELECT ch.*, (SELECT min(s.n) FROM s WHERE s.day >= ch.d) AS n0 FROM ch)
SELECT z.index_code, z.action, CAST(r.n - z.n0 AS INT) AS day_offset, count(*) AS changes,
       avg(r.ret) AS mean_ret, avg(ix.ret) AS mean_index_ret
FROM z JOIN r ON r.symbol = z.symbol AND r.n BETWEEN z.n0 - 10 AND z.n0 + 10
JOIN ix ON ix.index_code = z.index_code AND ix.trade_date = r.day AND ix.ret IS NOT NULL
GROUP BY ALL
"""
