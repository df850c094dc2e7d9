"""What moved an index: the sectors that it holds, and figures released about the economy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import membership as M
from tidemark.operators import releases as RL
from tidemark.plans.common import landed
from tidemark.plans.membership import PARSE_HOLDINGS_SQL
from tidemark.plans.releases import VINTAGES_SQL
from tidemark.plans.returns import RETURNS_SQL, daily_returns, index_equal_weight_returns, session_closes
from tidemark.sources.landed import one_feed

# -- sectors -----------------------------------------------------------------------


def snapshot_days(members: DataFrame, calendar: DataFrame) -> DataFrame:
    """The snapshot of each index that was known before each session: its latest one of an earlier day, however old."""
    sessions = calendar.where("is_session").select(F.col("day").alias("trade_date"))
    following = F.lead("as_of_date").over(Window.partitionBy("index_code").orderBy("as_of_date"))
    snapshots = members.select("index_code", "as_of_date").where("as_of_date IS NOT NULL").distinct().withColumn("next", following)
    end = calendar.agg(F.max("day").alias("calendar_end"))  # one row
    spans = snapshots.join(F.broadcast(end)).withColumn("until", F.least("next", "calendar_end")).where("as_of_date < until")
    days = spans.select("index_code", "as_of_date", F.explode(F.sequence(F.date_add("as_of_date", 1), "until")).alias("trade_date"))
    return days.join(F.broadcast(sessions), "trade_date")  # as many as the calendar has days


def sector_contributions(members: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each sector's share of an index fund's return by month.

    A member counts on a day if it has a return and a weight above 0 in the snapshot known before.  The weights of those
    who count are scaled to add up to 1, so a month's contributions add up to the sum of the fund's daily returns.
    """
    held = members.where("weight > 0").select("index_code", "as_of_date", "symbol", "sector", "weight")
    daily = held.join(snapshot_days(members, calendar), ["index_code", "as_of_date"]).join(returns.where("ret IS NOT NULL"), ["symbol", "trade_date"])
    fund = Window.partitionBy("index_code", "trade_date")  # as many rows as an index has members
    daily = daily.withColumn("contribution", F.col("ret") * F.col("weight") / F.sum("weight").over(fund))
    return daily.groupBy("index_code", F.to_date(F.trunc("trade_date", "month")).alias("month"), "sector").agg(
        F.count_distinct("symbol").alias("members"), F.sum("contribution").alias("contribution")
    )


def fund_attribution(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """What each sector contributed to an index fund's return, by month."""
    lt = landed(spark, landed_dir)
    returns = daily_returns(session_closes(spark, landed_dir, warehouse_root)).select("symbol", "trade_date", "ret")
    return sector_contributions(M.parse_holdings(one_feed(lt.holdings_feed, lt.holdings_full)), returns, lt.calendar_days)


_BOTH_FEEDS = """FROM (SELECT * REPLACE (2 * ord AS ord) FROM holdings_feed
                       UNION ALL BY NAME SELECT * REPLACE (2 * ord + 1 AS ord) FROM holdings_full)"""

FUND_ATTRIBUTION_SQL = f"""
WITH {RETURNS_SQL},
h AS ({PARSE_HOLDINGS_SQL.replace("FROM holdings_feed", _BOTH_FEEDS)}),
d AS (SELECT x.index_code, s.day, max(x.as_of_date) AS as_of_date
      FROM (SELECT DISTINCT index_code, as_of_date FROM h) x JOIN s ON x.as_of_date < s.day GROUP BY ALL),
m AS (SELECT d.index_code, d.day, h.symbol, h.sector, r.ret * h.weight / sum(h.weight) OVER (PARTITION BY d.index_code, d.day) AS part
      FROM d JOIN h ON h.index_code = d.index_code AND h.as_of_date = d.as_of_date AND h.weight > 0
      JOIN r ON r.symbol = h.symbol AND r.day = d.day AND r.ret IS NOT NULL)
SELECT index_code, date_trunc('month', day)::DATE AS month, sector, count(DISTINCT symbol) AS members, sum(part) AS contribution
FROM m GROUP BY ALL
"""

# -- releases ----------------------------------------------------------------------


def release_directions(vintages: DataFrame, days: DataFrame) -> DataFrame:
    """Whether the newest figure that a series released on a day is above, below or equal to the one before it.

    Both are taken as known that day, so later revisions don't matter.  ``days`` (release_date) bounds the days looked
    at.  A series' vintages meet all its release days only to find the observation before the newest one: a date for each
    day, which Spark keeps in a hash table without sorting the joined rows.  Values are then looked up for these two alone.
    """
    released = RL.first_release(vintages).join(F.broadcast(days), "release_date", "left_semi")
    figures = released.groupBy("series_id", "release_date").agg(F.max("reference_date").alias("newest"))
    live = (F.col("realtime_start") <= F.col("release_date")) & (F.col("release_date") <= F.col("realtime_end"))
    earlier = vintages.join(figures, "series_id").where(live & (F.col("reference_date") < F.col("newest")))
    pairs = earlier.groupBy("series_id", "release_date", "newest").agg(F.max("reference_date").alias("previous"))
    compared = pairs.select("series_id", "release_date", "newest", F.explode(F.array("newest", "previous")).alias("reference_date"))
    known = vintages.join(compared, ["series_id", "reference_date"]).where(live)
    value = F.struct("realtime_start", "value")
    is_newest = F.col("reference_date") == F.col("newest")
    both = known.groupBy("series_id", "release_date").agg(F.max(F.when(is_newest, value))["value"].alias("now"), F.max(F.when(~is_newest, value))["value"].alias("before"))
    direction = F.when(F.col("now") > F.col("before"), "up").when(F.col("now") < F.col("before"), "down").when(F.col("now") == F.col("before"), "same")
    return both.select("series_id", "release_date", direction.alias("direction")).where("direction IS NOT NULL")


def release_reaction(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Mean return of each index on release days of each series, by whether the figure rose or fell.

    A release on a day without trading counts on the next session.
    """
    lt = landed(spark, landed_dir)
    following = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    session = F.min(F.when(F.col("is_session"), F.col("day"))).over(following)
    days = lt.calendar_days.select(F.col("day").alias("release_date"), session.alias("trade_date")).where("trade_date IS NOT NULL")
    directions = release_directions(RL.parse_vintages(lt.vintage_obs), days.select("release_date")).join(F.broadcast(days), "release_date")
    releases = directions.groupBy("series_id", "direction", "trade_date").agg(F.count("*").alias("n"))

    returns = index_equal_weight_returns(spark, landed_dir, warehouse_root).where("ret IS NOT NULL").select("index_code", "trade_date", "ret")
    usual = returns.groupBy("index_code").agg(F.avg("ret").alias("all_days_ret"))
    reactions = releases.join(returns, "trade_date").groupBy("index_code", "series_id", "direction").agg(
        F.sum("n").alias("releases"), (F.sum(F.col("n") * F.col("ret")) / F.sum("n")).alias("mean_ret")
    )
    return reactions.join(usual, "index_code")


RELEASE_REACTION_SQL = f"""
WITH {RETURNS_SQL},
vin AS ({VINTAGES_SQL} SELECT * FROM v),
f AS (SELECT series_id, release_date, max(reference_date) AS newest
      FROM (SELECT series_id, reference_date, min(realtime_start) AS release_date FROM vin GROUP BY ALL) GROUP BY ALL),
k AS (SELECT f.*, vin.reference_date, vin.value,
             row_number() OVER (PARTITION BY f.series_id, f.release_date, vin.reference_date ORDER BY realtime_start DESC, value DESC NULLS LAST) AS rn
      FROM f JOIN vin ON vin.series_id = f.series_id AND realtime_start <= release_date AND release_date <= realtime_end AND vin.reference_date <= newest),
o AS (SELECT *, lead(value) OVER (PARTITION BY series_id, release_date ORDER BY reference_date DESC) AS before FROM k WHERE rn = 1),
z AS (SELECT series_id, CASE WHEN value > before THEN 'up' WHEN value < before THEN 'down' ELSE 'same' END AS direction,
             (SELECT min(s.day) FROM s WHERE s.day >= release_date) AS day
      FROM o WHERE reference_date = newest AND value IS NOT NULL AND before IS NOT NULL)
SELECT ix.index_code, z.series_id, z.direction, count(*) AS releases, avg(ix.ret) AS mean_ret,
       any_value((SELECT avg(a.ret) FROM ix a WHERE a.index_code = ix.index_code)) AS all_days_ret
FROM z JOIN ix ON ix.trade_date = z.day AND ix.ret IS NOT NULL GROUP BY ALL
"""
