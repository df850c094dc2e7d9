"""Research tables on stored prices, memberships, rates and releases, without look-ahead or survivorship bias."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import NEW_YORK, local_date
from tidemark.operators import rates as R
from tidemark.operators import releases as RL
from tidemark.plans.common import landed
from tidemark.plans.membership import REBUILD_MEMBERSHIP_SQL, membership_intervals, on_member_days
from tidemark.plans.prices import REFRESH_EQUITY_BARS_SQL, equity_bars
from tidemark.plans.rates import REFRESH_CURVE_SQL, REFRESH_LEVEL_SERIES_SQL, curve_table
from tidemark.plans.releases import RELEASES_FROM_VINTAGES_SQL, VALUE_KNOWN_ASOF_SQL, release_rows
from tidemark.plans.returns import RETURNS_SQL, daily_returns, index_equal_weight_returns, session_closes, session_numbers

# -- momentum ------------------------------------------------------------------


def month_prices(bars: DataFrame) -> DataFrame:
    """Each symbol's last adjusted close above 0 in a month, that of a year before and that of the month after.

    Months are counted, so that a missing one is seen and no other month's price stands in for it.
    """
    day = local_date("ts", NEW_YORK)
    last = bars.where("adj_close > 0").groupBy("symbol", F.trunc(day, "month").alias("month")).agg(F.max_by("adj_close", "ts").alias("price"))
    months = Window.partitionBy("symbol").orderBy(F.year("month") * 12 + F.month("month"))
    return last.where("month IS NOT NULL").withColumns(
        {"year_before": F.max("price").over(months.rangeBetween(-12, -12)), "month_after": F.max("price").over(months.rangeBetween(1, 1))}
    )


def momentum_backtest(spark: SparkSession, landed_dir: str, buckets: int = 5, warehouse_root: str | None = None) -> DataFrame:
    """Rank each index's members at every month end by their return over the past year, and give the mean return of
    each bucket over the next month.

    Bucket 1 holds the strongest.  Who leaves the index or is no longer traded later on is ranked all the same.
    """
    sessions = landed(spark, landed_dir).calendar_days.where("is_session")
    ends = sessions.groupBy(F.trunc("day", "month").alias("month")).agg(F.max("day").alias("trade_date"))
    prices = month_prices(equity_bars(spark, landed_dir, warehouse_root)).where("year_before IS NOT NULL").join(F.broadcast(ends), "month")
    returns = prices.select("symbol", "trade_date", (F.col("price") / F.col("year_before") - 1).alias("momentum"), (F.col("month_after") / F.col("price") - 1).alias("next_ret"))
    members = on_member_days(returns, membership_intervals(spark, landed_dir, warehouse_root))
    index = Window.partitionBy("index_code", "trade_date")  # as many rows as an index has members
    place = F.row_number().over(index.orderBy(F.desc("momentum"), "symbol")) - 1
    ranked = members.withColumn("bucket", (F.floor(place * buckets / F.count("*").over(index)) + 1).cast("int"))
    return ranked.groupBy("index_code", F.col("trade_date").alias("month_end"), "bucket").agg(
        F.count("*").alias("ranked"), F.avg("momentum").alias("momentum"), F.count("next_ret").alias("priced"), F.avg("next_ret").alias("next_ret")
    )


MOMENTUM_BACKTEST_SQL = f"""
WITH b AS (SELECT symbol, adj_close, ts, date_trunc('month', CAST(timezone('America/New_York', ts) AS DATE))::DATE AS month
           FROM ({REFRESH_EQUITY_BARS_SQL}) WHERE adj_close > 0 AND ts IS NOT NULL),
p AS (SELECT symbol, month, arg_max(adj_close, ts) AS price FROM b GROUP BY ALL),
e AS (SELECT date_trunc('month', day)::DATE AS month, max(day) AS month_end FROM calendar_days WHERE is_session GROUP BY ALL),
m AS (SELECT DISTINCT i.index_code, e.month, e.month_end, i.symbol FROM ({REBUILD_MEMBERSHIP_SQL}) i
      JOIN e ON i.start_date <= e.month_end AND (i.end_date IS NULL OR i.end_date > e.month_end)),
r AS (SELECT m.index_code, m.month_end, m.symbol, p.price / y.price - 1 AS momentum, n.price / p.price - 1 AS next_ret
      FROM m JOIN p ON p.symbol = m.symbol AND p.month = m.month
      JOIN p y ON y.symbol = m.symbol AND y.month = m.month - INTERVAL 12 MONTH
      LEFT JOIN p n ON n.symbol = m.symbol AND n.month = m.month + INTERVAL 1 MONTH),
k AS (SELECT *, row_number() OVER (PARTITION BY index_code, month_end ORDER BY momentum DESC, symbol) AS place,
             count(*) OVER (PARTITION BY index_code, month_end) AS n FROM r)
SELECT index_code, month_end, CAST((place - 1) * 5 // n + 1 AS INT) AS bucket, count(*) AS ranked,
       avg(momentum) AS momentum, count(next_ret) AS priced, avg(next_ret) AS next_ret
FROM k GROUP BY ALL
"""

# -- returns beside what was known -----------------------------------------------


def known_before(days: DataFrame, facts: DataFrame) -> DataFrame:
    """Each of the ``days`` (trade_date) with the latest value before it of every column of ``facts`` but its date.

    All rows meet in one window, so ``facts`` must be a few series with at most one value a day each.
    """
    names = [c for c in facts.columns if c != "date"]
    both = facts.unionByName(days.select(F.col("trade_date").alias("date"), F.lit(True).alias("wanted")), allowMissingColumns=True)
    earlier = Window.orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumns({c: F.last(c, ignorenulls=True).over(earlier) for c in names}).where("wanted").select(F.col("date").alias("trade_date"), *names)


def indicator_known_before(days: DataFrame, vintages: DataFrame) -> DataFrame:
    """Each of the ``days`` with the ``indicator`` of the newest reference date as published on the day before.

    Days without any are missing.  A vintage meets only the bounded list of days, and is reduced to one row a day
    before the shuffle.
    """
    eve = F.date_sub("trade_date", 1)
    live = vintages.join(F.broadcast(days), (F.col("realtime_start") <= eve) & (eve <= F.col("realtime_end")))
    newest = live.groupBy("trade_date").agg(F.max(F.struct("reference_date", "realtime_start", "value")).alias("newest"))
    return newest.select("trade_date", F.col("newest.value").alias("indicator"))


def macro_return_panel(
    spark: SparkSession,
    landed_dir: str,
    curve_code: str = "CVMAIN",
    level_code: str = "LVMAIN",
    series_id: str = "VS000000W",
    warehouse_root: str | None = None,
) -> DataFrame:
    """Each index's daily return beside the rates, the level and the revised indicator known before that day, and the
    number of figures released since the session before."""
    lt = landed(spark, landed_dir)
    sessions = session_numbers(lt.calendar_days)
    days = sessions.select("trade_date")
    curve = curve_table(spark, landed_dir).where(F.col("curve_code") == curve_code)
    tenor = lambda label, name: curve.where(F.col("tenor") == label).select("date", F.col("rate").alias(name))
    level = R.latest_levels(R.level_rows(lt.level_feed)).where(F.col("series_code") == level_code).select("date", F.col("value").alias("level"))
    facts = tenor("2 Yr", "rate_2y").unionByName(tenor("10 Yr", "rate_10y"), allowMissingColumns=True).unionByName(level, allowMissingColumns=True)
    indicator = indicator_known_before(days, RL.parse_vintages(lt.vintage_obs).where(F.col("series_id") == series_id))

    released = release_rows(spark, landed_dir).groupBy("release_date").agg(F.count("*").alias("released"))
    spans = sessions.withColumn("previous", F.lag("trade_date").over(Window.orderBy("trade_date")))
    since = F.explode(F.sequence(F.date_add("previous", 1), "trade_date")).alias("release_date")
    releases = spans.where("previous IS NOT NULL").select("trade_date", since).join(released, "release_date").groupBy("trade_date").agg(F.sum("released").alias("releases"))

    panel = index_equal_weight_returns(spark, landed_dir, warehouse_root).select("index_code", "trade_date", "ret")
    for known in (known_before(days, facts), indicator, releases):  # one row a day each
        panel = panel.join(F.broadcast(known), "trade_date", "left")
    return panel.select("index_code", "trade_date", "ret", "rate_2y", "rate_10y", "level", "indicator", F.coalesce("releases", F.lit(0)).alias("releases"))


_KNOWN_SQL = VALUE_KNOWN_ASOF_SQL[: VALUE_KNOWN_ASOF_SQL.rindex("SELECT series_id, reference_date, realtime_start, value FROM")]

MACRO_RETURN_PANEL_SQL = f"""
WITH {RETURNS_SQL},
cv AS ({REFRESH_CURVE_SQL}), lv AS ({REFRESH_LEVEL_SERIES_SQL}), rel AS ({RELEASES_FROM_VINTAGES_SQL}),
vin AS ({_KNOWN_SQL} SELECT * FROM v WHERE series_id = 'VS000000W'),
d AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous FROM s),
f AS (SELECT day,
  (SELECT arg_max(rate, date) FROM cv WHERE curve_code = 'CVMAIN' AND tenor = '2 Yr' AND date < day) AS rate_2y,
  (SELECT arg_max(rate, date) FROM cv WHERE curve_code = 'CVMAIN' AND tenor = '10 Yr' AND date < day) AS rate_10y,
  (SELECT arg_max(value, date) FROM lv WHERE series_code = 'LVMAIN' AND date < day) AS level,
  (SELECT count(*) FROM rel WHERE release_date > previous AND release_date <= day) AS releases FROM d),
n AS (SELECT d.day, vin.value, row_number() OVER (PARTITION BY d.day
             ORDER BY reference_date DESC, realtime_start DESC, value DESC NULLS LAST) AS rn
      FROM d JOIN vin ON realtime_start <= d.day - 1 AND d.day - 1 <= realtime_end)
SELECT ix.index_code, ix.trade_date, ix.ret, f.rate_2y, f.rate_10y, f.level, n.value AS indicator, f.releases
FROM ix JOIN f ON f.day = ix.trade_date LEFT JOIN n ON n.day = ix.trade_date AND n.rn = 1
"""

# -- correlations ------------------------------------------------------------------


def pair_correlations(days: np.ndarray, members: np.ndarray, returns: np.ndarray, min_days: int) -> tuple[np.ndarray, ...]:
    """Pairs of members with enough common days: both numbers, the common days and the correlation (NaN if undefined)."""
    shape = days.max() + 1, members.max() + 1
    present, value = np.zeros(shape), np.zeros(shape)
    present[days, members], value[days, members] = 1, returns
    value -= present * (value.sum(0) / np.maximum(present.sum(0), 1))  # small numbers keep the sums exact
    common = present.T @ present
    a, b = np.nonzero(np.triu(common >= min_days, 1))
    n, total, squares = common[a, b], value.T @ present, (value**2).T @ present
    spread = [np.maximum(squares[x, y] - total[x, y] ** 2 / n, 0) for x, y in ((a, b), (b, a))]
    both = (value.T @ value)[a, b] - total[a, b] * total[b, a] / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.clip(both / np.sqrt(spread[0] * spread[1]), -1, 1)
    for k in np.flatnonzero(np.minimum(*spread) <= 1e-12 * np.maximum(squares[a, b], squares[b, a]) + 1e-24):
        x, y = (value[(present[:, a[k]] * present[:, b[k]]) > 0][:, m] for m in (a[k], b[k]))
        found[k] = np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
    return a, b, n.astype(np.int64), found


def member_correlations(spark: SparkSession, landed_dir: str, min_days: int = 60, warehouse_root: str | None = None) -> DataFrame:
    """Correlation of the daily returns of every two members of an index, for each year in which both counted on at
    least ``min_days`` common days.

    A task gets one index and year, at most its members times the sessions of a year, as one matrix.
    """

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        days, (members, symbols) = pd.factorize(rows["trade_date"])[0], pd.factorize(rows["symbol"], sort=True)
        a, b, common, found = pair_correlations(days, members, rows["ret"].to_numpy(), min_days)
        keys = {c: rows[c].iloc[0] for c in ("index_code", "year")}
        correlation = pd.Series(found).astype(object).where(~np.isnan(found), None)
        return pd.DataFrame({**keys, "symbol_a": symbols[a], "symbol_b": symbols[b], "days": common, "correlation": correlation})

    returns = daily_returns(session_closes(spark, landed_dir, warehouse_root)).where("ret IS NOT NULL").select("symbol", "trade_date", "ret")
    members = on_member_days(returns, membership_intervals(spark, landed_dir, warehouse_root)).withColumn("year", F.year("trade_date"))
    return members.groupBy("index_code", "year").applyInPandas(correlate, "index_code string, year int, symbol_a string, symbol_b string, days long, correlation double")


MEMBER_CORRELATIONS_SQL = f"""
WITH {RETURNS_SQL},
m AS (SELECT DISTINCT i.index_code, r.symbol, r.day, r.ret FROM ({REBUILD_MEMBERSHIP_SQL}) i
      JOIN r ON r.symbol = i.symbol AND i.start_date <= r.day AND (i.end_date IS NULL OR i.end_date > r.day) WHERE r.ret IS NOT NULL)
SELECT a.index_code, CAST(year(a.day) AS INT) AS year, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM m a JOIN m b ON a.index_code = b.index_code AND a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 60
"""

# -- discount factors ----------------------------------------------------------------


def discount_factors(curve: DataFrame) -> DataFrame:
    """Discount factors and zero-coupon rates for every half year from par yields (curve_code, date, tenor, rate).

    Yields between two tenors lie on the line through them.  Each point's factor follows from the sum of those before
    it, as a bond at par pays half its yield at each of them.  Curves without a half-year yield give no rows.
    """
    years = F.when(F.col("tenor").endswith(" Yr"), F.split("tenor", " ")[0].cast("int"))
    half_years = F.when(F.col("tenor") == "6 Mo", 1).otherwise(years * 2)
    stored = curve.select("curve_code", "date", half_years.alias("h"), F.col("rate").cast("double").alias("rate")).where("h IS NOT NULL")
    tenors = Window.partitionBy("curve_code", "date").orderBy("h")
    stored = stored.withColumns({"next_h": F.lead("h").over(tenors), "next_rate": F.lead("rate").over(tenors), "least": F.first("h").over(tenors)}).where("least = 1")
    grid = stored.withColumn("k", F.explode(F.sequence("h", F.coalesce(F.col("next_h") - 1, "h"))))
    slope = (F.col("next_rate") - F.col("rate")) / (F.col("next_h") - F.col("h"))
    par = F.when(F.col("k") == F.col("h"), F.col("rate")).otherwise(F.col("rate") + slope * (F.col("k") - F.col("h")))
    pars = grid.groupBy("curve_code", "date").agg(F.transform(F.sort_array(F.collect_list(F.struct("k", par.alias("par")))), lambda p: p["par"]).alias("pars"))

    def add_point(done, par):
        coupon = par / 200
        factor = (1 - coupon * done["total"]) / (1 + coupon)
        return F.struct((done["total"] + factor).alias("total"), F.concat(done["factors"], F.array(factor)).alias("factors"))

    start = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("factors"))
    factors = pars.withColumn("factors", F.aggregate("pars", start, add_point, lambda done: done["factors"]))
    points = factors.select("curve_code", "date", F.posexplode(F.arrays_zip("pars", "factors")).alias("at", "p"))
    points = points.select("curve_code", "date", (F.col("at") + 1).alias("half_years"), F.col("p.pars").alias("par_rate"), F.col("p.factors").alias("discount"))
    return points.withColumn("zero_rate", F.when(F.col("discount") > 0, 200 * (F.pow("discount", -1 / F.col("half_years")) - 1)))


def discount_curve(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Discount factors and zero-coupon rates of every landed yield curve, to price future payments."""
    return discount_factors(curve_table(spark, landed_dir))


DISCOUNT_CURVE_SQL = f"""
WITH RECURSIVE t AS (
  SELECT curve_code, date, CAST(rate AS DOUBLE) AS rate,
         CASE WHEN tenor LIKE '% Yr' THEN 2 * CAST(split_part(tenor, ' ', 1) AS INT) WHEN tenor = '6 Mo' THEN 1 END AS h
  FROM ({REFRESH_CURVE_SQL})),
l AS (SELECT *, lead(h) OVER w AS h2, lead(rate) OVER w AS rate2, min(h) OVER w AS h1 FROM t WHERE h IS NOT NULL
      WINDOW w AS (PARTITION BY curve_code, date ORDER BY h)),
g AS (SELECT curve_code, date, unnest(range(h, coalesce(h2, h + 1))) AS k, h, h2, rate, rate2 FROM l WHERE h1 = 1),
p AS (SELECT curve_code, date, k, CASE WHEN k = h THEN rate ELSE rate + (rate2 - rate) * (k - h) / (h2 - h) END AS par FROM g),
z AS (SELECT curve_code, date, k, par, 1 / (1 + par / 200) AS discount, 1 / (1 + par / 200) AS total FROM p WHERE k = 1
      UNION ALL
      SELECT p.curve_code, p.date, p.k, p.par, (1 - p.par / 200 * z.total) / (1 + p.par / 200),
             z.total + (1 - p.par / 200 * z.total) / (1 + p.par / 200)
      FROM z JOIN p ON p.curve_code = z.curve_code AND p.date = z.date AND p.k = z.k + 1)
SELECT curve_code, date, CAST(k AS INT) AS half_years, par AS par_rate, discount,
       CASE WHEN discount > 0 THEN 200 * (pow(discount, -1.0 / k) - 1) END AS zero_rate
FROM z
"""
