"""Rate jobs: yield curves and level series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import rates as R
from tidemark.plans.common import as_date, landed, warehouse
from tidemark.storage import Warehouse
from tidemark.tables import LEVELS, TREASURY_CMT

CURVE_COLUMNS = ["curve_code", "date", "tenor", "rate"]


def merge_curve(wh: Warehouse, curve_feed: DataFrame) -> DataFrame:
    """Merge landed curve rows into the curve table, one year partition at a
    time; the latest landing wins, and a blank cell never erases a rate."""
    new = R.latest_rates(R.curve_rows(curve_feed)).withColumn("year", F.year("date"))
    old = wh.stored_in_partitions(TREASURY_CMT, new)
    merged = R.latest_rates(old.unionByName(new.drop("year"), allowMissingColumns=True)).withColumn(
        "year", F.year("date")
    )
    return wh.overwrite(TREASURY_CMT, merged)


def merge_levels(wh: Warehouse, rows: DataFrame, first_wins: bool = False) -> DataFrame:
    """Merge level rows: latest landing wins, or with ``first_wins`` only keys
    not stored yet are inserted."""
    best = R.first_levels if first_wins else R.latest_levels
    new = best(rows).withColumn("year", F.year("date"))
    if first_wins:
        return wh.insert_missing(LEVELS, new)
    merged = R.latest_levels(wh.stored_in_partitions(LEVELS, new).unionByName(new))
    return wh.overwrite(LEVELS, merged.withColumn("year", F.year("date")))


def curve_table(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The curve table a full load produces, computed without writing."""
    return R.latest_rates(R.curve_rows(landed(spark, landed_dir).curve_feed))


def refresh_curve(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Reshape landed yield-curve files to one rate per curve, date and tenor
    and merge them into the curve table."""
    wh = warehouse(spark, warehouse_root, "refresh_curve")
    merge_curve(wh, landed(spark, landed_dir).curve_feed)
    return wh.read(TREASURY_CMT).select(*CURVE_COLUMNS)


_TENOR_SQL = ", ".join(f"('{c}', '{lbl}')" for c, lbl in R.TENORS)

_CURVE_ROWS_SQL = f"""
WITH d AS (
  SELECT *, CASE layout WHEN 'current' THEN try_strptime(trim(date_text), '%m/%d/%Y')::DATE
                        WHEN 'legacy' THEN try_strptime(trim(date_text), '%Y-%m-%d')::DATE END AS date
  FROM curve_feed),
u AS (UNPIVOT (SELECT curve_code, file_year, row_no, date, layout, landed_at, {", ".join(c for c, _ in R.TENORS)}
               FROM d WHERE date IS NOT NULL)
      ON {", ".join(c for c, _ in R.TENORS)} INTO NAME tenor_col VALUE value),
t(tenor_col, tenor) AS (VALUES {_TENOR_SQL}),
r AS (SELECT u.curve_code, u.file_year, u.date, t.tenor, u.layout, u.landed_at,
             CAST(round_even(CAST(u.value AS DECIMAL(18, 6)), 2) AS DECIMAL(5, 2)) AS rate
      FROM u JOIN t USING (tenor_col) WHERE u.value IS NOT NULL AND NOT isnan(u.value))
"""

REFRESH_CURVE_SQL = _CURVE_ROWS_SQL + """
SELECT curve_code, date, tenor, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_code, date, tenor ORDER BY landed_at DESC, rate DESC) AS rn FROM r)
WHERE rn = 1
"""


def refresh_level_series(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load daily level series from landed CSV rows; empty input is a no-op."""
    wh = warehouse(spark, warehouse_root, "refresh_level_series")
    rows = R.level_rows(landed(spark, landed_dir).level_feed)
    if not rows.isEmpty():
        merge_levels(wh, rows)
    return wh.read(LEVELS).select("series_code", "date", "value")


_LEVEL_ROWS_SQL = r"""
WITH l AS (
  SELECT series_code, try_strptime(trim(date_text), '%Y-%m-%d')::DATE AS date,
         CASE WHEN isnan(try_cast(trim(value_text) AS DOUBLE)) THEN NULL ELSE try_cast(trim(value_text) AS DOUBLE) END AS value,
         landed_at
  FROM level_feed WHERE layout = 'csv'),
lv AS (SELECT * FROM l WHERE date IS NOT NULL AND value IS NOT NULL)
"""

REFRESH_LEVEL_SERIES_SQL = _LEVEL_ROWS_SQL + """
SELECT series_code, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_code, date ORDER BY landed_at DESC, value DESC) AS rn FROM lv)
WHERE rn = 1
"""


def backfill_rates(spark: SparkSession, landed_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Historical seed: legacy-layout curve files merged into the curve table
    (no high-water mark), and level rows inserted only where absent."""
    wh = warehouse(spark, warehouse_root, "backfill_rates")
    lt = landed(spark, landed_dir)
    merge_curve(wh, lt.curve_feed.filter(F.col("layout") == "legacy"))
    merge_levels(wh, R.level_rows(lt.level_feed), first_wins=True)
    curve = wh.read(TREASURY_CMT).select(
        F.lit("curve").alias("dataset"), F.col("curve_code").alias("code"), "date", "tenor",
        F.col("rate").cast("double").alias("value"),
    )
    levels = wh.read(LEVELS).select(
        F.lit("level").alias("dataset"), F.col("series_code").alias("code"), "date",
        F.lit(None).cast("string").alias("tenor"), "value",
    )
    return curve.unionByName(levels)


BACKFILL_RATES_SQL = (
    _CURVE_ROWS_SQL.rstrip()
    + ",\n"
    + _LEVEL_ROWS_SQL.strip()[len("WITH "):]
    + """
SELECT 'curve' AS dataset, curve_code AS code, date, tenor, CAST(rate AS DOUBLE) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_code, date, tenor ORDER BY landed_at DESC, rate DESC) AS rn
  FROM r WHERE layout = 'legacy') WHERE rn = 1
UNION ALL
SELECT 'level', series_code, date, NULL, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_code, date ORDER BY landed_at, value) AS rn FROM lv) WHERE rn = 1
"""
)


def latest_curve_rows(spark: SparkSession, landed_dir: str, n: int = 7) -> DataFrame:
    """Per yearly curve file, the ``n`` newest dates with the latest rates; a
    date whose cells are all blank counts among them.

    The ranking runs over the distinct dates of each file (a few hundred),
    then a semi join keeps the rows of the chosen dates.
    """
    feed = landed(spark, landed_dir).curve_feed
    rows = R.curve_rows(feed)
    dates = R.dated_rows(feed).select("curve_code", "file_year", "date").distinct()
    w = Window.partitionBy("curve_code", "file_year").orderBy(F.col("date").desc())
    newest = dates.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= n).drop("k")
    kept = rows.join(newest, ["curve_code", "file_year", "date"], "left_semi")
    best = kept.groupBy("curve_code", "file_year", "date", "tenor").agg(
        F.max(F.struct("landed_at", "rate"))["rate"].alias("rate")
    )
    return best


LATEST_CURVE_ROWS_SQL = _CURVE_ROWS_SQL + """,
dd AS (SELECT curve_code, file_year, date, row_number() OVER (PARTITION BY curve_code, file_year ORDER BY date DESC) AS k
       FROM (SELECT DISTINCT curve_code, file_year, date FROM d WHERE date IS NOT NULL))
SELECT curve_code, file_year, date, tenor, rate FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.curve_code, r.file_year, r.date, r.tenor
                                 ORDER BY landed_at DESC, rate DESC) AS rn
  FROM r JOIN dd USING (curve_code, file_year, date) WHERE dd.k <= 7) WHERE rn = 1
"""


def curve_asof(spark: SparkSession, landed_dir: str, asof="2024-06-28", warehouse_root: str | None = None) -> DataFrame:
    """Point-in-time curve: latest stored rate on or before ``asof`` per curve and tenor."""
    if warehouse_root:
        stored = Warehouse(spark, warehouse_root).read(TREASURY_CMT)
    else:
        stored = curve_table(spark, landed_dir)
    before = stored.filter(F.col("date") <= F.lit(as_date(asof)))
    best = before.groupBy("curve_code", "tenor").agg(F.max(F.struct("date", "rate")).alias("b"))
    return best.select("curve_code", "tenor", F.col("b.date").alias("obs_date"), F.col("b.rate").alias("rate"))


CURVE_ASOF_SQL = (
    "WITH s AS (" + REFRESH_CURVE_SQL.replace("\n", "\n  ") + ")\n"
    + """SELECT curve_code, tenor, max(date) AS obs_date, arg_max(rate, date) AS rate
FROM s WHERE date <= DATE '2024-06-28' GROUP BY ALL
"""
)
