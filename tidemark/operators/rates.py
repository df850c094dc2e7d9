"""Yield curves and level series: reshaping, rounding and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import iso_date, parse_double
from tidemark.operators.merge import first_by, last_by

# Tenor columns of a landed curve file and the tenor labels they are stored
# under, shortest to longest.
TENORS = [
    ("m1", "1 Mo"),
    ("m1_5", "1.5 Mo"),
    ("m2", "2 Mo"),
    ("m3", "3 Mo"),
    ("m4", "4 Mo"),
    ("m6", "6 Mo"),
    ("y1", "1 Yr"),
    ("y2", "2 Yr"),
    ("y3", "3 Yr"),
    ("y5", "5 Yr"),
    ("y7", "7 Yr"),
    ("y10", "10 Yr"),
    ("y20", "20 Yr"),
    ("y30", "30 Yr"),
]

# Date layouts of curve files.
CURVE_DATE_FORMATS = {"current": "MM/dd/yyyy", "legacy": "yyyy-MM-dd"}


def curve_date(text, layout) -> F.Column:
    expr = None
    for name, fmt in CURVE_DATE_FORMATS.items():
        parsed = F.try_to_date(F.trim(text), fmt)
        expr = F.when(layout == name, parsed) if expr is None else expr.when(layout == name, parsed)
    return expr


def round_rate(v) -> F.Column:
    """Half-even rounding to two decimals, stored as decimal(5,2)."""
    return F.bround(v, 2).try_cast("decimal(5,2)")


def dated_rows(curve_feed: DataFrame) -> DataFrame:
    """Curve file rows whose date parses, with the date."""
    return curve_feed.withColumn("date", curve_date(F.col("date_text"), F.col("layout"))).filter(F.col("date").isNotNull())


def curve_rows(curve_feed: DataFrame) -> DataFrame:
    """Wide curve file rows -> one (curve, date, tenor, rate) row per filled cell.

    The unpivot is a per-row ``stack`` (no shuffle).  Blank and NaN cells
    give no row, so they can never erase a stored rate.
    """
    long = dated_rows(curve_feed).unpivot(
        ["curve_code", "file_year", "row_no", "date", "layout", "landed_at"],
        [c for c, _ in TENORS],
        "tenor_col",
        "value",
    )
    labels = F.create_map(*[x for c, lbl in TENORS for x in (F.lit(c), F.lit(lbl))])
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.select(
        "curve_code",
        "file_year",
        "date",
        labels[F.col("tenor_col")].alias("tenor"),
        round_rate("value").alias("rate"),
        "layout",
        "landed_at",
    )


def latest_rates(rows: DataFrame) -> DataFrame:
    """Per (curve, date, tenor): the latest landing wins, then the larger rate."""
    return last_by(rows.select("curve_code", "date", "tenor", "rate", "landed_at"),
                   ["curve_code", "date", "tenor"], ["landed_at", "rate"])


def level_rows(level_feed: DataFrame, layout: str = "csv") -> DataFrame:
    """Dated numeric rows of one layout; '.' and bad text are dropped."""
    rows = level_feed.filter(F.col("layout") == layout).select(
        "series_code",
        iso_date("date_text").alias("date"),
        parse_double("value_text").alias("value"),
        "row_no",
        "landed_at",
    )
    return rows.filter(F.col("date").isNotNull() & F.col("value").isNotNull())


def latest_levels(rows: DataFrame) -> DataFrame:
    """Per (series, date): the latest landing wins, then the larger value."""
    return last_by(rows.select("series_code", "date", "value", "landed_at"), ["series_code", "date"],
                   ["landed_at", "value"])


def first_levels(rows: DataFrame) -> DataFrame:
    """Per (series, date): the earliest landing wins, then the smaller value."""
    return first_by(rows.select("series_code", "date", "value", "landed_at"), ["series_code", "date"],
                    ["landed_at", "value"])
