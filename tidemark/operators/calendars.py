"""Exchange sessions and federal business days.

The calendar is a dimension with one row per calendar day: its size is
bounded by the covered date range (about 365 rows a year) and does not grow
with the fact data, so joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(calendar: DataFrame) -> DataFrame:
    """(trade_date, market_close) of every exchange session."""
    return calendar.filter(F.col("is_session")).select(
        F.col("day").alias("trade_date"), "market_close"
    )


def coverage(calendar: DataFrame) -> DataFrame:
    """One row: first and last covered day."""
    return calendar.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def coverage_bounds(calendar: DataFrame):
    """First and last covered day as Python dates (one aggregated row of the
    calendar dimension; NULLs when the calendar is empty)."""
    row = coverage(calendar).first()
    return row["first_day"], row["last_day"]


def outside_coverage(day_col: str, bounds) -> "F.Column":
    """True when the date lies before the first or after the last covered day."""
    first_day, last_day = bounds
    if first_day is None:
        return F.col(day_col).isNotNull()
    return (F.col(day_col) < F.lit(first_day)) | (F.col(day_col) > F.lit(last_day))


def align_to_close(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stamp each bar with its session's closing instant (``ts``).

    Bars dated on a day that is not a session, or outside the calendar, are
    dropped by the inner join; ``bars_outside_calendar`` reports them.
    """
    return bars.join(F.broadcast(sessions(calendar)), "trade_date").withColumn("ts", F.col("market_close")).drop(
        "market_close"
    )


def business_day_numbers(calendar: DataFrame) -> DataFrame:
    """(day, is_business_day, n): ``n`` counts business days up to and including ``day``.

    The running count is one window over the calendar dimension (bounded by
    the covered days, never over fact rows).
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.select(
        "day", "is_business_day", F.sum(F.col("is_business_day").cast("int")).over(w).alias("n")
    )


def release_dates(months: DataFrame, calendar: DataFrame, roll_first: bool = False, ref_col: str = "reference_date") -> DataFrame:
    """Rule-based release date for each reference date.

    Take the first day of the month after the reference date and return the
    third business day strictly after it.  With ``roll_first`` that first
    day is first moved forward to a business day when it is not one.
    Reference dates whose target falls outside the calendar get NULL.
    """
    numbered = F.broadcast(business_day_numbers(calendar))
    start = F.add_months(F.trunc(F.col(ref_col), "month"), 1)
    base = months.withColumn("_m1", start)
    base = base.join(
        numbered.select(F.col("day").alias("_m1"), F.col("n").alias("_n"), F.col("is_business_day").alias("_bd")),
        "_m1",
        "left",
    )
    target = F.col("_n") + F.lit(3)
    if roll_first:
        target = target + F.when(F.col("_bd"), 0).otherwise(1)
    base = base.withColumn("_t", target)
    bdays = numbered.filter("is_business_day").select(F.col("n").alias("_t"), F.col("day").alias("release_date"))
    return base.join(bdays, "_t", "left").drop("_m1", "_n", "_bd", "_t")
