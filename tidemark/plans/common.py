"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_root
from tidemark.sources.landed import Landed
from tidemark.storage import Warehouse

log = logging.getLogger("tidemark")


def landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)


def warehouse(spark: SparkSession, root: str | None, label: str) -> Warehouse:
    """The warehouse a job writes to: ``root`` when given, else a fresh one."""
    return Warehouse(spark, root or new_run_root(spark, label))


def as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def log_counts(label: str, df: DataFrame, column: str) -> dict:
    """Count rows per value of ``column`` and log them (small result)."""
    counts = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    log.info("%s: %s", label, counts)
    return counts
