"""Landed input tables.

Each landed dataset is a Parquet table named after the dataset inside one
folder, for example ``<folder>/bar_feed.parquet``.  Columns are read as
landed (mostly raw text); parsing happens in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "bar_feed",
    "bar_fallback",
    "crypto_feed",
    "calendar_days",
    "curve_feed",
    "level_feed",
    "vintage_obs",
    "holdings_feed",
    "change_events",
    "news_pages",
    "symbol_meta",
    "watchlist",
    "holdings_full",
    "listing_pages",
)


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(landed_path(folder, name))


class Landed:
    """Lazy accessor for the landed tables of one folder: ``Landed(spark, d).bar_feed``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return read_landed(self.spark, self.folder, name)
        raise AttributeError(name)


def one_feed(holdings_feed: DataFrame, holdings_full: DataFrame) -> DataFrame:
    """Both holdings tables as one feed in file order; of equal ``ord`` the row of ``holdings_feed`` comes first."""
    first = holdings_feed.withColumn("ord", F.col("ord") * 2)
    return first.unionByName(holdings_full.withColumn("ord", F.col("ord") * 2 + 1))
