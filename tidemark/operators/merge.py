"""Keyed deduplication and merge rules.

``first_by`` / ``last_by`` keep one row per key by an explicit order.  They
are written as a ``groupBy`` with ``min``/``max`` over a struct whose leading
fields are the order columns and whose remaining fields are every other
column: the aggregate combines map-side before the shuffle (repeated landings
collapse early) and ties are broken by the full row, so the result never
depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*key).agg(agg(packed).alias("_p"))
    return picked.select(
        *key,
        *[F.col(f"_p._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_p.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def last_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by the other columns)."""
    return _pick(df, key, order, F.max)


def first_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (then by the other columns)."""
    return _pick(df, key, order, F.min)


# -- column rules applied when a stored row meets a new row ----------------

def overwrite(stored: Column, new: Column) -> Column:
    """The new value wins, NULL included."""
    return new


def keep(stored: Column, new: Column) -> Column:
    """The stored value stays, NULL included."""
    return stored


def prefer_new(stored: Column, new: Column) -> Column:
    """A non-NULL new value wins."""
    return F.coalesce(new, stored)


def prefer_old(stored: Column, new: Column) -> Column:
    """A non-NULL stored value stays."""
    return F.coalesce(stored, new)


def greatest(stored: Column, new: Column) -> Column:
    """The larger non-NULL value."""
    return F.greatest(stored, new)


def merge_rows(stored: DataFrame, new: DataFrame, key: Sequence[str], rules: dict) -> DataFrame:
    """Full outer merge of ``new`` into ``stored`` on ``key``.

    ``rules`` maps a column to a rule function ``(stored, new) -> Column``.
    Columns without a rule are overwritten when the new side has the key.
    Rows present on one side only are taken as they are.  ``new`` must hold
    one row per key.
    """
    key = list(key)
    cols = [c for c in stored.columns if c not in key]
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s"))
    n = new.select(*key, *[(F.col(c) if c in new.columns else F.lit(None)).alias(f"_n_{c}") for c in cols],
                   F.lit(True).alias("_n"))
    j = s.join(n, key, "full_outer")
    out = []
    for c in cols:
        sc, nc = F.col(f"_s_{c}"), F.col(f"_n_{c}")
        rule = rules.get(c, overwrite)
        out.append(
            F.when(F.col("_n").isNull(), sc)
            .when(F.col("_s").isNull(), nc)
            .otherwise(rule(sc, nc))
            .cast(stored.schema[c].dataType)
            .alias(c)
        )
    return j.select(*key, *out).select(*stored.columns)
