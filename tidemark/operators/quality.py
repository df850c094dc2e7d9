"""Data-quality checks: row rules, unique keys and references.

Each check is a single aggregation pass: rules become ``count_if``
expressions evaluated together, and duplicate keys are a ``groupBy`` that
combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rule_violations(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: (table_name, rule, rows, violations), zero included."""
    aggs = [F.count("*").alias("_rows")] + [
        F.count_if(F.coalesce(expr, F.lit(False))).alias(f"_r{i}") for i, expr in enumerate(rules.values())
    ]
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                  for i, name in enumerate(rules)])
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), stacked.alias("r")).select(
        "table_name", "r.rule", "rows", "r.violations"
    )


def duplicate_keys(df: DataFrame, check_name: str, parts: list[Column]) -> DataFrame:
    """Keys (parts joined by '|') occurring more than once."""
    key = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    counted = df.select(key.alias("key_text")).groupBy("key_text").agg(F.count("*").alias("rows"))
    return counted.filter(F.col("rows") > 1).select(F.lit(check_name).alias("check_name"), "key_text", "rows")


def orphans(child: DataFrame, parent: DataFrame, key: list[str]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (NULL passes)."""
    present = child
    for k in key:
        present = present.filter(F.col(k).isNotNull())
    return present.join(parent.select(*key).distinct(), key, "left_anti")
