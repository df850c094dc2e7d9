"""Stored tables: writes that fail, partitions that empty, and jobs that share a warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import io, membership
from tidemark.storage import Warehouse
from tidemark.tables import CHANGE_LOG, CONSTITUENTS, LEVELS, UNIVERSE


def _levels(spark, *rows):
    return spark.createDataFrame([(s, dt.date(2024, 1, d), float(v)) for s, d, v in rows], "series_code string, date date, value double")


def test_failed_write_leaves_old_rows(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.overwrite(LEVELS, _levels(spark, ("A", 1, 1), ("A", 2, 2)))
    broken = wh.read(LEVELS).repartition(4).withColumn("value", F.when(F.col("value") == 2, F.raise_error(F.lit("stop"))).otherwise(0.0))
    with pytest.raises(Exception, match="stop"):
        wh.overwrite(LEVELS, broken)
    assert sorted(r["value"] for r in wh.read(LEVELS).collect()) == [1, 2]
    wh.overwrite(LEVELS, wh.read(LEVELS).withColumn("value", F.col("value") + 1))
    assert sorted(r["value"] for r in wh.read(LEVELS).collect()) == [2, 3]


def test_universes_coexist_and_empty_ones_go(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    for index in ("A B", "C"):
        wh.overwrite(UNIVERSE, spark.createDataFrame([(index, "X", "equity")], "index_code string, symbol string, asset_type string"), emptied=[(index,)])
    assert {r["index_code"] for r in wh.read(UNIVERSE).collect()} == {"A B", "C"}
    wh.overwrite(UNIVERSE, wh.read(UNIVERSE).where("false"), emptied=[("A B",)])
    assert {r["index_code"] for r in wh.read(UNIVERSE).collect()} == {"C"}


def test_deleting_an_index_leaves_others_alone(spark, warehouse_root):
    folder = data_dir("sf0.01")
    membership.rebuild_membership(spark, folder, warehouse_root=warehouse_root)
    wh = Warehouse(spark, warehouse_root)
    before = {spec: sorted(map(str, wh.read(spec).where("index_code != 'DVX50'").drop("added_change_id", "removed_change_id").collect())) for spec in (CONSTITUENTS, CHANGE_LOG)}
    io.cascade_delete(spark, folder, "DVX50", warehouse_root=warehouse_root)
    for spec, rows in before.items():
        assert sorted(map(str, wh.read(spec).drop("added_change_id", "removed_change_id").collect())) == rows
