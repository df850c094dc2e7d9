"""Membership rebuild as a stored-table job: reruns, partial rebuilds,
an empty event log and an empty seed."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import rows_of_spark
from tidemark.plans import membership as PM
from tidemark.storage import Warehouse
from tidemark.tables import CHANGE_LOG, CONSTITUENTS

COLS = PM.INTERVAL_COLUMNS


def _landed_copy(spark, folder, dest, events_filter=None, holdings_filter=None):
    """A landed folder holding filtered copies of the membership inputs."""
    for name, cond in (("change_events", events_filter), ("holdings_feed", holdings_filter)):
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        if cond is not None:
            df = df.filter(cond)
        df.write.parquet(os.path.join(dest, f"{name}.parquet"))
    return dest


def test_rerun_changes_nothing(spark, tmp_path):
    folder = data_dir("odd")
    root = str(tmp_path / "wh")
    first = rows_of_spark(PM.rebuild_membership(spark, folder, root), COLS)
    log_rows = Warehouse(spark, root).read(CHANGE_LOG).count()
    second = rows_of_spark(PM.rebuild_membership(spark, folder, root), COLS)
    assert first == second == rows_of_spark(PM.rebuilt_intervals(spark, folder), COLS)
    assert Warehouse(spark, root).read(CHANGE_LOG).count() == log_rows


def test_rebuilding_one_index_leaves_the_others(spark, tmp_path):
    folder = data_dir("sf0.01")
    root = str(tmp_path / "wh")
    full = rows_of_spark(PM.rebuild_membership(spark, folder, root), COLS)
    codes = {r[0] for r in full}
    assert len(codes) > 1
    one = sorted(codes)[0]
    only = _landed_copy(spark, folder, str(tmp_path / "one"), F.col("index_code") == one, F.col("index_code") == one)
    rebuilt = rows_of_spark(PM.rebuild_membership(spark, only, root), COLS)
    assert {r[0] for r in rebuilt} == {one}
    stored = rows_of_spark(Warehouse(spark, root).read(CONSTITUENTS), COLS)
    assert stored == full


def test_empty_event_log_gives_seed_intervals(spark, tmp_path):
    folder = data_dir("sf0.01")
    landed = _landed_copy(spark, folder, str(tmp_path / "noevents"), events_filter=F.lit(False))
    got = PM.rebuild_membership(spark, landed, str(tmp_path / "wh"))
    seed = PM.M.latest_snapshot(PM.M.parse_holdings(spark.read.parquet(os.path.join(landed, "holdings_feed.parquet"))))
    want = sorted((r["index_code"], r["symbol"]) for r in seed.collect())
    rows = got.collect()
    assert sorted((r["index_code"], r["symbol"]) for r in rows) == want
    assert all(r["end_date"] is None and str(r["start_date"]) == "1900-01-01" for r in rows)


def test_empty_seed_fails_clearly(spark, tmp_path):
    folder = data_dir("sf0.01")
    landed = _landed_copy(spark, folder, str(tmp_path / "noseed"), holdings_filter=F.lit(False))
    with pytest.raises(ValueError, match="seed"):
        PM.rebuild_membership(spark, landed, str(tmp_path / "wh"))
