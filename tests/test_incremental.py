"""Incremental loads: against reference SQL, and over changed landings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, rows_of_spark
from tidemark.plans import incremental as I
from tidemark.plans import prices as PP
from tidemark.storage import Warehouse
from tidemark.tables import EQUITY_BARS

FEEDS = ("bar_feed", "bar_fallback", "crypto_feed", "level_feed", "curve_feed", "calendar_days")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_equals_reference_sql_and_a_rerun_changes_nothing(spark, sf, tmp_path):
    folder, root = data_dir(sf), str(tmp_path / "wh")
    first = I.incremental_refresh(spark, folder, warehouse_root=root)
    assert_same(first, folder, I.INCREMENTAL_REFRESH_SQL)
    bars = rows_of_spark(Warehouse(spark, root).read(EQUITY_BARS), EQUITY_BARS.columns)
    again = I.load_new_landings(spark, folder, root).collect()
    assert len(again) == first.count() and all(r["taken"] == 0 and r["mark"] == r["last_date"] for r in again)
    assert rows_of_spark(Warehouse(spark, root).read(EQUITY_BARS), EQUITY_BARS.columns) == bars


def test_loaded_landings_are_not_read_again_unless_history_is_restated(spark, tmp_path):
    folder, changed, root = data_dir("sf0.001"), str(tmp_path / "landed"), str(tmp_path / "wh")
    I.load_new_landings(spark, folder, root)
    stored = rows_of_spark(Warehouse(spark, root).read(EQUITY_BARS), EQUITY_BARS.columns)
    os.mkdir(changed)
    for name in FEEDS:
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "bar_feed":  # loaded landings now have other prices, and a new one brings a later bar and an old one
            late = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
            new = rows.where("date >= '2024'").orderBy("date", "symbol").limit(1).select("symbol").join(
                spark.createDataFrame([("2025-01-03T00:00:00.000Z",), ("2020-01-03T00:00:00.000Z",)], "date string")
            )
            new = new.withColumns({c: F.lit("7.5") for c in ("open", "high", "low", "close", "volume", "adj_close", "adj_key")})
            new = new.withColumns({"landing_id": F.lit(10**9).cast("long"), "landed_at": F.lit(late)})
            rows = rows.withColumn("close", F.lit("1.25")).unionByName(new)
        rows.write.parquet(f"{changed}/{name}.parquet")
    taken = [r for r in I.load_new_landings(spark, changed, root).collect() if r["taken"]]
    assert [(r["dataset"], r["taken"], r["last_date"]) for r in taken] == [("equity", 1, dt.date(2025, 1, 3))]
    now = rows_of_spark(Warehouse(spark, root).read(EQUITY_BARS), EQUITY_BARS.columns)
    assert len(now) == len(stored) + 1 and set(stored) < set(now)
    # from a given day on, all landings count again
    I.load_new_landings(spark, changed, root, start="2020-01-01")
    restated = Warehouse(spark, root).read(EQUITY_BARS).where(F.col("source") == "primary")
    closes = {(r["early"], r["close"]) for r in restated.select((F.to_date("ts") < "2020-01-01").alias("early"), "close").collect()}
    assert {c for early, c in closes if not early} == {1.25, 7.5} and len({c for early, c in closes if early} - {1.25}) > 1


def test_taken_rows_are_counted_once_and_a_first_load_replaces_nothing(spark, tmp_path, monkeypatch):
    looked_up, replaced = {}, []
    stored_in_partitions, overwrite = Warehouse.stored_in_partitions, Warehouse.overwrite
    monkeypatch.setattr(Warehouse, "stored_in_partitions", lambda wh, spec, rows: looked_up.update({spec.name: rows.count()}) or stored_in_partitions(wh, spec, rows))
    monkeypatch.setattr(Warehouse, "overwrite", lambda wh, spec, rows, **more: replaced.append(spec.name) or overwrite(wh, spec, rows, **more))
    root = str(tmp_path / "wh")
    I.load_new_landings(spark, data_dir("sf0.001"), root)
    assert looked_up[EQUITY_BARS.name] == Warehouse(spark, root).read(EQUITY_BARS).select("symbol", "year").distinct().count()
    assert EQUITY_BARS.name not in replaced


def test_one_run_over_everything_equals_the_full_load(spark, tmp_path):
    folder, root = data_dir("sf0.01"), str(tmp_path / "wh")
    I.load_new_landings(spark, folder, root)
    assert_same(Warehouse(spark, root).read(EQUITY_BARS).select(*EQUITY_BARS.columns), folder, PP.REFRESH_EQUITY_BARS_SQL)
