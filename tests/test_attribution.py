"""Sectors, releases and the security master against reference SQL on the landed tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.functions import is_ticker
from tidemark.plans import attribution as A
from tidemark.plans import master
from tidemark.plans.membership import rebuild_membership
from tidemark.plans.prices import refresh_equity_bars
from tidemark.storage import Warehouse
from tidemark.tables import EQUITIES

CASES = [
    (A.fund_attribution, A.FUND_ATTRIBUTION_SQL),
    (A.release_reaction, A.RELEASE_REACTION_SQL),
    (master.security_master, master.SECURITY_MASTER_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    found = job(spark, data_dir(sf))
    assert found.count() > 0
    assert_same(found, data_dir(sf), sql)


def test_directions_compare_figures_known_that_day_and_keep_only_dates_of_all_vintages(spark):
    rows = [
        ("a", "2020-01-01", "2020-02-10", "2020-03-09", 1.0),  # the first figure has none before it
        ("a", "2020-01-01", "2020-03-10", "9999-12-31", 3.0),
        ("a", "2020-02-01", "2020-03-10", "9999-12-31", 2.0),
        ("a", "2020-03-01", "2020-04-10", "9999-12-31", None),  # unknown, and so is the change after it
        ("a", "2020-04-01", "2020-05-10", "9999-12-31", 4.0),
        ("a", "2020-04-01", "2020-06-01", "9999-12-31", 5.0),  # overlaps the vintage above and counts from its start
        ("a", "2020-05-01", "2020-06-10", "9999-12-31", 5.0),
        ("a", "2020-05-01", "2020-06-10", "9999-12-31", 5.0),
        (None, "2020-01-01", "2020-02-10", "9999-12-31", 1.0),
        (None, "2020-02-01", "2020-03-10", "9999-12-31", 2.0),
    ]
    dates = ["reference_date", "realtime_start", "realtime_end"]
    vintages = spark.createDataFrame(rows, f"series_id string, {', '.join(f'{d} string' for d in dates)}, value double")
    vintages = vintages.withColumns({d: F.to_date(d) for d in dates} | {"value_text": F.col("value").cast("string")})
    days = vintages.select(F.col("realtime_start").alias("release_date")).distinct()
    found = A.release_directions(vintages, days)
    assert sorted(map(tuple, found.collect())) == [("a", dt.date(2020, 3, 10), "down"), ("a", dt.date(2020, 6, 10), "same")]
    assert A.release_directions(vintages.limit(0), days).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[series_id#\d+, release_date#\d+, newest#\d+\], functions=\[(partial_)?max\(reference_date", plan)


def test_every_stored_bar_finds_its_metadata(spark, warehouse_root):
    folder = data_dir("sf0.001")
    bars = refresh_equity_bars(spark, folder, warehouse_root)
    rebuild_membership(spark, folder, warehouse_root)
    first = master.security_master(spark, folder, warehouse_root).collect()
    metadata = Warehouse(spark, warehouse_root).read(EQUITIES)
    assert bars.where(is_ticker("symbol")).join(metadata, "symbol", "left_anti").isEmpty()
    assert metadata.where("sector IS NOT NULL").count() == sum(r["sector"] is not None for r in first)
    again = master.security_master(spark, folder, warehouse_root).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
