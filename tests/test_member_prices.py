"""The daily chain: snapshots to membership, current members to prices."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duck
from tidemark.functions import is_ticker
from tidemark.plans import membership as PM
from tidemark.plans import prices as PP


def test_chain_equals_its_parts(spark, tmp_path):
    folder = data_dir("sf0.01")
    asof = max(spark.read.parquet(f"{folder}/{name}.parquet").agg(F.max("as_of_date")).first()[0] for name in ("holdings_feed", "holdings_full"))
    got = {
        r["symbol"]: (r["bars"], r["first_bar"], r["last_bar"])
        for r in PP.refresh_member_prices(spark, folder, warehouse_root=str(tmp_path / "wh"), min_size=2).collect()
    }
    iv = PM.apply_snapshots(spark, folder, min_size=2, warehouse_root=str(tmp_path / "iv"))
    active = iv.filter(
        (F.col("index_code") == "TXC100") & (F.col("start_date") <= F.lit(asof))
        & (F.col("end_date").isNull() | (F.lit(asof) < F.col("end_date")))
    )
    universe = {r[0] for r in active.select(F.upper("symbol")).filter(is_ticker(F.upper("symbol"))).distinct().collect()}
    assert set(got) == universe and universe
    bars = duck(folder).execute(
        f"SELECT symbol, count(*), min(CAST(timezone('UTC', ts) AS DATE)), max(CAST(timezone('UTC', ts) AS DATE)) "
        f"FROM ({PP.REFRESH_EQUITY_BARS_SQL}) GROUP BY symbol"
    ).fetchall()
    stats = {s: (n, a, b) for s, n, a, b in bars}
    for sym in universe:
        assert got[sym] == stats.get(sym, (0, None, None))
    assert isinstance(asof, dt.date)
