"""Adjusted closes on one basis, against landings applied one after another, and the watchlist's figures."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.operators import prices as P
from tidemark.plans import adjustments as A
from tidemark.plans.common import landed

ROWS = "symbol string, ts timestamp, close double, adj_close double, landed_at timestamp, landing_id long"


def low(value):
    return (value is not None, value)


def one_after_another(rows) -> dict:
    """The stored (close, landed adjusted close, adjusted close) by symbol and instant, landing by landing."""
    landings = defaultdict(dict)
    for r in rows:
        bars = landings[r["symbol"], low(r["landed_at"]), low(r["landing_id"])]
        new = r["close"], r["adj_close"]
        old = bars.get(r["ts"])
        bars[r["ts"]] = new if old is None else max(old, new, key=lambda x: (low(x[1]), low(x[0])))
    stored = defaultdict(dict)
    for (symbol, *_), bars in sorted(landings.items(), key=lambda item: item[0]):
        have = stored[symbol]
        whole = lambda close, adjusted: (close or 0) > 0 and (adjusted or 0) > 0
        common = [ts for ts, bar in bars.items() if ts in have and whole(*bar) and whole(have[ts][0], have[ts][2])]
        if common:
            ts = max(common, key=low)
            scale = (bars[ts][1] / bars[ts][0]) / (have[ts][2] / have[ts][0])
            for day, (close, own, adjusted) in have.items():
                have[day] = close, own, None if adjusted is None else adjusted * scale
        have.update({ts: (close, adjusted, adjusted) for ts, (close, adjusted) in bars.items()})
    return {(symbol, ts): bar for symbol, have in stored.items() for ts, bar in have.items()}


def assert_rebased(found, rows):
    expected = one_after_another(rows)
    assert len(found) == len(expected)
    for r in found:
        for value, wanted in zip((r["close"], r["landed_adj_close"], r["adj_close"]), expected[r["symbol"], r["ts"]], strict=True):
            assert value is wanted is None or value == pytest.approx(wanted, rel=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landed_bars_equal_landings_one_after_another(spark, warehouse_root, sf):
    lt = landed(spark, data_dir(sf))
    rows = P.clean_aligned(P.choose_source(P.primary_bars(lt.bar_feed), P.fallback_bars(lt.bar_fallback)), lt.calendar_days).collect()
    found = A.rebase_adjusted_bars(spark, data_dir(sf), warehouse_root).collect()
    assert_rebased(found, rows)
    assert sorted(found, key=str) == sorted(A.rebase_adjusted_bars(spark, data_dir(sf), warehouse_root).collect(), key=str)


def test_a_dividend_reaches_bars_of_earlier_landings(spark):
    day = lambda d: dt.datetime(2024, 3, d, 20)
    load = lambda d: dt.datetime(2024, 3, d, 23)
    rows = [
        ("A", day(1), 100.0, 100.0, load(4), 1), ("A", day(4), 110.0, 110.0, load(4), 1),
        ("A", day(4), 110.0, 99.0, load(5), 2), ("A", day(5), 120.0, 120.0, load(5), 2),  # a tenth paid out on day 5
        ("A", day(5), 120.0, 60.0, load(6), 3), ("A", day(5), 120.0, None, load(6), 3), ("A", day(6), 60.0, 60.0, load(6), 3),  # a split
        ("A", day(8), 61.0, 61.0, load(8), 4),  # shares no day
        ("A", day(8), 62.0, 62.0, load(9), None), ("A", day(8), 0.0, 62.0, load(10), 6),  # a price corrected, and one lost
        ("B", day(4), 5.0, None, load(4), 1), ("B", day(4), 5.0, 5.0, None, None),
    ]
    frame = spark.createDataFrame(rows, ROWS)
    found = A.rebase(frame).collect()
    assert_rebased(found, frame.collect())
    adjusted = {(r["symbol"], r["ts"].day): r["adj_close"] for r in found}
    assert adjusted == pytest.approx({("A", 1): 45.0, ("A", 4): 49.5, ("A", 5): 60.0, ("A", 6): 60.0, ("A", 8): 62.0, ("B", 4): None})
    assert A.rebase(frame.limit(0)).count() == 0


def test_price_summary(spark):
    d = dt.date
    prices = [("A", d(2023, 2, 27), 50.0), ("A", d(2023, 2, 28), 80.0), ("A", d(2023, 3, 1), 100.0), ("A", d(2023, 9, 1), 40.0),
              ("A", d(2024, 2, 29), 120.0), ("A", d(2024, 3, 1), None), ("A", None, 9.0), ("B", d(2024, 1, 2), 3.0), ("C", d(2024, 1, 2), 0.0)]
    frame = spark.createDataFrame([("equity", *p) for p in prices], "asset_type string, symbol string, date date, price double")
    found = {r["symbol"]: tuple(r)[2:] for r in A.price_summary(frame).collect()}
    assert found == {"A": (5, d(2024, 2, 29), 120.0, pytest.approx(0.5), pytest.approx(-0.6)), "B": (1, d(2024, 1, 2), 3.0, None, 0.0)}


def test_every_watched_symbol_is_reported_once(spark, warehouse_root):
    folder = data_dir("sf0.01")
    found = A.watchlist_report(spark, folder).collect()
    watched = {(r["asset_type"], r["symbol"].strip().upper()) for r in landed(spark, folder).watchlist.collect() if (r["symbol"] or "").strip()}
    assert sorted((r["asset_type"], r["symbol"]) for r in found) == sorted(watched)
    assert {r["asset_type"] for r in found if r["prices"]} == {"equity", "crypto"}
