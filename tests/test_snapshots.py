"""Snapshot gate and interval maintenance against a sequential model.

The model applies accepted snapshots one at a time, exactly as the rules
read: close removed symbols at the day after the previous accepted snapshot,
open added ones there, refresh continued open rows.  The landed snapshots
hold few symbols, so the floors used here are low enough for snapshots to be
both accepted and rejected.
"""

import datetime as dt
import math
import os

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.operators import membership as M
from tidemark.plans import membership as PM
from tidemark.sources.landed import Landed, one_feed

GATES = [(2, 0.6), (2, 1.0), (3, 0.9)]
INTERVAL_GATES = [*GATES, (80, 0.6)]


def both_feeds(spark, folder):
    lt = Landed(spark, folder)
    return M.parse_holdings(one_feed(lt.holdings_feed, lt.holdings_full)).collect()


def _snapshots(rows):
    snaps = {}
    for r in rows:
        snaps.setdefault(r["index_code"], {}).setdefault(r["as_of_date"], {})[r["symbol"]] = (r["name"], r["sector"])
    return snaps


def model_gate(snaps, min_size, ratio):
    out = {}
    for idx, by_date in snaps.items():
        last = None
        for d in sorted(by_date):
            size = len(by_date[d])
            ok = size >= min_size and (last is None or size >= math.floor(ratio * last))
            out[(idx, d)] = (size, last, ok)
            if ok:
                last = size
    return out


def model_intervals(snaps, min_size, ratio, skip=frozenset()):
    kept = {i: {d: s for d, s in by.items() if (i, d) not in skip} for i, by in snaps.items()}
    gate = model_gate(kept, min_size, ratio)
    rows = []
    for idx, by_date in kept.items():
        open_rows = {}
        prev = None
        for d in sorted(by_date):
            if not gate[(idx, d)][2]:
                continue
            cur = by_date[d]
            if prev is None:
                for sym, (name, sector) in cur.items():
                    open_rows[sym] = [d, None, name, sector, None]
            else:
                boundary = prev[0] + dt.timedelta(days=1)
                for sym in set(prev[1]) - set(cur):
                    if sym in open_rows:
                        r = open_rows.pop(sym)
                        r[1] = boundary
                        rows.append((idx, sym, *r))
                for sym in set(cur) - set(prev[1]):
                    if sym not in open_rows:
                        open_rows[sym] = [boundary, None, *cur[sym], None]
                for sym in set(cur) & set(prev[1]):
                    if sym in open_rows:
                        r = open_rows[sym]
                        r[2] = r[2] if r[2] is not None else cur[sym][0]
                        r[3] = r[3] if r[3] is not None else cur[sym][1]
                        r[4] = d if r[4] is None else max(r[4], d)
            prev = (d, cur)
        rows.extend((idx, sym, *r) for sym, r in open_rows.items())
    return sorted(rows, key=repr)


def _rows(df):
    cols = ["index_code", "symbol", "start_date", "end_date", "company_name", "sector", "last_verified_asof"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("min_size,ratio", GATES)
def test_gate_matches_model(spark, sf, min_size, ratio):
    folder = data_dir(sf)
    snaps = _snapshots(PM.parse_holdings(spark, folder).collect())
    want = model_gate(snaps, min_size, ratio)
    got = {
        (r["index_code"], r["as_of_date"]): (r["size"], r["prev_size"], r["accepted"])
        for r in PM.gate_snapshots(spark, folder, min_size, ratio).collect()
    }
    assert got == want
    assert any(v[2] for v in want.values()) and not all(v[2] for v in want.values())
    assert_same(PM.gate_snapshots(spark, folder, min_size, ratio), folder, PM.gate_snapshots_sql(min_size, ratio))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("min_size,ratio", INTERVAL_GATES)
def test_apply_snapshots_matches_model(spark, sf, min_size, ratio, tmp_path):
    folder = data_dir(sf)
    snaps = _snapshots(both_feeds(spark, folder))
    want = model_intervals(snaps, min_size, ratio)
    root = str(tmp_path / "wh")
    got = _rows(PM.apply_snapshots(spark, folder, min_size, ratio, warehouse_root=root))
    assert got == want and len(want) > 0
    # a rerun over the same landings changes nothing
    assert _rows(PM.apply_snapshots(spark, folder, min_size, ratio, warehouse_root=root)) == want


def _late(raw_rows):
    arrival = {}
    for r in raw_rows:
        k = (r["index_code"], r["as_of_date"])
        arrival[k] = min(arrival.get(k, r["landed_at"]), r["landed_at"])
    return {
        (i, d)
        for (i, d), a in arrival.items()
        if any(i2 == i and d2 > d and a2 < a for (i2, d2), a2 in arrival.items())
    }


def _cut(rows, columns=("index_code", "symbol", "start_date", "end_date", "company_name")):
    return sorted((tuple(r[c] for c in columns) for r in rows.collect()), key=repr)
