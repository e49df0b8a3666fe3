"""Series laid out over shared times, and correlations of all pairs, against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np

from sparkbars.operators import macro, peers

DAYS = [dt.datetime(2024, 1, d) for d in range(1, 13)]


def test_series_are_aligned_on_all_times(spark):
    own = {("a", 1): 1.0, ("a", 3): None, ("a", 4): 4.0, ("b", 2): 2.0, ("c", 5): None}
    series = spark.createDataFrame([(DAYS[d], s, v) for (s, d), v in own.items()], "timestamp timestamp, series_id string, close double")
    got = {(r.series_id, DAYS.index(r.timestamp)): (r.value, r.is_filled) for r in macro.align_series(series).collect()}
    want = {}
    for s in "abc":
        last = None
        for d in range(1, 6):
            value = own.get((s, d))
            want[s, d] = (last if value is None else value, value is None and last is not None)
            last = want[s, d][0]
    assert got == want
    plain = macro.align_series(series, forward_fill=False, series_ids=["a", "b"]).collect()
    assert {(r.series_id, DAYS.index(r.timestamp)): r.value for r in plain} == {(s, d): own.get((s, d)) for s in "ab" for d in range(1, 5)}
    assert macro.align_series(series.limit(0)).count() == 0


def test_grid_takes_several_keys(spark):
    rows = spark.createDataFrame([(1, "x", "p", 0.5), (2, "x", "q", 0.7)], "t int, k string, l string, v double")
    got = {tuple(r) for r in macro.complete_grid(rows, "t", ["k", "l"], "v").collect()}
    assert got == {(1, "x", "p", 0.5), (2, "x", "p", None), (1, "x", "q", None), (2, "x", "q", 0.7)}


def test_correlations_of_every_pair(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", 3)
    random = np.random.default_rng(3)
    table = {f"s{k}": {d: float(v) for d, v in zip(DAYS, 100 + random.normal(size=12)) if random.random() < 0.8} for k in range(8)}
    table |= {"flat": dict.fromkeys(DAYS, 1.5), "once": {DAYS[0]: 2.0}, "none": {DAYS[0]: None}}
    rows = spark.createDataFrame([(s, d, v) for s, own in table.items() for d, v in own.items()], "symbol string, timestamp timestamp, close double")
    got = {(r.symbol_a, r.symbol_b): (r.n_common, r.correlation) for r in peers.correlations(rows, "close").collect()}
    assert len(got) == 11 * 10 // 2
    for (a, b), (n, r) in got.items():
        assert a < b
        common = [d for d in table[a] if table[a][d] is not None and table[b].get(d) is not None]
        assert n == len(common)
        if n < 2 or "flat" in (a, b):
            assert r is None
        else:
            assert abs(r - np.corrcoef([table[a][d] for d in common], [table[b][d] for d in common])[0, 1]) < 1e-9
