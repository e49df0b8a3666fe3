"""Weights are balanced, of unit size and capped; signals and report follow hand-worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkbars.operators import factors


def scores(spark, sectors):
    rows = [("2024-01-02", f"s{k}", sector, float(k)) for k, sector in enumerate(sectors)]
    return spark.createDataFrame(rows, "date string, symbol string, sector string, score double")


def test_weights_hold_all_three_limits(spark):
    got = factors.balanced_weights(scores(spark, "aaaabbbbbcc"), cap=0.25).collect()
    assert sum(abs(r.weight) for r in got) == pytest.approx(1)
    assert max(abs(r.weight) for r in got) <= 0.25
    for sector in "abc":
        assert sum(r.weight for r in got if r.sector == sector) == pytest.approx(0)
    sides = {r.symbol: r.side for r in got}
    assert [sides[f"s{k}"] for k in range(4)] == [-1, -1, 1, 1] and sides["s6"] == 0


def test_small_cross_section_stays_at_the_cap(spark):
    got = factors.balanced_weights(scores(spark, "aab"), cap=0.25).collect()
    assert sorted(r.weight for r in got) == [-0.25, 0.0, 0.25]


def test_features_and_missing_signals(spark):
    days = spark.createDataFrame([("x", d, c, 5.0) for d, c in ((1, 10.0), (2, 11.0), (3, 22.0))], "symbol string, date int, close double, spread_bps double")
    got = {r.date: r for r in factors.score_signals(factors.daily_features(days)).collect()}
    assert got[1].ret_1 is None and got[2].ret_1 == pytest.approx(0.1) and got[3].ret_20 == pytest.approx(1.2)
    assert got[2].next_return == pytest.approx(1.0) and got[3].next_return is None
    assert {r.score for r in got.values()} == {0.0}


def test_report_compounds_daily_spreads(spark):
    rows = [(d, f"s{k}", "a", float(k), r, w, 10.0) for d, w in ((1, 0.5), (2, -0.5)) for k, r in enumerate([0.0, 0.05, 0.1])]
    panel = spark.createDataFrame(rows, "date int, symbol string, sector string, up double, next_return double, weight double, spread_bps double")
    got = {(r.report, r["name"], r.metric): r.value for r in factors.factor_report(panel, {"up": ""}).collect()}
    assert got["signal", "up", "mean"] == pytest.approx(0.1)
    assert got["signal", "up", "compounded"] == pytest.approx(0.21)
    assert got["trading", "portfolio", "turnover"] == pytest.approx((1.5 + 3) / 2)
    assert got["trading", "portfolio", "spread_cost"] == pytest.approx((1.5 + 3) / 2 / 1000)


def test_turnover_counts_positions_of_symbols_that_leave(spark):
    rows = [(1, "x", 0.5, 10.0), (1, "y", -0.5, 10.0), (2, "v", 0.5, 20.0), (2, "w", -0.5, 20.0), (3, "x", 0.5, 10.0)]
    panel = spark.createDataFrame(rows, "date int, symbol string, weight double, spread_bps double")
    got = {(r.date, r.symbol): (r.change, r.spread_bps) for r in factors.weight_changes(panel).collect()}
    first = {(1, "x"): (0.5, 10.0), (1, "y"): (0.5, 10.0)}
    second = {(2, s): (0.5, b) for s, b in (("v", 20.0), ("w", 20.0), ("x", 10.0), ("y", 10.0))}
    assert got == first | second | {(3, "v"): (0.5, 20.0), (3, "w"): (0.5, 20.0), (3, "x"): (0.5, 10.0)}
