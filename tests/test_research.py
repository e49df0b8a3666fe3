"""Positioning, macro, perpetual-swap, session and sector features against plain Python or hand-worked values."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from sparkbars.operators import macro, positioning

D0 = dt.date(2024, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def reports(spark, nets):
    data = [("P", day(7 * k), "financial", n, 5, 200, 10) for k, n in enumerate(nets)]
    schema = "product string, report_date date, report_layout string, lev_money_net long, managed_money_net long, open_interest long, oi_change long"
    return spark.createDataFrame(data, schema)


def test_positioning_extremes_rank_within_the_last_reports(spark):
    rng = random.Random(5)
    nets = [rng.choice([None, *range(12)]) for _ in range(60)]
    got = {r.report_date: (r.pct_rank, r.extreme) for r in positioning.positioning_extremes(reports(spark, nets), weeks=11).collect()}
    kept = [(day(7 * k), n) for k, n in enumerate(nets) if n is not None]
    want = {}
    for k in range(10, len(kept)):
        last = [n for _, n in kept[k - 10 : k + 1]]
        own = kept[k][1]
        rank = (sum(n < own for n in last) + (sum(n == own for n in last) - 1) / 2) / 10
        if rank >= 0.9 or rank <= 0.1:
            want[kept[k][0]] = (rank, "top" if rank >= 0.9 else "bottom")
    assert want and got == want


def test_positioning_features(spark):
    nets = [(k * 37) % 50 for k in range(60)]
    df = reports(spark, nets)
    for name in ("dealer", "asset_mgr", "commercial", "nonrept"):
        df = df.selectExpr("*", f"cast(null AS long) AS {name}_net")
    got = positioning.cot_features(df).orderBy("report_date").collect()
    assert got[50].cot_lev_money_zscore_52w is None and got[3].cot_lev_money_chg_4w is None
    last = nets[4:56]
    assert got[55].cot_lev_money_zscore_52w == pytest.approx((nets[55] - statistics.mean(last)) / statistics.stdev(last))
    assert got[55].cot_lev_money_chg_4w == nets[55] - nets[51]
    assert got[55].cot_lev_money_pct_oi == pytest.approx(nets[55] / 2)
    assert got[55].cot_oi_change_pct == pytest.approx(5.0) and got[55].cot_commercial_pct_oi is None


def test_macro_values_as_known_on_each_date(spark):
    rng = random.Random(3)
    rows = {(s, day(o), day(o + 1 + rng.randrange(12))): rng.choice(["1.5", " 2 ", ".", "", "3", "n/a"]) for s in "XY" for o in range(25) for _ in range(3)}
    data = [(s, o.isoformat(), v, r) for (s, o, r), v in rows.items()]
    got = {(r.date, r.series_id): (r.observation_date, r.value, r.released) for r in
           macro.as_known(spark.createDataFrame(data + data[:9], "series_id string, date string, value string, realtime_start date")).collect()}
    first, last = min(r for _, _, r in rows), max(r for _, _, r in rows)
    want = {}
    for n in range((last - first).days + 1):
        today = first + dt.timedelta(days=n)
        for s in "XY" if today.weekday() < 5 else "":
            newest = {}
            for (series, o, r), v in sorted(rows.items()):
                if series == s and r <= today:
                    newest[o] = (r, v)
            usable = [(o, float(v), r) for o, (r, v) in newest.items() if v.strip() in ("1.5", "2", "3")]
            if usable:
                want[today, s] = max(usable)
    assert want and got == want
