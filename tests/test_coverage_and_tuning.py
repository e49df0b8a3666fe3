"""Session coverage, tuned detectors, return peers, venue gaps and contract lists against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sparkbars.operators import anomalies, bars, futures, peers, tuning
from sparkbars.plans import quality

D, T, H = dt.date, dt.datetime, dt.timedelta(hours=1)


def daily(spark, series: dict):
    rows = [
        ("p", symbol, group, T(2024, 1, 1) + dt.timedelta(days=k), close, close, close, close, float(volume))
        for symbol, (group, closes, volumes) in series.items()
        for k, (close, volume) in enumerate(zip(closes, volumes))
    ]
    kinds = "provider string, symbol string, asset_class string, timestamp timestamp, open double, high double, low double, close double, volume double"
    return spark.createDataFrame(rows, kinds)


def test_each_series_has_its_own_settings(spark):
    draw = random.Random(8)
    closes = [100 + draw.random() for _ in range(80)]
    closes[40:50] = [closes[40]] * 10
    volumes = [draw.randint(90, 110) for _ in range(80)]
    volumes[70] = 200
    same = {s: (g, closes, volumes) for s, g in [("A", "Equities"), ("B", "equity"), ("C", "CRYPTO"), ("D", "forex"), ("E", None)]}
    table, key = daily(spark, same), ["provider", "symbol"]
    plain = anomalies.detect_anomalies(table, key)
    untouched = tuning.tuned_anomalies(table, key, tuning.DetectorSettings()).drop("window")

    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*plain.columns).fillna(0.0).collect())

    assert rows(plain) == rows(untouched) and plain.count() >= 10
    settings = tuning.DetectorSettings(
        base={"max_unchanged_days": 20},
        asset_classes={"equity": {"volume_window": 10, "volume_threshold": 2.5}, "cryptos": {"volume_window": 40}, "Forex": {"volume_spikes": False}},
        symbols={"B": {"volume_window": 30, "max_unchanged_days": 5}},
    )
    got = tuning.tuned_anomalies(table, key, settings).collect()
    spikes = {r.symbol: r for r in got if r.detector == "volume_spike" and r.value == 200}
    assert {s: (r.window, r.threshold) for s, r in spikes.items()} == {"A": (10, 2.5), "B": (30, 2.5), "C": (40, 3.0), "E": (20, 3.0)}
    for r in spikes.values():
        last = volumes[71 - r.window : 71]
        assert r.expected_high == pytest.approx(statistics.fmean(last) + r.threshold * statistics.stdev(last))
    assert {r.symbol for r in got if r.detector == "stale_price"} == {"B"}
    with pytest.raises(ValueError, match="volume_windw"):
        tuning.DetectorSettings(symbols={"B": {"volume_windw": 3}})


def test_peers_match_every_pair(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", 7)
    draw = random.Random(10)
    market = [draw.gauss(0, 1) for _ in range(40)]
    series = {f"s{k}": {t: m * (k % 4 - 1) + draw.gauss(0, 1) for t, m in enumerate(market) if draw.random() < 0.8} for k in range(25)}
    series |= {"flat": dict.fromkeys(range(40), 0.25), "short": {1: 1.0, 2: 2.0}, "twin": dict(series["s3"])}
    want = {}
    for a, x in series.items():
        found = []
        for b, y in series.items():
            both = sorted(x.keys() & y.keys())
            u, v = [x[t] for t in both], [y[t] for t in both]
            if a != b and len(both) >= 20 and min(statistics.pstdev(u), statistics.pstdev(v)) > 0:
                found.append((-round(statistics.correlation(u, v), 9), b, len(both)))
        want |= {(a, n): (b, c) for n, (_, b, c) in enumerate(sorted(found)[:5], 1)}
    rows = [(s, T(2024, 1, 1) + dt.timedelta(days=t), r) for s, one in series.items() for t, r in one.items()] + [("s1", T(2025, 1, 1), None)]
    got = peers.return_peers(spark.createDataFrame(rows, "symbol string, timestamp timestamp, r double"), 5, 20).collect()
    assert {(r.symbol, r["rank"]): (r.peer, r.n_common) for r in got} == want
    assert [r.correlation for r in got if {r.symbol, r.peer} == {"s3", "twin"}] == [pytest.approx(1.0)] * 2


def test_venue_gaps_name_the_smallest_of_equal_venues(spark):
    t = T(2024, 1, 1)
    rows = [("A", t, v, c) for v, c in [(1, 10.0), (2, 8.0), (3, 8.0), (4, 10.0)]] + [("B", t, 1, 5.0), ("C", t, 1, 1.0), ("C", t, 2, -1.0)]
    got = bars.venue_price_gaps(spark.createDataFrame(rows, "symbol string, timestamp timestamp, publisher_id long, close double")).orderBy("symbol").collect()
    assert [tuple(r) for r in got] == [("A", t, 4, 2, 8.0, 1, 10.0, 2.0, pytest.approx(200 / 9)), ("C", t, 2, 2, -1.0, 1, 1.0, 2.0, None)]


def test_checklist_joins_spellings_of_the_year(spark):
    products = spark.createDataFrame([("AB",), ("C",)], "product string")
    panel = spark.createDataFrame(
        [("ABH4", D(2024, 1, 2)), ("ABH24", D(2024, 1, 2)), ("ABH24", D(2024, 1, 3)), ("ABF4", D(2023, 5, 5)), ("XYZ5", D(2024, 1, 1)), ("ABH4-ABM4", D(2024, 1, 1))],
        "symbol string, date date",
    )
    defined = spark.createDataFrame([("ABH4",), ("CK24",), ("QM4",)], "symbol string")
    got = futures.contract_checklist(products, panel, defined, [2024], {"C": [5]}, (3, 6)).collect()
    assert {r.symbol: (r.expected, r.days, r.first_date, r.last_date, r.defined, r.status) for r in got} == {
        "ABH24": (True, 2, D(2024, 1, 2), D(2024, 1, 3), True, "present"),
        "ABM24": (True, 0, None, None, False, "missing"),
        "CK24": (True, 0, None, None, True, "missing"),
        "ABF24": (False, 1, D(2023, 5, 5), D(2023, 5, 5), False, "unexpected"),
        "XYZ25": (False, 1, D(2024, 1, 1), D(2024, 1, 1), False, "unexpected"),
    }


def test_latest_bars_are_picked_once_for_all_detectors(spark, tmp_path):
    """Landed bars with a corrected row, a row that comes twice, missing closes and volumes, and no asset class."""
    closes = [100.0 + k % 3 for k in range(40)]
    closes[20:30] = [100.0] * 10
    bars = daily(spark, {"A": ("equity", closes, [500 if k == 36 else 90 + k % 5 for k in range(40)]), "B": (None, closes[::-1], [5] * 40)})
    bars = bars.withColumn("volume", F.when(F.dayofmonth("timestamp") != 3, F.col("volume")))
    first = bars.withColumns({"seq": F.lit(1), "close": F.col("close") + F.dayofmonth("timestamp")})
    second = bars.withColumns({"seq": F.lit(2), "close": F.when(F.dayofmonth("timestamp") != 9, F.col("close"))})
    first.unionByName(second).unionByName(second).write.parquet(f"{tmp_path}/price_bars.parquet")
    got = quality.tuned_anomalies(spark, str(tmp_path))
    want = tuning.tuned_anomalies(second.where("close IS NOT NULL"), ["provider", "symbol"])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.detector for r in got.collect()} >= {"volume_spike", "stale_price"}
    assert not [f for f in got.inputFiles() if "price_bars.parquet" in f]
