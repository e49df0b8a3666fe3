"""Bars from prints, resampling, venue consolidation and order flow against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from sparkbars.operators.bars import bucketed_prints, clean_prints, consolidate_venues, order_flow, resample_bars, ticks_to_bars

T0 = dt.datetime(2024, 3, 4, 9, 0, 0)

# Made-up prints: a replayed trade id, a null price, padded symbols and equal event times.
PRINTS = [
    ("AAPL", T0 + dt.timedelta(seconds=5), 1, 10.0, 100, "B", 9.9, 10.1),
    ("AAPL", T0 + dt.timedelta(seconds=5), 2, 11.0, 50, "A", 9.9, 10.1),
    ("AAPL", T0 + dt.timedelta(seconds=65), 3, 9.5, 10, "A", None, 10.0),
    ("AAPL", T0 + dt.timedelta(seconds=65), 3, 9.5, 10, "A", None, 10.0),
    (" AAPL ", T0 + dt.timedelta(minutes=70), 4, 12.0, 7, "B", 11.9, 12.1),
    ("MSFT", T0 + dt.timedelta(seconds=1), 5, None, 5, "B", 1.0, 2.0),
    ("MSFT", T0 + dt.timedelta(seconds=2), 6, 20.0, 5, "N", 19.0, 21.0),
    ("MSFT", T0 + dt.timedelta(seconds=2), 7, 21.0, 6, "B", 19.0, 21.0),
]
COLS = ["symbol", "ts_event", "trade_id", "price", "size", "side", "bid_px", "ask_px"]


def prints_df(spark):
    return spark.createDataFrame(PRINTS, COLS)


def brute_bars(rows, floor):
    seen, groups = set(), defaultdict(list)
    for r in rows:
        if r[3] is None or r[2] in seen:
            continue
        seen.add(r[2])
        groups[(r[0].strip(), floor(r[1]))].append(r)
    out = {}
    for k, g in groups.items():
        g = sorted(g, key=lambda r: (r[1], r[2]))
        out[k] = (g[0][3], max(r[3] for r in g), min(r[3] for r in g), g[-1][3], sum(r[4] for r in g), len(g))
    return out


def test_ticks_to_bars_matches_brute_force(spark):
    got = {
        (r.symbol, r.timestamp): (r.open, r.high, r.low, r.close, r.volume, r.trade_count)
        for r in ticks_to_bars(clean_prints(prints_df(spark)), "1h").collect()
    }
    want = brute_bars(PRINTS, lambda t: t.replace(minute=0, second=0))
    assert got == want


def test_minute_bars_tie_on_time_uses_trade_id(spark):
    got = {(r.symbol, r.timestamp): r for r in ticks_to_bars(clean_prints(prints_df(spark)), "1m").collect()}
    bar = got[("MSFT", T0)]
    assert (bar.open, bar.close, bar.trade_count) == (20.0, 21.0, 2)


def test_resample_bars_keeps_first_open_and_last_close(spark):
    rows = [
        ("X", T0, 1.0, 3.0, 0.5, 2.0, 10, 1),
        ("X", T0 + dt.timedelta(hours=1), 2.0, 5.0, 1.5, 4.0, 20, 2),
        ("X", T0 + dt.timedelta(days=1), 7.0, 7.0, 7.0, 7.0, 1, 1),
    ]
    df = spark.createDataFrame(rows, ["symbol", "timestamp", "open", "high", "low", "close", "volume", "trade_count"])
    got = sorted(resample_bars(df, "1d").collect(), key=lambda r: r.timestamp)
    assert [(r.open, r.high, r.low, r.close, r.volume, r.bar_count) for r in got] == [
        (1.0, 5.0, 0.5, 4.0, 30, 2),
        (7.0, 7.0, 7.0, 7.0, 1, 1),
    ]


def test_consolidate_venues_busiest_venue_sets_open_close(spark):
    rows = [
        ("X", T0, 1, 10.0, 12.0, 9.0, 11.0, 100),
        ("X", T0, 2, 10.5, 13.0, 8.0, 11.5, 300),
        ("X", T0, 3, 10.7, 12.5, 9.5, 11.7, 300),
    ]
    df = spark.createDataFrame(rows, ["symbol", "timestamp", "publisher_id", "open", "high", "low", "close", "volume"])
    (r,) = consolidate_venues(df).collect()
    # Venues 2 and 3 tie on volume; the smaller publisher id wins.
    assert (r.open, r.high, r.low, r.close, r.volume, r.n_venues) == (10.5, 13.0, 8.0, 11.5, 700, 3)


def test_order_flow_signed_sizes_and_spread(spark):
    df = clean_prints(prints_df(spark))
    got = {(r.symbol, r.timestamp): r for r in order_flow(df, "1m").collect()}
    a = got[("AAPL", T0)]
    assert (a.buy_size, a.sell_size, a.total_size, a.trade_count) == (100, 50, 150, 2)
    assert abs(a.imbalance - 50 / 150) < 1e-12
    assert abs(a.rel_spread - 0.2 / 10.0) < 1e-12
    m = got[("MSFT", T0)]
    assert (m.buy_size, m.sell_size, m.total_size) == (6, 0, 11)
    one_sided = got[("AAPL", T0 + dt.timedelta(minutes=1))]
    assert one_sided.best_bid is None and one_sided.rel_spread is None


def test_prints_are_shuffled_once(spark):
    """Duplicates and bars are found in one exchange, also with more keys, and equal those of cleaned prints."""
    for keys in (("symbol",), ("symbol", "side")):
        bars = ticks_to_bars(bucketed_prints(prints_df(spark), "1h", keys), "1h", keys)
        plan = bars._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        assert sorted(bars.collect()) == sorted(ticks_to_bars(clean_prints(prints_df(spark)), "1h", keys).collect())


def test_more_prints_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("sparkbars.operators.bars.PRINTS_PER_TASK", 10)
    prints = spark.range(300).selectExpr(
        "id AS trade_id", "timestamp '2024-01-02' + make_interval(0, 0, 0, 0, 0, id) AS ts_event", "string(id % 5) AS symbol", "id % 3 AS publisher_id", "1.0D AS price", "id AS size"
    )
    keys = ("symbol", "publisher_id")
    dealt = bucketed_prints(prints, "1m", keys)
    assert dealt.rdd.getNumPartitions() == 30
    [volume] = consolidate_venues(ticks_to_bars(dealt, "1m", keys)).groupBy().sum("volume").first()
    assert volume == sum(range(300))
