"""Session calendars, missing ranges, roll rules, asset-class rules and chains on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkbars.operators import cleaning, futures, gaps, options

D, T = dt.date, dt.datetime
KEYS = ["provider", "symbol"]


def bars(spark, days, closes=None, **more):
    """One series of bars at midnight of the given days of January 2024, where the 1st is a Monday."""
    closes = closes or [10.0] * len(days)
    rows = [("p", "s", T(2024, 1, d), c, *[v[k] for v in more.values()]) for k, (d, c) in enumerate(zip(days, closes))]
    return spark.createDataFrame(rows, "provider string, symbol string, timestamp timestamp, close double" + "".join(f", {c} double" for c in more))


def rules(found):
    return {r.check: (r.row_count, None if r.metric is None else round(r.metric, 6)) for r in found.collect()}


def test_missing_ranges_leave_weekends_out(spark):
    series = bars(spark, [2, 5, 8, 12, 16])

    def ranges(**asked):
        return sorted((r.kind, r.gap_start.day, r.gap_end.day, r.size_days) for r in gaps.missing_ranges(series, KEYS, **asked).collect())

    assert ranges() == [("interior", 3, 4, 2), ("interior", 9, 11, 3), ("interior", 15, 15, 1)]
    assert ranges(exclude_weekends=False)[1] == ("interior", 6, 7, 2)
    asked = ranges(start="2024-01-01", end="2024-01-20")
    assert [r for r in asked if r[0] != "interior"] == [("leading", 1, 1, 1), ("trailing", 17, 19, 3)]


def test_gaps_are_merged_and_cut_for_fetching(spark):
    found = gaps.detect_gaps(bars(spark, [1, 3, 5, 7, 20]), KEYS)
    summary = gaps.gap_summary(found, KEYS).first()
    assert (summary.gap_count, summary.total_missing_periods, summary.multi_period_gaps) == (4, 15, 1)
    joined = gaps.consolidate_gaps(found, KEYS).collect()
    assert len(joined) == 1 and (joined[0].gap_count, joined[0].range_count, joined[0].worthwhile) == (4, 1, True)
    cut = gaps.consolidate_gaps(found, KEYS, max_batch_days=10).orderBy("range_start").collect()
    assert len(cut) == 2 and cut[0].range_end - cut[0].range_start == dt.timedelta(days=10) and cut[1].range_start - cut[0].range_end == dt.timedelta(days=1)


def test_volume_crossover_rolls_keep_their_distance(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(30)]
    rows = []
    for k, day in enumerate(days):
        # the two contracts change places on days 5, 12 and 27; the second change comes too soon after the first
        first = (k < 5) or (12 <= k < 27)
        rows += [("P", day, "PH4", 100.0 if first else 60.0), ("P", day, "PM4", 60.0 if first else 90.0 if k < 12 else 101.0)]
    panel = spark.createDataFrame(rows, "product string, date date, symbol string, volume double")
    front = panel.selectExpr("product", "date", "symbol", "volume").where("volume > 60")
    got = [(r.roll_date, r.from_symbol, r.to_symbol) for r in futures.roll_volume_crossover(panel, front).orderBy("roll_date").collect()]
    want, last = [], None
    for k in range(1, 30):
        f, (f0, b0) = max(r[3] for r in rows if r[1] == days[k]), sorted((r[3] for r in rows if r[1] == days[k - 1]), reverse=True)
        if f != f0 and abs(f - b0) / abs(f - f0) < 0.8 and abs(f - f0) / f0 > 0.1 and (last is None or (days[k] - last).days >= 20):
            last = days[k]
            want.append(last)
    assert [r[0] for r in got] == want


def test_open_interest_picks_ignore_contracts_without_it(spark):
    rows = [("P", D(2024, 1, d), s, oi) for d, a, b in [(1, 9.0, 5.0), (2, 9.0, None), (3, 4.0, 5.0), (4, 5.0, 5.0), (5, None, 1.0)] for s, oi in (("A", a), ("B", b))]
    panel = spark.createDataFrame(rows + [("Q", D(2024, 1, 1), "C", None)], "product string, date date, symbol string, open_interest double")
    got = [(r.roll_date.day, r.from_symbol, r.to_symbol) for r in futures.roll_highest_oi(panel).orderBy("roll_date").collect()]
    assert got == [(3, "A", "B"), (4, "B", "A"), (5, "A", "B")]


def test_nearest_two_contracts_expire_after_the_date(spark):
    chain = spark.createDataFrame([("P", "PH4", D(2024, 3, 15)), ("P", "PM4", D(2024, 6, 21))], "product string, symbol string, expiration date")
    dates = spark.createDataFrame([("P", D(2024, 3, 14)), ("P", D(2024, 3, 15)), ("P", D(2024, 6, 21))], "product string, date date")
    got = {r.date: (r.front_symbol, r.back_symbol) for r in futures.front_back(dates, chain).collect()}
    assert got == {D(2024, 3, 14): ("PH4", "PM4"), D(2024, 3, 15): ("PM4", None)}


def test_bad_bars_are_dropped_flagged_or_refused(spark):
    rows = [(1, 5.0, 6.0, 4.0, 5.0, 1.0), (2, 5.0, 4.0, 4.0, 5.0, 1.0), (3, None, 6.0, 4.0, 5.0, 1.0), (4, 5.0, 6.0, 4.0, 5.0, -1.0)]
    table = spark.createDataFrame(rows, "seq int, open double, high double, low double, close double, volume double")
    kept = {g: [r.seq for r in cleaning.enforce_ohlc(table, **{g: True} if g else {}).orderBy("seq").collect()] for g in ("", "null_guard", "negative_guard")}
    assert kept == {"": [1, 3, 4], "null_guard": [1, 4], "negative_guard": [1, 3]}
    assert [r.is_bad for r in cleaning.enforce_ohlc(table, "warn").orderBy("seq").collect()] == [False, True, False, False]
    with pytest.raises(Exception):
        cleaning.enforce_ohlc(table, "strict").collect()


def test_day_chain_takes_the_last_quote(spark):
    at = T(2024, 1, 2, 15)
    quotes = [
        (1, at, None, 9.0, 9.5, 1, 1), (1, at, at, 1.0, 2.0, 1, 1), (1, at, at, 1.0, 1.5, 9, 9), (1, T(2024, 1, 2, 9), at, 7.0, 8.0, 1, 1),
        (1, T(2024, 1, 3), None, None, 3.0, 0, 1), (2, at, at, 5.0, 4.0, 1, 1), (9, at, at, 1.0, 1.0, 1, 1),
    ]
    q = spark.createDataFrame(quotes, "instrument_id long, ts_event timestamp, ts_recv timestamp, bid_px_00 double, ask_px_00 double, bid_sz_00 long, ask_sz_00 long")
    c = spark.createDataFrame(
        [(1, "U C", "U", "C", 110.0, T(2024, 1, 5)), (2, "V P", "V", "P", 5.0, T(2024, 1, 2))],
        "instrument_id long, raw_symbol string, underlying string, instrument_class string, strike_price double, expiration timestamp",
    )
    closes = spark.createDataFrame([("U", D(2024, 1, 2), 100.0), ("V", D(2024, 1, 2), -1.0)], "underlying string, date date, underlying_close double")
    got = {(r.instrument_id, r.date.day): tuple(r)[6:] for r in options.day_chain(q, c, closes).collect()}
    assert got == {
        (1, 2): (3, 1.0, 2.0, 1.5, 1.0, 100.0, pytest.approx(0.1)),
        (1, 3): (2, None, 3.0, None, None, None, None),
        (2, 2): (0, 5.0, 4.0, 4.5, -1.0, -1.0, None),
    }
