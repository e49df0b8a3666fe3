"""Roll rules, back-adjustment, liquidity shares and carry on small panels worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkbars.operators import futures

D0 = dt.date(2024, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def panel(spark, rows):
    """Rows are (day, symbol, volume, open interest, day of expiry)."""
    data = [("P", day(d), s, v, oi, None if x is None else day(x)) for d, s, v, oi, x in rows]
    return spark.createDataFrame(data, "product string, date date, symbol string, volume double, open_interest double, expiration date")


def rolls(df):
    return [(r.roll_date, r.from_symbol, r.to_symbol) for r in df.orderBy("roll_date").collect()]


@pytest.fixture(scope="module")
def front(spark):
    closes = [103.0, 104.0, 105.0, 106.0, 107.0]
    data = [("P", day(k), "S", c, c, c, c) for k, c in enumerate(closes)]
    return spark.createDataFrame(data, "product string, date date, symbol string, open double, high double, low double, close double")


@pytest.mark.parametrize(
    "method, want",
    [
        ("additive", [105.0, 105.0, 106.0, 106.0, 107.0]),
        ("ratio", [103 * (104 / 103) * (106 / 105), 104 * (106 / 105), 105 * (106 / 105), 106.0, 107.0]),
        ("none", [103.0, 104.0, 105.0, 106.0, 107.0]),
    ],
)
def test_back_adjustment(spark, front, method, want):
    # the roll on the first day has no earlier row and the last one no front row; one roll is listed twice
    dates = spark.createDataFrame([("P", day(k)) for k in (0, 1, 3, 3, 9)], "product string, roll_date date")
    got = futures.back_adjust(front, dates, method).orderBy("date").collect()
    assert [r.adjusted_close for r in got] == pytest.approx(want)
    assert [r.adjusted_low for r in got] == pytest.approx(want)


def test_front_month_breaks_ties_by_expiry_then_symbol(spark):
    df = panel(spark, [(0, "B", 5.0, 1.0, 30), (0, "A", 5.0, 1.0, 60), (0, "C", None, 1.0, 10), (1, "B", 1.0, 1.0, 30), (1, "A", 2.0, 1.0, 60)])
    assert [r.symbol for r in futures.front_month(df).orderBy("date").collect()] == ["B", "A"]


def test_volume_rolls_follow_the_busiest_contract(spark):
    df = panel(spark, [(0, "A", 5.0, 1.0, 9), (0, "B", 1.0, 9.0, 40), (1, "A", 2.0, None, 9), (1, "B", 6.0, 9.0, 40)])
    assert rolls(futures.roll_highest_volume(df)) == [(day(1), "A", "B")]
    assert rolls(futures.roll_highest_volume(df, rank=1)) == [(day(1), "B", "A")]
    assert rolls(futures.roll_highest_oi(df)) == []


def test_open_interest_crossover(spark):
    days = [(90.0, 40.0), (88.0, 50.0), (45.0, 60.0), (20.0, 70.0)]
    df = panel(spark, [(d, s, 1.0, oi, 50) for d, pair in enumerate(days) for s, oi in zip("AB", pair)])
    # day 2: the largest, 60, is nearer to the second of day 1, 50, than to its largest, 88
    assert rolls(futures.roll_oi_crossover(df)) == [(day(2), "A", "B")]


def test_rolls_before_expiry_skip_weekends_and_snap_to_trading_days(spark):
    # 2024-01-15 is a Monday: 5 weekdays before it is Monday the 8th, which did not trade
    df = panel(spark, [(d, "A", 1.0, 1.0, 14) for d in (1, 2, 3, 4, 8, 9)] + [(9, "B", 1.0, 1.0, 90)])
    assert rolls(futures.roll_before_expiry(df, 5)) == [(day(4), "A", "B")]
    assert rolls(futures.roll_before_expiry(df, 5, use_business_days=False)) == [(day(9), "A", "B")]


def test_calendar_rolls_when_the_nearest_contract_expires(spark):
    df = panel(spark, [(d, s, 1.0, 1.0, x) for d in range(4) for s, x in (("A", 2), ("B", 30))])
    assert rolls(futures.roll_calendar(df)) == [(day(2), "A", "B")]


def test_liquidity_shares_sum_to_one(spark):
    df = panel(spark, [(0, "A", 3.0, None, 9), (0, "B", 1.0, 8.0, 40), (0, "C", 0.0, 2.0, None), (1, "A", 0.0, None, 9)])
    got = {(r.date, r.symbol): (r.volume_share, r.open_interest_share) for r in futures.liquidity_shares(df).collect()}
    assert got == {(day(0), "A"): (0.75, None), (day(0), "B"): (0.25, 0.8), (day(0), "C"): (0.0, 0.2), (day(1), "A"): (None, None)}


def test_roll_yield_is_annualised_and_needs_two_settlements(spark):
    pairs = [("P", day(0), "A", day(10), "B", day(83)), ("P", day(1), "A", day(10), "B", day(83)), ("P", day(2), "B", day(83), None, None)]
    pairs = spark.createDataFrame(
        pairs, "product string, date date, front_symbol string, front_expiration date, back_symbol string, back_expiration date"
    )
    settles = spark.createDataFrame([("A", day(0), 102.0), ("B", day(0), 100.0), ("A", day(1), 102.0), ("B", day(1), 0.0)], "symbol string, date date, settle double")
    got = futures.roll_yield(pairs, settles).orderBy("date").collect()
    assert [r.days for r in got] == [73, 73, None]
    assert got[0].roll_yield == pytest.approx(0.1)
    assert got[1].roll_yield is None and got[2].roll_yield is None
