"""Every bar check on one small series each, with findings worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkbars.operators.validation import BAR_CHECKS, bar_check

MONDAY = dt.datetime(2024, 1, 1, 15)
SCHEMA = (
    "provider string, symbol string, asset_class string, seq long, timestamp timestamp, "
    "open double, high double, low double, close double, volume double"
)


def bars(spark, rows):
    """Rows are (day, open, high, low, close, volume), landed in this order."""
    return spark.createDataFrame(
        [("p", "A", "equity", k, MONDAY + dt.timedelta(days=day), *values) for k, (day, *values) in enumerate(rows)], SCHEMA
    )


def flat(*closes, volume=1.0):
    return [(k, c, c, c, c, volume) for k, c in enumerate(closes)]


CASES = {
    "check_nulls": (
        [(0, 1.0, 1.0, 1.0, None, 1.0), (1, 1.0, 1.0, 1.0, 1.0, None), (2, 1.0, 1.0, 1.0, None, 1.0), (3, 1.0, 1.0, 1.0, 1.0, 1.0)],
        {"nulls_close": (2, 0.5, [0, 2]), "nulls_volume": (1, 0.25, [1])},
    ),
    "check_price_consistency": (
        [(0, 5.0, 4.0, 6.0, 5.0, 1.0), (1, 5.0, 4.5, 4.0, 4.2, 1.0), (2, None, 4.0, 3.0, 3.5, 1.0), (3, 1.0, 1.0, 1.0, 1.0, 1.0)],
        {"high_below_low": (1, 0.25, [0]), "high_below_open_close": (2, 0.5, [0, 1]), "low_above_open_close": (1, 0.25, [0])},
    ),
    "check_negatives": (
        [(0, 0.0, 1.0, -1.0, 1.0, -5.0), (1, 1.0, 1.0, -3.0, 1.0, None)],
        {"negative_low": (2, -3.0, [0, 1]), "negative_volume": (1, -5.0, [0])},
    ),
    "check_duplicates": ([(d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in (0, 1, 1, 1, 2, 2)], {"duplicate_timestamps": (3, 2.0, [1, 2])}),
    "check_order": ([(d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in (0, 3, 1, 2, 0)], {"chronological_order": (2, 2 * 86400.0, [0, 1])}),
    "check_staleness": (flat(*[1.0] * 11, None, *[1.0] * 4, 2.0), {"stale_prices": (2, 11.0, [4, 9])}),
    "check_extreme_returns": (flat(10.0, 16.0, None, 4.0, 0.0, 3.0, 3.3), {"extreme_returns": (4, 1.0, [1, 3, 4, 5])}),
    "check_price_continuity": (
        [(0, 1.0, 1.0, 1.0, 10.0, 1.0), (1, 12.0, 12.0, 12.0, 0.0, 1.0), (2, 5.0, 5.0, 5.0, 5.0, 1.0), (3, 5.1, 5.1, 5.1, 5.1, 1.0)],
        {"price_continuity": (1, 0.2, [0])},
    ),
    "check_volume_ratio": (
        [(k, 1.0, 1.0, 1.0, 1.0, 381.0 if k == 19 else 1.0) for k in range(21)],
        {"volume_ratio": (1, 381 / 20, [19])},
    ),
    "check_trading_times": (flat(*[1.0] * 7), {"weekend_rows": (2, 200 / 7, [5, 6])}),
}


def test_every_check_has_a_case():
    assert set(CASES) == set(BAR_CHECKS)


@pytest.mark.parametrize("name", sorted(CASES))
def test_findings_match_hand_counts(spark, name):
    rows, want = CASES[name]
    got = {r["check"]: r for r in bar_check(bars(spark, rows), ["provider", "symbol"], name).collect()}
    assert set(got) == set(want)
    for check, (count, metric, days) in want.items():
        assert got[check].row_count == count
        assert got[check].metric == pytest.approx(metric)
        assert got[check].sample_times == [MONDAY + dt.timedelta(days=d) for d in days]


@pytest.mark.parametrize("name", sorted(CASES))
def test_a_sound_series_has_no_findings(spark, name):
    assert bar_check(bars(spark, flat(1.0, 1.01, 1.02, 1.01)), ["provider", "symbol"], name).count() == 0
