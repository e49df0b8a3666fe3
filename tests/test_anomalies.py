"""Outlier, volume and stale-price detectors against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from sparkbars.operators import anomalies

D0 = dt.datetime(2024, 1, 1)
RETURNS = [None] + [0.001 * ((k * 7) % 11 - 5) for k in range(40)] + [0.018, -0.3, 0.015]


def frame(spark, values, column):
    return spark.createDataFrame([("A", D0 + dt.timedelta(days=k), v) for k, v in enumerate(values)], f"symbol string, timestamp timestamp, {column} double")


def test_median_deviation_outliers(spark):
    seen = [r for r in RETURNS if r is not None]
    m = statistics.median(seen)
    mad = statistics.median(abs(r - m) for r in seen)
    scores = {r: 0.6745 * (r - m) / mad for r in seen}
    want = {r: z for r, z in scores.items() if abs(z) > 3}
    got = anomalies.outliers_mad(frame(spark, RETURNS, "r"), ["symbol"]).collect()
    assert want and sorted(r.z_score for r in got) == pytest.approx(sorted(want.values()))
    for r in got:
        size = abs(r.z_score)
        assert r.severity == ("CRITICAL" if size > 5 else "ERROR" if size > 4 else "WARNING")
        assert (r.expected_low, r.expected_high) == pytest.approx((m - 3 * mad, m + 3 * mad))


def test_median_deviation_of_zero_uses_absolute_returns(spark):
    values = [None] + [0.01] * 30 + [0.2]
    got = anomalies.outliers_mad(frame(spark, values, "r"), ["symbol"]).collect()
    assert [r.z_score for r in got] == pytest.approx([0.6745 * 0.19 / (1.4826 * 0.01)])
    assert anomalies.outliers_mad(frame(spark, [None] + [0.0] * 30 + [0.2], "r"), ["symbol"]).count() == 0
    assert anomalies.outliers_mad(frame(spark, values[-19:], "r"), ["symbol"]).count() == 0


def test_quartile_fences(spark):
    seen = sorted(r for r in RETURNS if r is not None)
    q1, q3 = (seen[math.floor((len(seen) - 1) * q + 0.5)] for q in (0.25, 0.75))
    want = [100 * r for r in seen if r < q1 - 3 * (q3 - q1) or r > q3 + 3 * (q3 - q1)]
    got = anomalies.outliers_iqr(frame(spark, RETURNS, "r"), ["symbol"]).collect()
    assert want and sorted(r.value for r in got) == pytest.approx(want)


def test_volume_spike_includes_its_own_row(spark):
    values = [10.0 + k % 3 for k in range(30)] + [100.0, None, 11.0]
    window = values[11:31]
    z = (100 - statistics.mean(window)) / statistics.stdev(window)
    got = anomalies.volume_spikes(frame(spark, values, "volume"), ["symbol"]).collect()
    assert [(r.value, r.severity) for r in got] == [(100.0, "WARNING")]
    assert got[0].z_score == pytest.approx(z)


def test_stale_runs_are_reported_at_their_last_bar(spark):
    values = [5.0] * 7 + [6.0] * 6 + [None] * 8 + [7.0] * 12
    got = anomalies.stale_prices(frame(spark, values, "close"), ["symbol"], close_only=True).orderBy("timestamp").collect()
    assert [((r.run_start - D0).days, (r.timestamp - D0).days, r.value, r.severity) for r in got] == [(0, 6, 6.0, "WARNING"), (21, 32, 11.0, "ERROR")]
