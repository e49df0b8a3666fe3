"""Gap detection, z-score outliers and contract symbol parsing."""

from __future__ import annotations

import datetime as dt
import statistics

from sparkbars.operators.anomalies import outliers_zscore
from sparkbars.operators.gaps import detect_gaps
from sparkbars.operators.instruments import parse_contract_symbols

D0 = dt.datetime(2024, 1, 1)


def test_detect_daily_gaps(spark):
    days = [0, 1, 2, 5, 6, 20]
    df = spark.createDataFrame([("A", D0 + dt.timedelta(days=d)) for d in days] + [("B", D0)],
                               "symbol string, timestamp timestamp")
    got = sorted((r.gap_start, r.gap_end, r.missing_periods) for r in detect_gaps(df, ["symbol"]).collect())
    assert got == [
        (D0 + dt.timedelta(days=2), D0 + dt.timedelta(days=5), 2),
        (D0 + dt.timedelta(days=6), D0 + dt.timedelta(days=20), 13),
    ]


def test_hourly_weekend_close_is_not_a_gap(spark):
    fri = dt.datetime(2024, 1, 5, 21, 0)
    mon = dt.datetime(2024, 1, 8, 13, 0)
    df = spark.createDataFrame([("A", fri, "equity"), ("A", mon, "equity"), ("C", fri, "crypto"), ("C", mon, "crypto")],
                               "symbol string, timestamp timestamp, asset_class string")
    got = [r.symbol for r in detect_gaps(df, ["symbol"], "hourly").collect()]
    assert got == ["C"]


def test_zscore_outliers_match_brute_force(spark):
    rs = [0.001 * ((i * 7) % 11 - 5) for i in range(40)] + [0.2]
    df = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), r) for i, r in enumerate(rs)] + [("A", D0 - dt.timedelta(days=1), None)],
                               "symbol string, timestamp timestamp, r double")
    got = outliers_zscore(df, ["symbol"], threshold=3.0, min_rows=20).collect()
    mean, std = statistics.mean(rs), statistics.stdev(rs)
    want = [r for r in rs if abs((r - mean) / std) > 3.0]
    assert sorted(round(r.value / 100, 12) for r in got) == sorted(round(r, 12) for r in want)
    assert all(r.severity in ("WARNING", "ERROR", "CRITICAL") for r in got)


def test_contract_symbols_parse(spark):
    df = spark.createDataFrame([("ESZ4",), ("CLF25",), ("GCM99",), ("bad",), (None,)], "symbol string")
    got = {r.symbol: (r.parsed, r.product, r.month, r.year) for r in parse_contract_symbols(df).collect()}
    assert got["ESZ4"] == (True, "ES", 12, 2024)
    assert got["CLF25"] == (True, "CL", 1, 2025)
    assert got["GCM99"] == (True, "GC", 6, 1999)
    assert got["bad"][0] is False and got["bad"][1] is None
