"""Store merges (upsert, append-only, full refresh) against set arithmetic."""

from __future__ import annotations

import datetime as dt

from sparkbars.operators.maintenance import append_only, full_refresh, upsert

D = [dt.datetime(2024, 1, d) for d in range(1, 8)]
SCHEMA = "symbol string, timestamp timestamp, close double"
STORE = [("A", D[0], 1.0), ("A", D[1], 2.0), ("A", D[2], 3.0), ("B", D[0], 10.0)]
INC = [("A", D[1], 2.5), ("A", D[3], 4.0), ("C", D[0], 100.0), ("B", D[0], 10.0)]


def rows(df):
    return sorted((r.symbol, r.timestamp, r.close) for r in df.collect())


def test_upsert_increment_wins_on_key(spark):
    got = rows(upsert(spark.createDataFrame(STORE, SCHEMA), spark.createDataFrame(INC, SCHEMA), ["symbol", "timestamp"]))
    inc_keys = {(s, t) for s, t, _ in INC}
    want = sorted(INC + [r for r in STORE if (r[0], r[1]) not in inc_keys])
    assert got == want


def test_append_only_adds_only_later_rows(spark):
    got = rows(append_only(spark.createDataFrame(STORE, SCHEMA), spark.createDataFrame(INC, SCHEMA), ["symbol"]))
    last = {}
    for s, t, _ in STORE:
        last[s] = max(last.get(s, t), t)
    want = sorted(STORE + [r for r in INC if r[0] not in last or r[1] > last[r[0]]])
    assert got == want


def test_full_refresh_replaces_whole_series(spark):
    got = rows(full_refresh(spark.createDataFrame(STORE, SCHEMA), spark.createDataFrame(INC, SCHEMA), ["symbol"]))
    refreshed = {r[0] for r in INC}
    want = sorted(INC + [r for r in STORE if r[0] not in refreshed])
    assert got == want
