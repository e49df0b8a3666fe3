"""Options of the store and factor jobs that are off by default."""

from __future__ import annotations

import os

from sparkbars.plans import ingest, store


def test_refresh_fills_missing_days_when_asked(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plain = {(r.provider, r.symbol, r.timestamp): r.close for r in store.refresh_table(spark, folder).collect()}
    rows = store.refresh_table(spark, folder, fill="forward").collect()
    filled = {(r.provider, r.symbol, r.timestamp): r.close for r in rows}
    assert len(filled) == len(rows) > len(plain)
    assert plain == {k: filled[k] for k in plain}
    assert {r.seq for r in rows if (r.provider, r.symbol, r.timestamp) not in plain} == {None}


def test_a_dataset_never_stored_needs_a_full_update(spark, data_root):
    got = store.update_ranges(spark, os.path.join(data_root, "sf0.001"), keys=["never/stored"]).collect()
    assert [(r.dataset_key, r.update_mode) for r in got] == [("never/stored", "full")]


def test_factors_of_one_frequency(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    monthly, daily = (ingest.combine_factors(spark, folder, frequency=f).select("timestamp").distinct().collect() for f in ("monthly", "daily"))
    assert all(r.timestamp.day == 1 for r in monthly)
    assert not daily or any(r.timestamp.day != 1 for r in daily)
