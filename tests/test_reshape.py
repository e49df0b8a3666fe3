"""Wide panels and their round trip back to stacked rows, and the unadjusted continuous series."""

from __future__ import annotations

import datetime as dt
import os

from sparkbars.operators import reshape
from sparkbars.plans import futures

T0 = dt.datetime(2024, 1, 2)
T1 = dt.datetime(2024, 1, 3)


def _stacked(spark):
    # symbol B has no row at T1 and a null close at T0; names hold a dot and a dash
    rows = [
        (T0, "A.B", 10.0, 100),
        (T1, "A.B", 11.0, 110),
        (T0, "X-Y", None, 5),
        (T0, "Z", 3.0, 7),
        (T1, "Z", 4.0, None),
    ]
    return spark.createDataFrame(rows, "timestamp timestamp, symbol string, close double, volume long")


def test_to_wide_matches_brute_force(spark):
    stacked = _stacked(spark)
    wide = reshape.to_wide(stacked, ["close", "volume"])
    assert wide.columns == [
        "timestamp", "close_A.B", "volume_A.B", "close_X-Y", "volume_X-Y", "close_Z", "volume_Z",
    ]
    got = {r["timestamp"]: r.asDict() for r in wide.collect()}
    expect: dict = {}
    for t, s, c, v in [tuple(r) for r in stacked.collect()]:
        expect.setdefault(t, {})[f"close_{s}"] = c
        expect[t][f"volume_{s}"] = v
    assert set(got) == set(expect)
    for t, cells in got.items():
        for name, value in cells.items():
            if name != "timestamp":
                assert value == expect[t].get(name), (t, name)


def test_wide_round_trip_keeps_every_stacked_row(spark):
    stacked = _stacked(spark)
    back = reshape.to_stacked(reshape.to_wide(stacked, ["close", "volume"]), ["close", "volume"])
    got = {(r["timestamp"], r["symbol"]): (r["close"], r["volume"]) for r in back.collect()}
    # every (time, symbol) cell comes back; the cell missing from the input comes back all-null
    assert len(got) == 6
    for t, s, c, v in [tuple(r) for r in stacked.collect()]:
        assert got[(t, s)] == (c, v)
    assert got[(T1, "X-Y")] == (None, None)


def test_unadjusted_series_keeps_raw_prices(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    none = futures.adjust_none(spark, table_dir)
    additive = futures.adjust_additive(spark, table_dir)
    assert none.count() == additive.count() > 0
    assert none.where("not (adjusted_close <=> close)").count() == 0
    keys = ["product", "date", "symbol"]
    assert none.select(*keys).exceptAll(additive.select(*keys)).count() == 0
