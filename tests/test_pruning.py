"""Filters on keys and the choice of columns reach the Parquet scan through the de-duplication."""

from __future__ import annotations

import datetime as dt

from sparkbars.functions.columns import latest_per_key


def test_latest_row_keeps_pushdown(spark, tmp_path):
    rows = [("a", 1, 1, 1.0, "old"), ("a", 1, 2, None, "new"), ("b", 1, 1, 3.0, "only")]
    spark.createDataFrame(rows, "symbol string, day int, seq int, close double, note string").write.parquet(str(tmp_path / "t"))
    latest = latest_per_key(spark.read.parquet(str(tmp_path / "t")), ["symbol", "day"], ["seq"])
    assert sorted(latest.collect()) == [("a", 1, 2, None, "new"), ("b", 1, 1, 3.0, "only")]
    plan = latest.where("symbol = 'a'").select("symbol", "close")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,a)" in plan and "note" not in plan
