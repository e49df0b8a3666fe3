"""Latest row per key, with repeated rows and ties."""

from __future__ import annotations

from sparkbars.functions.columns import latest_per_key, simple_return


def test_latest_per_key_picks_largest_order(spark):
    rows = [("A", 1, 1, "x"), ("A", 1, 3, "y"), ("A", 1, 3, "y"), ("A", 2, 0, None), ("B", 1, 2, "z"), (None, 1, 5, "n")]
    df = spark.createDataFrame(rows, "k string, t int, seq int, v string")
    got = sorted(latest_per_key(df, ["k", "t"], ["seq"]).collect(), key=lambda r: (str(r.k), r.t))
    assert [(r.k, r.t, r.seq, r.v) for r in got] == [("A", 1, 3, "y"), ("A", 2, 0, None), ("B", 1, 2, "z"), (None, 1, 5, "n")]
    assert latest_per_key(df, ["k", "t"], ["seq"]).columns == df.columns


def test_latest_per_key_first(spark):
    df = spark.createDataFrame([("A", 1, "x"), ("A", 2, "y")], "k string, seq int, v string")
    (r,) = latest_per_key(df, ["k"], ["seq"], last=False).collect()
    assert r.v == "x"


def test_simple_return_guards_zero_and_null(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 0.0), (None, 1.0)], "c double, p double")
    got = [r[0] for r in df.select(simple_return(df.c, df.p)).collect()]
    assert got == [1.0, None, None]
