"""As-of join against a brute-force nearest-row search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sparkbars.operators.joins import asof_join

D0 = dt.datetime(2024, 1, 1)


def make(seed):
    rnd = random.Random(seed)
    left = [(rnd.choice(["A", "B", None]), D0 + dt.timedelta(days=rnd.randint(0, 30)), i) for i in range(60)]
    right = [(rnd.choice(["A", "B", "C"]), D0 + dt.timedelta(days=rnd.randint(0, 30)), i,
              None if i % 7 == 0 else float(i)) for i in range(40)]
    return left, right


def brute(left, right, direction, allow_equal):
    out = {}
    for k, t, lid in left:
        cands = []
        for rk, rt, rid, v in right:
            if k is None or rk != k:
                continue
            ok = (rt <= t if allow_equal else rt < t) if direction == "backward" else (rt >= t if allow_equal else rt > t)
            if ok:
                cands.append((rt, rid, v))
        if not cands:
            out[lid] = None
            continue
        best_t = max(c[0] for c in cands) if direction == "backward" else min(c[0] for c in cands)
        tied = sorted(c for c in cands if c[0] == best_t)
        out[lid] = (tied[0][1], tied[0][2])
    return out


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("allow_equal", [True, False])
def test_asof_join_matches_brute_force(spark, direction, allow_equal):
    left, right = make(7)
    ldf = spark.createDataFrame(left, "k string, t timestamp, lid int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, rid int, v double")
    got = asof_join(ldf, rdf, ["k"], "t", "rt", ["rid", "v"], direction=direction, allow_equal=allow_equal,
                    right_order=["rid"]).collect()
    assert len(got) == len(left)
    result = {r.lid: (None if r._match is None else (r._match.rid, r._match.v)) for r in got}
    assert result == brute(left, right, direction, allow_equal)


def test_asof_join_does_not_fill_null_fields_from_older_rows(spark):
    ldf = spark.createDataFrame([("A", D0 + dt.timedelta(days=5), 1)], "k string, t timestamp, lid int")
    rdf = spark.createDataFrame(
        [("A", D0, 0, 1.0), ("A", D0 + dt.timedelta(days=3), 1, None)], "k string, rt timestamp, rid int, v double"
    )
    (row,) = asof_join(ldf, rdf, ["k"], "t", "rt", ["rid", "v"]).collect()
    assert row._match.rid == 1 and row._match.v is None
