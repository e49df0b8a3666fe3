"""Jobs with an exact answer against the same answer written in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sparkbars.plans import futures, ticks

CASES = [
    (ticks.ticks_to_bars, ticks.HOURLY_TRADE_BARS_SQL, ["symbol", "timestamp"]),
    (futures.latest_definitions, futures.LATEST_DEFINITIONS_SQL, ["instrument_id"]),
    (futures.daily_open_interest, futures.DAILY_OPEN_INTEREST_SQL, ["symbol", "date"]),
]


def as_naive_utc(df):
    """UTC instants as zone-less values, so both engines return the same Python objects."""
    return df.select(*[F.col(f.name).cast("timestamp_ntz") if isinstance(f.dataType, TimestampType) else F.col(f.name)
                       for f in df.schema.fields])


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, scale, job, sql, key):
    folder = os.path.join(data_root, scale)
    got = as_naive_utc(job(spark, folder))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    want_rel = con.execute(sql)
    cols = [d[0] for d in want_rel.description]
    want = want_rel.fetchall()
    assert cols == got.columns
    idx = [cols.index(k) for k in key]

    def keyed(rows):
        return sorted(rows, key=lambda r: tuple((v is None, v) for v in (r[i] for i in idx)))

    got_rows = keyed([tuple(r) for r in got.collect()])
    want_rows = keyed([tuple(r) for r in want])
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)
