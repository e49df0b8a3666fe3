"""The bar-store stream: last record per key wins, across batches, files and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from sparkbars.streaming.bar_store import keep_store_current, landed_stream

SCHEMA = StructType(
    [
        StructField("provider", StringType()),
        StructField("symbol", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("close", DoubleType()),
        StructField("seq", LongType()),
    ]
)
D = dt.datetime(2024, 1, 31)

# Made-up landed files: the second corrects one bar and lands a new month; a record
# repeats inside the first file; the third arrives after the first run has stopped.
FILES = [
    [("p", "A", D, 1.0, 1), ("p", "A", D, 1.0, 1), ("p", "A", D + dt.timedelta(days=1), 2.0, 1), ("p", "B", D, 5.0, 1)],
    [("p", "A", D, 1.5, 2), ("p", "B", D + dt.timedelta(days=40), 6.0, 1)],
    [("p", "A", D + dt.timedelta(days=1), 2.5, 3), ("p", "A", D, 0.5, 0)],
]


def expected(files):
    best = {}
    for rows in files:
        for p, s, t, c, q in rows:
            k = (p, s, t)
            if k not in best or q > best[k][1]:
                best[k] = (c, q)
    return sorted((k[0], k[1], k[2], v[0], v[1]) for k, v in best.items())


def stored(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("provider", "symbol", "timestamp", "close", "seq").collect())


def run(spark, landing, store, log, ckpt):
    q = keep_store_current(landed_stream(spark, landing, SCHEMA, files_per_trigger=1), store, log, ckpt)
    q.awaitTermination(120)
    assert q.exception() is None


def test_stream_merges_batches_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-stream-")
    landing, store, log, ckpt = (os.path.join(root, n) for n in ("landing", "store", "log", "ckpt"))
    for i, rows in enumerate(FILES[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    run(spark, os.path.join(landing, "*"), store, log, ckpt)
    assert stored(spark, store) == expected(FILES[:2])
    assert spark.read.parquet(log).count() == 2

    spark.createDataFrame(FILES[2], SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "f2"))
    run(spark, os.path.join(landing, "*"), store, log, ckpt)
    assert stored(spark, store) == expected(FILES)

    # A restart with nothing new leaves the store as it is.
    run(spark, os.path.join(landing, "*"), store, log, ckpt)
    assert stored(spark, store) == expected(FILES)


def test_a_backlog_comes_in_few_batches(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-backlog-")
    landing, store, log, ckpt = (os.path.join(root, n) for n in ("landing", "store", "log", "ckpt"))
    # made-up landings: each corrects a bar of the one before it and adds a bar in a later month
    files = [[("p", "A", D + dt.timedelta(days=35 * k), float(k), k), ("p", "A", D + dt.timedelta(days=35 * (k + 1)), -1.0, k)] for k in range(9)]
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    q = keep_store_current(landed_stream(spark, landing, SCHEMA, files_per_trigger=None), store, log, ckpt)
    assert q.awaitTermination(120) and q.exception() is None
    assert stored(spark, store) == expected(files)
    logged = spark.read.parquet(log).collect()
    assert len(logged) == 3 and sum(r.records for r in logged) == 18
