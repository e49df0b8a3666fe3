"""Store status, stored profiles, migrations and feed reports against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sparkbars.functions.columns import with_rank
from sparkbars.operators import feeds, maintenance, migrations
from sparkbars.plans import quality, store

T = dt.datetime


def test_store_status_adds_up(spark):
    draw = random.Random(2)
    schema = (
        "update_id long, dataset_key string, provider string, asset_class string, frequency string, symbol string, updated_at timestamp, "
        "rows_after long, last_timestamp timestamp, errors array<string>"
    )
    now = T(2024, 6, 30)
    rows = []
    for k in range(200):
        d = draw.randint(0, 19)
        at = now - dt.timedelta(days=draw.choice([0, 3, 7, 8, 29, 31]) + d % 3 * 20)
        rows.append((k, f"k{d}", f"p{d % 3}", f"c{d % 2}", "daily", "S", at, draw.randint(1, 99), at, ["e"] * draw.randint(0, 1)))
    log = spark.createDataFrame(rows, schema)
    health = {r.dataset_key: r.status for r in maintenance.dataset_health(log, now).collect()}
    want: dict = {}
    for key in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == key]
        last = max(own, key=lambda r: (r[6], r[0]))
        days = (now - last[6]).days
        age = "stale_30d" if days > 30 else "stale_7d" if days > 7 else "fresh"
        for place in (("all", "all"), ("status", health[key]), ("asset_class", last[3]), ("provider", last[2]), ("age", age)):
            total = want.setdefault(place, [0] * 6)
            for i, n in enumerate([1, *(health[key] == s for s in ("healthy", "stale", "error")), last[7], len(own)]):
                total[i] += n
    got = {(r.dimension, r.value): list(r[2:]) for r in maintenance.store_status(log, now).collect()}
    assert got == want and len({d for d, _ in got}) == 5
    assert maintenance.store_status(log.limit(0), None).count() == 0


def test_stored_profile_forgets_replaced_bars(spark, tmp_path, data_root):
    """A second landing corrects the highest close of one month; only that month's profile is written again."""
    bars = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_bars.parquet"))
    when = F.lit("2024-03-04").cast(bars.schema["timestamp"].dataType)
    one = bars.limit(1).withColumns({"provider": F.lit("p"), "symbol": F.lit("s")})
    first = one.withColumns({"seq": F.lit(1).cast("long"), "timestamp": when, "close": F.lit(9e9)})
    other = one.withColumns({"seq": F.lit(2).cast("long"), "timestamp": when + F.expr("INTERVAL 60 DAYS"), "close": F.lit(5.0)})
    landing = str(tmp_path / "price_bars.parquet")
    first.unionByName(other).coalesce(1).write.parquet(landing)
    kept = str(tmp_path / "kept")

    def close() -> tuple:
        [row] = store.stored_profile(spark, str(tmp_path), kept).where("column = 'close'").collect()
        files = {f"{d}/{p}" for d, _, names in os.walk(f"{kept}/profile") for p in names if p.endswith("parquet")}
        return row, files

    before, files = close()
    assert (before.rows, before.max) == (2, 9e9)
    first.withColumns({"seq": F.lit(3).cast("long"), "close": F.lit(7.0)}).coalesce(1).write.mode("append").parquet(landing)
    after, later = close()
    assert (after.rows, after.distinct_count, after.min, after.max, after["mean"]) == (2, 2, 5.0, 7.0, 6.0)
    assert len(files) == len(later) == 2 and len(files & later) == 1


def test_a_backlog_is_profiled_in_few_batches(spark, tmp_path, data_root):
    bars = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_bars.parquet"))
    landing, kept = str(tmp_path / "price_bars.parquet"), str(tmp_path / "kept")
    bars.repartition(9, "seq").write.parquet(landing)
    rows = {r["column"]: r.rows for r in store.stored_profile(spark, str(tmp_path), kept).collect()}
    assert set(rows.values()) == {bars.select("provider", "symbol", "timestamp").distinct().count()}
    assert spark.read.parquet(f"{kept}/update_log").count() <= 4


def test_a_bad_bar_lowers_only_the_month_it_arrived_in(spark, tmp_path, data_root):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_bars.parquet")).schema
    rows = []
    for k, (symbol, landed, high) in enumerate([("A", T(2024, 1, 9), 2.0), ("B", T(2024, 1, 31, 23), 0.5), ("A", T(2024, 2, 1), 2.0), ("B", T(2024, 2, 2), 2.0)]):
        given = {"seq": k, "provider": "p", "asset_class": "equity", "symbol": symbol, "timestamp": T(2024, 1, 2 + k % 3), "ingested_at": landed}
        given |= {"open": 1.0, "high": high, "low": 0.5, "close": 1.0, "volume": 5.0}
        rows.append(tuple(given.get(c) for c in schema.names))
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "price_bars.parquet"))
    got = quality.provider_quality(spark, str(tmp_path)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [("p", dt.date(2024, 1, 1), 2, 1, 1, 50.0), ("p", dt.date(2024, 2, 1), 2, 2, 0, 100.0)]


def test_migrations_go_up_and_back(spark, tmp_path):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "N int, s string")
    add = migrations.Migration("2", lambda df: df.withColumn("new", F.lit(0)), lambda df: df.drop("new"))
    loses = migrations.Migration("3", lambda df: df.withColumn("s", F.lit("x")), lambda df: df)
    got = migrations.rehearse(table, "1", [add, loses], str(tmp_path / "m")).orderBy("step").collect()
    assert [tuple(r) for r in got] == [
        (1, "up", "1", "2", 3, ["N", "s", "new"], 0),
        (2, "up", "2", "3", 3, ["N", "s", "new"], 0),
        (3, "down", "3", "2", 3, ["N", "s", "new"], 3),
        (4, "down", "2", "1", 3, ["N", "s"], 3),
    ]
    assert migrations.stored_version(spark.read.parquet(str(tmp_path / "m" / "2-3")).schema) == "3"
    with pytest.raises(ValueError, match="no downgrade from 4"):
        migrations.rehearse(table, "1", [add, migrations.Migration("4", lambda df: df)], str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_rehearsal_leaves_the_landed_bars_as_they_are(spark, data_root):
    got = store.migration_rehearsal(spark, os.path.join(data_root, "odd")).orderBy("step").collect()
    assert [r.to_version for r in got] == ["1.0.0", "1.1.0", "1.0.0", "0.0.0"]
    assert {r.changed_rows for r in got} == {0} and len({r.rows for r in got}) == 1
    assert got[1].columns[-5:] == ["open", "high", "low", "close", "volume"] and got[3].columns[-1] == "Close"


def test_ranks_are_those_of_a_full_sort(spark):
    values = random.Random(1).sample(range(10_000), 3000)
    rows = spark.createDataFrame([(v % 50, v) for v in values], "score int, v int").repartition(6)
    got = {r.v: r["rank"] for r in with_rank(rows, [F.desc("score"), F.asc("v")]).collect()}
    assert got == {v: n for n, v in enumerate(sorted(values, key=lambda v: (-(v % 50), v)), 1)}
    assert with_rank(rows.limit(0), [F.asc("v")]).count() == 0


def test_feed_report_tells_missing_columns_from_nulls(spark):
    payloads = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "d")], "landing_id long, source string")
    t = T(2024, 1, 1)
    bars = [
        (1, "a", t, 1.0, 2.0, 1.0, 1.5, None),
        (1, "a", t, 1.0, 2.0, 1.0, None, None),
        (3, "b", t, 1.0, 0.5, 1.0, 1.0, 3.0),
        (3, "b", None, 1.0, 1.0, 1.0, 1.0, 3.0),
        (5, "d", t, 1.0, 1.0, -1.0, 1.0, 3.0),
    ]
    table = spark.createDataFrame(bars, "landing_id long, source string, timestamp timestamp, open double, high double, low double, close double, volume double")
    got = {r.source: tuple(r)[1:] for r in feeds.feed_report(payloads, table).collect()}
    assert got == {
        "a": (2, 1, 2, ["volume"], 1, 0, 0, 1, "CRITICAL"),
        "b": (1, 0, 2, [], 1, 1, 0, 0, "ERROR"),
        "c": (1, 1, 0, [], 0, 0, 0, 0, None),
        "d": (1, 0, 1, [], 0, 0, 1, 0, "CRITICAL"),
    }
