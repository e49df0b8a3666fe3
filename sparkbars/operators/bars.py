"""Bars from trade prints, resampling, venue consolidation and order flow.

All of these are ``groupBy`` aggregations keyed by (series, time bucket), so
Spark combines partially in every map task before the shuffle; a symbol
holding a large share of all prints is spread over its many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERVALS = ("1m", "1h", "6h", "1d", "1w")
#: Prints that one task groups into bars, on average, at most.
PRINTS_PER_TASK = 500_000


def bucket_start(ts: Column, interval: str) -> Column:
    """Floor a UTC timestamp to a bar interval: 1m, 1h, 6h (00/06/12/18), 1d, 1w (Monday)."""
    if interval == "1m":
        return F.date_trunc("minute", ts)
    if interval == "1h":
        return F.date_trunc("hour", ts)
    if interval == "6h":
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(21600)) * F.lit(21600))
    if interval == "1d":
        return F.date_trunc("day", ts)
    if interval == "1w":
        return F.date_trunc("week", ts)
    raise ValueError(f"unknown interval {interval!r}; expected one of {INTERVALS}")


def clean_prints(ticks: DataFrame) -> DataFrame:
    """Trade prints ready for aggregation: trimmed symbols, priced, one row per trade_id.

    Replayed prints repeat a whole row, so dropping duplicate trade ids keeps the
    data intact; the de-duplication aggregates map-side.
    """
    return (
        ticks.withColumn("symbol", F.trim(F.col("symbol")))
        .where(F.col("price").isNotNull())
        .dropDuplicates(["trade_id"])
    )


def bucketed_prints(ticks: DataFrame, interval: str, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """``clean_prints`` with the start of each print's bar as ``timestamp``, ready to be grouped by ``keys`` and that time.

    A replayed print repeats the whole row, so its copies fall into the same bar. The prints are therefore dealt out by the
    first key and bar once, and the duplicates, the bars and what joins bars of one time are all found there. More prints
    are dealt to more tasks, so that what a task holds doesn't grow with them.
    """
    prints = ticks.withColumn("symbol", F.trim("symbol")).where("price IS NOT NULL").withColumn("timestamp", bucket_start(F.col("ts_event"), interval))
    tasks = -(-ticks.count() // PRINTS_PER_TASK)
    usual = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.repartition(tasks, keys[0], "timestamp") if tasks > usual else prints.repartition(keys[0], "timestamp")
    return dealt.dropDuplicates([*keys, "timestamp", "trade_id"])


def _in_buckets(prints: DataFrame, interval: str) -> DataFrame:
    return prints if "timestamp" in prints.columns else prints.withColumn("timestamp", bucket_start(F.col("ts_event"), interval))


def ticks_to_bars(prints: DataFrame, interval: str = "1h", keys: Sequence[str] = ("symbol",),
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Tumbling OHLC bars per key: open of the earliest print (ties: smallest trade_id),
    close of the latest (ties: largest trade_id), max/min price, summed size, print count,
    and any ``extra`` aggregates. The timestamp is always the bucket start, that of
    ``bucketed_prints`` if the prints come from there; empty buckets are absent."""
    order = F.struct(F.col("ts_event"), F.col("trade_id"))
    return (
        _in_buckets(prints, interval)
        .groupBy(*keys, "timestamp")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
            *extra,
        )
    )


def venue_price_gaps(venue_bars: DataFrame) -> DataFrame:
    """Lowest and highest close among the venues (``publisher_id``) of each symbol and time, and the distance between them.

    Of venues with equal closes the smallest id is named; the percentage is that of the mean close, each venue counting once.
    """
    low, high = F.struct("close", "publisher_id"), F.struct("close", -F.col("publisher_id"))
    per = venue_bars.groupBy("symbol", "timestamp").agg(
        F.count("*").alias("n_venues"),
        F.min_by("publisher_id", low).alias("low_venue"),
        F.min("close").alias("min_price"),
        F.max_by("publisher_id", high).alias("high_venue"),
        F.max("close").alias("max_price"),
        F.avg("close").alias("_mean"),
    )
    spread = F.col("max_price") - F.col("min_price")
    out = per.where("n_venues > 1").withColumns({"spread": spread, "spread_pct": F.try_divide(100 * spread, F.col("_mean"))})
    return out.drop("_mean")


def quoted_spread_bps() -> Column:
    """Relative quoted spread of a print's book in basis points (null without a two-sided book)."""
    bid, ask = F.col("bid_px"), F.col("ask_px")
    mid = (bid + ask) / F.lit(2.0)
    return F.when(bid.isNotNull() & ask.isNotNull() & (mid > 0), (ask - bid) / mid * F.lit(10000.0))


def resample_bars(bars: DataFrame, every: str = "1d", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Coarser bars from finer ones: first open, max high, min low, last close, sums and bar count."""
    return (
        bars.withColumn("_bucket", bucket_start(F.col("timestamp"), every))
        .groupBy(*keys, "_bucket")
        .agg(
            F.min_by("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "timestamp").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
            F.count(F.lit(1)).alias("bar_count"),
        )
        .withColumnRenamed("_bucket", "timestamp")
    )


def consolidate_venues(venue_bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """One bar per key and time from per-venue bars.

    Open and close come from the venue with most volume (ties: smallest publisher_id);
    high is the max, low the min, volume the sum, n_venues the venues with a bar.
    """
    busiest = F.struct(F.col("volume"), -F.col("publisher_id"))
    return venue_bars.groupBy(*keys, "timestamp").agg(
        F.max_by("open", busiest).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", busiest).alias("close"),
        F.sum("volume").alias("volume"),
        F.count_distinct("publisher_id").alias("n_venues"),
    )


def order_flow(prints: DataFrame, interval: str = "1m") -> DataFrame:
    """Signed size, imbalance and quoted spread per symbol and bucket."""
    has_book = F.col("bid_px").isNotNull() & F.col("ask_px").isNotNull()
    agg = (
        _in_buckets(prints, interval)
        .groupBy("symbol", "timestamp")
        .agg(
            F.coalesce(F.sum(F.when(F.col("side") == "B", F.col("size"))), F.lit(0)).alias("buy_size"),
            F.coalesce(F.sum(F.when(F.col("side") == "A", F.col("size"))), F.lit(0)).alias("sell_size"),
            F.sum("size").alias("total_size"),
            F.max(F.when(has_book, F.col("bid_px"))).alias("best_bid"),
            F.min(F.when(has_book, F.col("ask_px"))).alias("best_ask"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )
    mid = (F.col("best_ask") + F.col("best_bid")) / F.lit(2.0)
    return agg.select(
        "symbol",
        "timestamp",
        F.col("buy_size").cast("bigint").alias("buy_size"),
        F.col("sell_size").cast("bigint").alias("sell_size"),
        F.col("total_size").cast("bigint").alias("total_size"),
        F.try_divide((F.col("buy_size") - F.col("sell_size")).cast("double"), F.col("total_size")).alias("imbalance"),
        "best_bid",
        "best_ask",
        F.try_divide(F.col("best_ask") - F.col("best_bid"), mid).alias("rel_spread"),
        "trade_count",
    )
