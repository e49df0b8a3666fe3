"""Jobs over trade prints: bars, venue consolidation, order flow, intraday studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.operators import anomalies, bars, returns

from sparkbars.plans.common import smallest_value, tick_bars
from sparkbars.sources.tables import Tables


# Hourly trade bars in plain SQL over the ticks table: the same result as
# ticks_to_bars with its default interval, for checking it with another engine.
HOURLY_TRADE_BARS_SQL = """
WITH prints AS (
    SELECT trim(symbol) AS symbol, ts_event, trade_id, price, size
    FROM ticks
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ts_event, ts_recv) = 1
)
SELECT
    symbol,
    date_trunc('hour', ts_event) AS timestamp,
    first(price ORDER BY ts_event, trade_id) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY ts_event DESC, trade_id DESC) AS close,
    CAST(sum(size) AS BIGINT) AS volume,
    count(*) AS trade_count
FROM prints
GROUP BY symbol, date_trunc('hour', ts_event)
"""


def ticks_to_bars(spark: SparkSession, table_dir: str, interval: str = "1h") -> DataFrame:
    """Hourly (by default) OHLCV bars with trade counts per symbol."""
    return tick_bars(Tables(spark, table_dir), interval)


def resample_bars(spark: SparkSession, table_dir: str, every: str = "1d") -> DataFrame:
    """Daily (by default) bars rolled up from hourly trade bars."""
    hourly = tick_bars(Tables(spark, table_dir), "1h")
    return bars.resample_bars(hourly, every).select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "trade_count", "bar_count"
    )


def consolidate_venues(spark: SparkSession, table_dir: str) -> DataFrame:
    """Consolidated minute bars across venues, open and close from the busiest venue."""
    keys = ("symbol", "publisher_id")
    venue = bars.ticks_to_bars(bars.bucketed_prints(Tables(spark, table_dir).ticks, "1m", keys), "1m", keys)
    return bars.consolidate_venues(venue).select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "n_venues"
    )


def venue_price_gaps(spark: SparkSession, table_dir: str, interval: str = "1d") -> DataFrame:
    """Cheapest and dearest venue of each symbol and day by closing price, where at least two venues traded it."""
    keys = ("symbol", "publisher_id")
    return bars.venue_price_gaps(bars.ticks_to_bars(bars.bucketed_prints(Tables(spark, table_dir).ticks, interval, keys), interval, keys))


def order_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per symbol and minute: buy/sell size, imbalance, best quotes and relative spread."""
    return bars.order_flow(bars.bucketed_prints(Tables(spark, table_dir).ticks, "1m"), "1m")


def hourly_return_outliers(spark: SparkSession, table_dir: str, threshold: float = 3.0) -> DataFrame:
    """Hourly bars whose returns are outliers by the MAD modified z-score, with severity."""
    hourly = tick_bars(Tables(spark, table_dir), "1h")
    scored = anomalies.outliers_mad(anomalies.with_returns(hourly, ["symbol"]), ["symbol"], threshold)
    return scored.select(
        "symbol", "timestamp", "close", F.col("value").alias("return_pct"), "z_score", "severity",
        "expected_low", "expected_high",
    )


def _minute_log_returns(t: Tables) -> DataFrame:
    minute = tick_bars(t, "1m")
    w = Window.partitionBy("symbol").orderBy("timestamp")
    return minute.withColumn("r", F.ln(F.try_divide(F.col("close"), F.lag("close").over(w))))


def intraday_profile(spark: SparkSession, table_dir: str, timezone: str = "America/New_York") -> DataFrame:
    """Mean minute volume and minute log-return deviation (bps) per symbol and local hour."""
    df = _minute_log_returns(Tables(spark, table_dir))
    df = df.withColumn("local_hour", F.hour(F.from_utc_timestamp(F.col("timestamp"), timezone)))
    return df.groupBy("symbol", "local_hour").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.avg("volume").alias("mean_volume"),
        (F.stddev_samp("r") * 10000).alias("ret_std_bps"),
    )


def largest_moves(spark: SparkSession, table_dir: str, k: int = 8) -> DataFrame:
    """Each symbol's k largest minute moves by absolute log return.

    Top-k runs in two steps: first within (symbol, UTC day), then over the
    per-day survivors, so one busy symbol never sorts its whole history in one task.
    """
    df = _minute_log_returns(Tables(spark, table_dir)).where(F.col("r").isNotNull())
    order = [F.abs(F.col("r")).desc(), F.col("timestamp").asc()]
    day = Window.partitionBy("symbol", F.to_date("timestamp")).orderBy(*order)
    df = df.withColumn("_d", F.row_number().over(day)).where(F.col("_d") <= k)
    sym = Window.partitionBy("symbol").orderBy(*order)
    df = df.withColumn("rank", F.row_number().over(sym)).where(F.col("rank") <= k)
    return df.select("symbol", "rank", "timestamp", (F.col("r") * 10000).alias("move_bps"), "close")


def minute_panel(t: Tables, min_bars: int = 300) -> DataFrame:
    """Minute bars of active symbol-days (``min_bars`` or more bars that UTC day) with features.

    Backward returns over 1, 5, 30 and 60 bars, volume and price over their
    30- and 60-bar means, range, 30-bar volatility, 14-bar RSI, the 30-bar mean
    quoted spread in basis points and the 30-bar forward return. Rolling values
    need a full frame. All frames are row windows over one symbol's minutes.
    """
    minute = bars.ticks_to_bars(bars.bucketed_prints(t.ticks, "1m"), "1m", extra=[F.avg(bars.quoted_spread_bps()).alias("_spread")])
    day = Window.partitionBy("symbol", F.to_date("timestamp"))
    kept = minute.withColumn("_n", F.count(F.lit(1)).over(day)).where(F.col("_n") >= min_bars)
    w = Window.partitionBy("symbol").orderBy("timestamp")

    def frame(n):
        return w.rowsBetween(-(n - 1), 0)

    def ret_back(k):
        return F.try_divide(F.col("close"), F.lag("close", k).over(w)) - 1

    df = kept.withColumns({f"ret_{k}": ret_back(k) for k in (1, 5, 30, 60)})
    df = df.withColumns(
        {
            "volume_ratio": F.when(
                F.count("volume").over(frame(30)) == 30, F.try_divide(F.col("volume"), F.avg("volume").over(frame(30)))
            ),
            "price_ratio": F.when(
                F.count("close").over(frame(60)) == 60, F.try_divide(F.col("close"), F.avg("close").over(frame(60)))
            ),
            "range_pct": F.try_divide(F.col("high") - F.col("low"), F.col("close")),
            "vol_30": F.when(F.count("ret_1").over(frame(30)) == 30, F.stddev_samp("ret_1").over(frame(30))),
            "spread_bps": F.avg("_spread").over(frame(30)),
            "fwd_ret_30": F.try_divide(F.lead("close", 30).over(w), F.col("close")) - 1,
        }
    )
    return returns.moving_indicators(df, ["symbol"]).drop("_n", "_spread", "sma_20", "sma_50")


def panel_features(spark: SparkSession, table_dir: str, min_bars: int = 300) -> DataFrame:
    """Minute-bar features and a labelled 30-bar forward return for active symbol-days."""
    df = minute_panel(Tables(spark, table_dir), min_bars)
    label = (
        F.when(F.col("fwd_ret_30").isNull(), F.lit(None))
        .when(F.col("fwd_ret_30") > 0.001, 1)
        .when(F.col("fwd_ret_30") < -0.001, -1)
        .otherwise(0)
        .cast("int")
    )
    return df.select(
        "symbol", "timestamp", "ret_1", "ret_5", "ret_30", "ret_60", "volume_ratio", "price_ratio",
        "range_pct", "vol_30", "fwd_ret_30", label.alias("label"),
    )


def scan_messages(spark: SparkSession, table_dir: str, symbol: str | None = None) -> DataFrame:
    """Parsed trade messages of one symbol, matched after trimming padding blanks.

    Without a symbol, the smallest symbol printed by the padding venue (2) is used.
    """
    ticks = Tables(spark, table_dir).ticks.withColumn("symbol", F.trim(F.col("symbol")))
    if symbol is None:
        symbol = smallest_value(ticks.where(F.col("publisher_id") == 2), "symbol") or smallest_value(ticks, "symbol")
    return ticks.where(F.col("symbol") == F.lit(symbol))
