"""Jobs over the daily bar table: adjustments, returns, indicators, panels and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key
from sparkbars.operators import adjustments, cleaning, instruments, peers, reshape, returns
from sparkbars.plans.common import BAR_KEY, SERIES, smallest_value, stored_bars
from sparkbars.sources.tables import Tables

ADJ_OUT = ["symbol", "timestamp", "close", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
VENDOR = "eqvendor"


def _vendor_bars(t: Tables) -> DataFrame:
    return latest_per_key(t.price_bars.where(F.col("provider") == VENDOR), ["symbol", "timestamp"], ["seq"])


def adjust_corporate_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Backward split and dividend adjustment of the vendor's daily equity bars."""
    return adjustments.adjust(_vendor_bars(Tables(spark, table_dir))).select(*ADJ_OUT)


def adjust_splits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split-only backward adjustment."""
    return adjustments.adjust(_vendor_bars(Tables(spark, table_dir)), dividends=False).select(*ADJ_OUT)


def adjust_dividends(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dividend-only backward adjustment."""
    return adjustments.adjust(_vendor_bars(Tables(spark, table_dir)), splits=False).select(*ADJ_OUT)


def adjustment_audit(spark: SparkSession, table_dir: str, min_rows: int = 100, tolerance_pct: float = 0.5) -> DataFrame:
    """Our adjusted close against the vendor's, per symbol, with error statistics and a pass flag."""
    bars = _vendor_bars(Tables(spark, table_dir))
    adj = adjustments.adjust(bars)
    has_action = bars.groupBy("symbol").agg(
        F.count_if((F.coalesce(F.col("split_ratio"), F.lit(1.0)) != 1) | (F.coalesce(F.col("dividend"), F.lit(0.0)) > 0))
        .alias("_actions")
    )
    rows = adj.where(F.col("adj_close").isNotNull() & F.col("adj_close").isNotNull())
    rows = adj.select("symbol", "timestamp", F.col("adj_close").alias("ours")).join(
        bars.select("symbol", "timestamp", F.col("adj_close").alias("vendor")), ["symbol", "timestamp"]
    )
    rows = rows.where(F.col("ours").isNotNull() & F.col("vendor").isNotNull() & (F.col("vendor") != 0))
    rows = rows.withColumn("err", F.lit(100.0) * F.abs(F.col("ours") - F.col("vendor")) / F.col("vendor"))
    stats = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("err").alias("max_err"),
        F.avg("err").alias("mean_err"),
        F.median("err").alias("median_err"),
        F.count_if(F.col("err") <= tolerance_pct).alias("within"),
    )
    out = stats.join(has_action, "symbol").where((F.col("rows") >= min_rows) & (F.col("_actions") > 0))
    return out.select(
        "symbol", "rows", "max_err", "mean_err", "median_err", "within",
        (F.col("within") / F.col("rows") > 0.99).alias("passed"),
    )


def adjusted_history(
    spark: SparkSession, table_dir: str, symbol: str | None = None, start=None, end=None
) -> DataFrame:
    """The vendor-adjusted daily history of one symbol as plain OHLCV over inclusive dates.

    Without a symbol, the vendor's alphabetically first symbol is served; without
    dates, its whole history.
    """
    bars = _vendor_bars(Tables(spark, table_dir)).where(F.col("adj_close").isNotNull())
    if symbol is None:
        symbol = smallest_value(bars, "symbol")
    df = bars.where(F.col("symbol") == F.lit(symbol))
    if start is not None:
        df = df.where(F.to_date("timestamp") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.to_date("timestamp") <= F.lit(end).cast("date"))
    factor = F.try_divide(F.col("adj_close"), F.when(F.col("close") != 0, F.col("close")))
    return df.select(
        "timestamp", "symbol",
        (F.col("open") * factor).alias("open"),
        (F.col("high") * factor).alias("high"),
        (F.col("low") * factor).alias("low"),
        F.col("adj_close").alias("close"),
        "volume",
    )


def returns_volatility(spark: SparkSession, table_dir: str) -> DataFrame:
    """Simple returns and their 20-row rolling deviation on every stored bar."""
    bars = stored_bars(Tables(spark, table_dir))
    return returns.returns_volatility(bars, SERIES).select(*BAR_KEY, "close", "return", "volatility")


def returns_to_prices(spark: SparkSession, table_dir: str, base_price: float = 100.0, log_returns: bool = True) -> DataFrame:
    """Price paths compounded from each series' log returns, starting at a base price."""
    bars = stored_bars(Tables(spark, table_dir))
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    r = F.ln(F.try_divide(F.col("close"), F.lag("close").over(w)))
    rets = bars.withColumn("r", r).where(F.col("r").isNotNull()).select(*BAR_KEY, "r")
    return returns.compound(rets, SERIES, base_price, log_returns).select(*BAR_KEY, "r", "price")


def moving_indicators(spark: SparkSession, table_dir: str) -> DataFrame:
    """20/50-row moving averages and 14-row RSI on every priced stored bar."""
    bars = stored_bars(Tables(spark, table_dir)).where(F.col("close").isNotNull())
    return returns.moving_indicators(bars, SERIES).select(*BAR_KEY, "close", "sma_20", "sma_50", "rsi_14")


def return_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return-distribution summary of every daily series."""
    bars = returns.returns_volatility(stored_bars(Tables(spark, table_dir)), SERIES)
    return returns.return_statistics(bars, SERIES)


def _one_provider_closes(t: Tables) -> DataFrame:
    """Non-null stored closes, one provider per symbol: the smallest provider name."""
    bars = stored_bars(t).where(F.col("close").isNotNull())
    first = bars.groupBy("symbol").agg(F.min("provider").alias("provider"))
    return bars.join(first, ["symbol", "provider"], "left_semi")


def close_correlations(spark: SparkSession, table_dir: str, universe: list[str] | None = None) -> DataFrame:
    """Pearson correlation of daily closes for every pair of a symbol universe, by default all forex pairs and indexes."""
    t = Tables(spark, table_dir)
    if universe is None:
        members = t.price_bars.where(F.lower("asset_class").isin("forex", "index")).select("symbol").distinct()
    else:
        members = spark.createDataFrame([(s,) for s in set(universe)], "symbol string")
    closes = members.join(_one_provider_closes(t).select("symbol", "timestamp", "close"), "symbol", "left")
    return peers.correlations(closes, "close")


def one_return_each(rets: DataFrame) -> DataFrame:
    """One non-null return per (symbol, timestamp): the vendor's if it has one, else that of the first provider by name."""
    rets = rets.where(F.col("return").isNotNull()).withColumn("_other", F.col("provider") != VENDOR)
    return latest_per_key(rets, ["symbol", "timestamp"], ["_other", "provider"], last=False)


def _equity_returns(t: Tables) -> DataFrame:
    bars = stored_bars(t).where(F.lower(F.col("asset_class")).isin("equity", "equities"))
    return one_return_each(returns.returns_volatility(bars, SERIES)).withColumnRenamed("return", "r")


def cross_sectional_features(spark: SparkSession, table_dir: str, min_names: int = 20) -> DataFrame:
    """Per date with enough names: average ranks, z-scores, percentiles and market-relative returns."""
    rets = _equity_returns(Tables(spark, table_dir))
    d = Window.partitionBy("timestamp")
    ordered = Window.partitionBy("timestamp").orderBy("r")
    ties = Window.partitionBy("timestamp", "r")
    df = rets.withColumn("n_names", F.count(F.lit(1)).over(d)).where(F.col("n_names") >= min_names)
    df = df.withColumn("avg_rank", F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
    df = df.withColumns(
        {
            "pct_rank": (F.col("avg_rank") - 1) / (F.col("n_names") - 1),
            "market_mean": F.avg("r").over(d),
            "_std": F.stddev_samp("r").over(d),
            "p20": F.percentile("r", 0.2).over(d),
            "p80": F.percentile("r", 0.8).over(d),
        }
    )
    return df.select(
        "symbol", "timestamp", "r", F.col("avg_rank").cast("double").alias("avg_rank"), "pct_rank",
        F.try_divide(F.col("r") - F.col("market_mean"), F.when(F.col("_std") != 0, F.col("_std"))).alias("zscore"),
        "p20", "p80", "market_mean", (F.col("r") - F.col("market_mean")).alias("relative"), "n_names",
    )


def conform(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bar table cast to the canonical bar schema."""
    return cleaning.conform(Tables(spark, table_dir).price_bars)


def deduplicate(spark: SparkSession, table_dir: str, keep: str = "last") -> DataFrame:
    """One bar per (provider, symbol, timestamp): the last landed (default) or the first."""
    bars = Tables(spark, table_dir).price_bars
    out = cleaning.deduplicate(bars, BAR_KEY, "seq", keep)
    return out.select("seq", "provider", "symbol", "timestamp", "open", "high", "low", "close", "volume", "ingested_at")


def union_aligned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vendor bars stacked with trade prints projected to bar columns, absent columns filled per side."""
    t = Tables(spark, table_dir)
    left = t.price_bars.where(F.col("provider") == VENDOR)
    right = t.ticks.select(
        "symbol", F.col("ts_event").alias("timestamp"), F.col("price").alias("close"),
        F.col("size").cast("double").alias("volume"),
    )
    return cleaning.union_aligned(left, right, right_fill={"split_ratio": 1.0, "dividend": 0.0})


def to_wide(spark: SparkSession, table_dir: str, fields=("close", "volume")) -> DataFrame:
    """Stored bars as one row per time with ``{field}_{symbol}`` columns (one provider per symbol)."""
    t = Tables(spark, table_dir)
    bars = stored_bars(t)
    first = bars.groupBy("symbol").agg(F.min("provider").alias("provider"))
    bars = bars.join(first, ["symbol", "provider"], "left_semi")
    return reshape.to_wide(bars, list(fields))


def to_stacked(spark: SparkSession, table_dir: str, fields=("close", "volume")) -> DataFrame:
    """The wide panel unpivoted back to (timestamp, symbol, fields) rows."""
    return reshape.to_stacked(to_wide(spark, table_dir, fields), list(fields))


def instrument_master(spark: SparkSession, table_dir: str) -> DataFrame:
    """Asset class, base, quote and spellings of every bar and tick symbol."""
    t = Tables(spark, table_dir)
    symbols = (
        t.price_bars.select(F.trim("symbol").alias("symbol"))
        .union(t.ticks.select(F.trim("symbol").alias("symbol")))
        .distinct()
    )
    return instruments.classify_symbols(symbols)


def universe_filter(spark: SparkSession, table_dir: str, members: DataFrame | None = None, universe: str = "core") -> DataFrame:
    """Stored bars of the members of a named universe (names match ignoring case, blanks, - and _).

    Without a members table, a universe "Core" of the equity symbols of the bar
    table is derived from the data.
    """
    t = Tables(spark, table_dir)
    derived = members is None
    if derived:
        members = (
            t.price_bars.where(F.lower(F.col("asset_class")).isin("equity", "equities"))
            .select(F.lit("Core").alias("universe"), "symbol")
            .distinct()
        )

    def norm(c):
        return F.regexp_replace(F.lower(c), "[\\s_-]", "")

    key = norm(F.lit(universe))
    chosen = members.where(norm(F.col("universe")) == key).select("symbol").distinct()
    if not derived and chosen.isEmpty():
        raise ValueError(f"unknown universe {universe!r}")
    bars = stored_bars(t).join(chosen, "symbol", "left_semi")
    return bars.select("provider", "symbol", "timestamp", "open", "high", "low", "close", "volume")


def load_panel(
    spark: SparkSession, table_dir: str, symbols: list[str] | None = None, start=None, end=None,
    primary: str = VENDOR, fallback: str = "mktfeed",
) -> DataFrame:
    """Stacked daily panel from the primary provider, with a fallback provider for absent symbols.

    Without a symbol list, all symbols of the two providers are requested; without
    bounds, the whole history.
    """
    t = Tables(spark, table_dir)
    bars = stored_bars(t).where(F.col("provider").isin(primary, fallback))
    if start is not None:
        bars = bars.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        bars = bars.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    prim = bars.where(F.col("provider") == primary)
    fb = bars.where(F.col("provider") == fallback).join(prim.select("symbol").distinct(), "symbol", "left_anti")
    out = prim.unionByName(fb)
    return out.select("timestamp", "symbol", "open", "high", "low", "close", "volume", "provider")


PERIOD_UNITS = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def period_inventory(spark: SparkSession, table_dir: str, unit: str = "month") -> DataFrame:
    """Stored bars and their time span per series and calendar period."""
    bars = stored_bars(Tables(spark, table_dir))
    period = F.date_trunc(PERIOD_UNITS[unit], F.col("timestamp"))
    return bars.groupBy("provider", "symbol", period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
