"""Jobs that turn daily equity bars into research data: adjusted returns, clean panels and sector-relative features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import simple_return
from sparkbars.operators import adjustments, peers, returns
from sparkbars.operators.cleaning import price_fault
from sparkbars.plans.common import BAR_KEY, SERIES, stored_bars
from sparkbars.plans.equities import _vendor_bars, one_return_each
from sparkbars.session import scratch_path
from sparkbars.sources import storage
from sparkbars.sources.tables import Tables


def adjusted_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily returns on adjusted closes beside those of the vendor's own adjusted closes."""
    out = adjustments.adjusted_returns(_vendor_bars(Tables(spark, table_dir)))
    return out.select("symbol", "timestamp", "close", "adjusted_return", "vendor_return")


def return_peers(spark: SparkSession, table_dir: str, k: int = 10, min_common: int = 60) -> DataFrame:
    """The equities whose adjusted daily returns move most closely with each one's own."""
    rets = adjustments.adjusted_returns(_vendor_bars(Tables(spark, table_dir)))
    return peers.return_peers(rets.select("symbol", "timestamp", F.col("adjusted_return").alias("r")), k, min_common)


def adjustment_lookahead_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days on which splits and dividends count, as known then, as known now and as stored."""
    t = Tables(spark, table_dir)
    return adjustments.lookahead_audit(_vendor_bars(t).where("close > 0"), t.corporate_actions)


def research_panel(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """Adjusted daily bars with returns, free of bad bars.

    Writes the panel to ``path``/panel and the bad bars with their reason to ``path``/quarantine, both by year and month, and
    returns the panel.
    """
    path = path or scratch_path(spark, "research-panel")
    bars = _vendor_bars(Tables(spark, table_dir)).withColumn("reason", price_fault())
    storage.write_bars(bars.where("reason IS NOT NULL"), f"{path}/quarantine", "month", keys=("symbol",))
    panel = adjustments.adjust(adjustments.carry_actions(bars, F.col("reason").isNull()))
    previous = F.lag("adj_close").over(Window.partitionBy("symbol").orderBy("timestamp"))
    panel = panel.withColumn("return", simple_return(F.col("adj_close"), previous))
    columns = ["symbol", "timestamp", "close", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume", "return"]
    return storage.write_bars(panel.select(*columns), f"{path}/panel", "month", keys=("symbol",)).select(*columns)


def sector_features(spark: SparkSession, table_dir: str, min_names: int = 3, window: int = 30) -> DataFrame:
    """Each equity's return and volume against its own sector on the day, for sectors of at least ``min_names``."""
    t = Tables(spark, table_dir)
    bars = stored_bars(t).where(F.lower("asset_class").isin("equity", "equities"))
    bars = returns.volume_ratio(returns.returns_volatility(bars, SERIES), SERIES, window)
    rets = one_return_each(bars.select(*BAR_KEY, "return", "volume_ratio"))
    sectors = t.sector_map.select("symbol", F.lower(F.trim("sector")).alias("sector")).where("sector != ''").distinct()
    return returns.against_group(rets.join(sectors, "symbol"), ["timestamp", "sector"], min_names).select(
        "symbol", "timestamp", "sector", "return", "sector_return", "sector_relative", "volume_zscore", "n_names"
    )
