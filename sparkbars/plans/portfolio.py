"""Cross-sectional factor portfolios over daily closes of trade prints.

Symbols are grouped into sectors by asset class: the class that ``price_bars``
records for the symbol (spellings unified), else the class its spelling
implies (crypto pairs, six-letter forex pairs, equities).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import factors, instruments
from sparkbars.operators.bars import clean_prints, quoted_spread_bps
from sparkbars.session import scratch_path
from sparkbars.sources.tables import Tables

# Provider spellings of asset classes and the class they mean.
ASSET_CLASS_SPELLINGS = {"equities": "equity", "stock": "equity", "stocks": "equity", "fx": "forex"}

WEIGHT_COLUMNS = ["date", "symbol", "sector", *factors.SIGNALS, "score", "weight"]


def symbol_sectors(t: Tables, symbols: DataFrame) -> DataFrame:
    """Sector (asset class) of each distinct symbol."""
    spelled = F.lower(F.trim(F.col("asset_class")))
    unified = spelled
    for raw, meant in ASSET_CLASS_SPELLINGS.items():
        unified = F.when(spelled == raw, F.lit(meant)).otherwise(unified)
    recorded = t.price_bars.where(F.col("asset_class").isNotNull()).groupBy("symbol").agg(
        F.mode(unified).alias("recorded")
    )
    implied = instruments.classify_symbols(symbols).select("symbol", F.col("asset_class").alias("implied"))
    return implied.join(recorded, "symbol", "left").select(
        "symbol", F.coalesce("recorded", "implied").alias("sector")
    )


def _weighted(t: Tables, cap: float) -> DataFrame:
    prints = clean_prints(t.ticks).withColumn("date", F.to_date("ts_event"))
    last = F.struct("ts_event", "trade_id")
    days = prints.groupBy("symbol", "date").agg(
        F.max_by("price", last).alias("close"), F.avg(quoted_spread_bps()).alias("spread_bps")
    )
    sectors = symbol_sectors(t, days.select("symbol").distinct())
    return factors.balanced_weights(factors.score_signals(factors.daily_features(days).join(sectors, "symbol", "left")), cap)


def factor_weights(spark: SparkSession, table_dir: str, cap: float = factors.POSITION_CAP) -> DataFrame:
    """Capped, unit-gross, sector-neutral long-short weights per date from averaged signals."""
    return _weighted(Tables(spark, table_dir), cap).select(*WEIGHT_COLUMNS)


def factor_returns(spark: SparkSession, table_dir: str, cap: float = factors.POSITION_CAP) -> DataFrame:
    """Returns and correlations of the signals, sector returns, turnover and spread cost of the weighted portfolio."""
    # the report reads the panel four times, so the prints are scanned once for all of them
    path = scratch_path(spark, "factor-weights")
    _weighted(Tables(spark, table_dir), cap).select(*WEIGHT_COLUMNS, "next_return", "spread_bps").write.parquet(path)
    return factors.factor_report(spark.read.parquet(path))
