"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key
from sparkbars.operators.bars import bucketed_prints, ticks_to_bars
from sparkbars.sources.tables import Tables

SERIES = ("provider", "symbol")
BAR_KEY = ("provider", "symbol", "timestamp")


def stored_bars(t: Tables, provider: str | None = None) -> DataFrame:
    """price_bars reduced to the last landed row (largest seq) per (provider, symbol, timestamp)."""
    bars = t.price_bars
    if provider is not None:
        bars = bars.where(F.col("provider") == provider)
    return latest_per_key(bars, BAR_KEY, ["seq"])


def tick_bars(t: Tables, interval: str) -> DataFrame:
    """Bars of trimmed, priced, de-duplicated trade prints."""
    return ticks_to_bars(bucketed_prints(t.ticks, interval), interval)


def smallest_value(df: DataFrame, column: str):
    """Smallest non-null value of a column (a one-value lookup used to pick default parameters)."""
    row = df.where(F.col(column).isNotNull()).agg(F.min(column).alias("v")).first()
    return None if row is None else row["v"]


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that what follows starts from the files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
