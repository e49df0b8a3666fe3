"""Jobs that parse landed vendor payloads into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key
from sparkbars.operators import derivatives, feeds
from sparkbars.operators.cleaning import ohlc_bad
from sparkbars.operators.macro import complete_grid
from sparkbars.plans.common import written
from sparkbars.session import scratch_path
from sparkbars.sources import payloads as P
from sparkbars.sources import storage
from sparkbars.sources.tables import Tables


def _payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return Tables(spark, table_dir).landed_payloads


def ingest_array_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bars from positional-array payloads."""
    return P.array_bars(_payloads(spark, table_dir)).drop("_pos")


def ingest_record_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bars from one-object-per-bar payloads of six dialects."""
    return P.record_bars(_payloads(spark, table_dir)).drop("_pos")


def ingest_columnar_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bars from parallel-array payloads."""
    return P.columnar_bars(_payloads(spark, table_dir)).drop("_pos", "source")


def ingest_multi_ticker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Multi-ticker payloads unstacked to one bar per ticker and date."""
    return P.multi_ticker_bars(_payloads(spark, table_dir))


def ingest_kline_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kline and premium-index CSV payloads."""
    return P.kline_bars(_payloads(spark, table_dir)).drop("_pos")


def ingest_derivative_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Open-interest and long/short ratio rows from metrics CSVs."""
    return P.derivative_metrics(_payloads(spark, table_dir)).drop("_pos")


def ingest_funding_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Funding-rate rows from perpetual-swap payloads."""
    return P.funding_rates(_payloads(spark, table_dir)).drop("_pos")


def perpetual_panel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily price, premium, funding and positioning of every perpetual swap."""
    p = _payloads(spark, table_dir)
    return derivatives.perpetual_panel(P.kline_bars(p), P.derivative_metrics(p), P.funding_rates(p))


def ingest_event_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event-contract candles as bars."""
    return P.event_candles(_payloads(spark, table_dir))


def market_outcomes(spark: SparkSession, table_dir: str, query: str | None = None) -> DataFrame:
    """One row per prediction-market outcome with token id and price."""
    return P.market_outcomes(_payloads(spark, table_dir), query)


def ingest_price_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nested coin/currency price snapshots flattened."""
    return P.price_snapshots(_payloads(spark, table_dir))


def ingest_factor_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Factor-return text files as fractions, monthly or daily."""
    return P.factor_text(_payloads(spark, table_dir))


def clean_factor_table(spark: SparkSession, table_dir: str, region: str | None = None) -> DataFrame:
    """Factor tables cleaned to numeric region series at month start."""
    return P.factor_table(_payloads(spark, table_dir), region)


def combine_factors(spark: SparkSession, table_dir: str, datasets=None, frequency: str = "monthly") -> DataFrame:
    """Factor datasets of one frequency, monthly or daily, aligned on one timeline in long form."""
    p = _payloads(spark, table_dir)
    text = P.factor_text(p).where(F.col("frequency") == frequency).select("landing_id", "dataset", "timestamp", "factor", "value")
    table = P.factor_table(p).select("landing_id", "dataset", "timestamp", F.col("region").alias("factor"), "value")
    rows = text.unionByName(table) if frequency == "monthly" else text
    if datasets is not None:
        rows = rows.where(F.col("dataset").isin(list(datasets)))
    # the grid reads these rows three times, the payloads are parsed once
    rows = written(latest_per_key(rows, ["dataset", "timestamp", "factor"], ["landing_id"]), scratch_path(spark, "factors"))
    return complete_grid(rows, "timestamp", ["dataset", "factor"], "value")


def ingest_vendor_bars(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """All bar dialects parsed, OHLC-inconsistent bars dropped, one bar per (source, symbol, timestamp),
    written partitioned by year and month (only touched partitions replaced) and read back."""
    p = _payloads(spark, table_dir)
    cols = ["landing_id", "source", "symbol", "timestamp", "open", "high", "low", "close", "volume", "_pos"]
    bars = P.array_bars(p).select(*cols).unionByName(P.record_bars(p).select(*cols)).unionByName(P.columnar_bars(p).select(*cols))
    incomplete = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    bars = bars.where(~incomplete & ~ohlc_bad()).withColumn("volume", F.coalesce("volume", F.lit(0.0)))
    bars = latest_per_key(bars, ["source", "symbol", "timestamp"], ["landing_id", "_pos"], last=False)
    out = bars.select("source", "symbol", "timestamp", "open", "high", "low", "close", "volume")
    path = path or scratch_path(spark, "vendor-bars")
    return storage.write_bars(out, path, "month", keys=("source", "symbol")).select(*out.columns)


BAR_DIALECTS = (*P.ARRAY_DIALECTS, *P.RECORD_DIALECTS, "columnar", "kline_csv")


def feed_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """What every bar feed delivers: empty payloads, missing columns and faulty bars."""
    landed = P.landed(_payloads(spark, table_dir), BAR_DIALECTS)
    bars = None
    for parse in (P.array_bars, P.record_bars, P.columnar_bars, P.kline_bars):
        own = parse(landed).select(*P.BAR_COLUMNS)
        bars = own if bars is None else bars.unionByName(own)
    # five-field arrays have no volume; the parser's 0 stands for none
    volume = F.when(F.col("source") != "array_short", F.col("volume"))
    return feeds.feed_report(landed, bars.withColumn("volume", volume))
