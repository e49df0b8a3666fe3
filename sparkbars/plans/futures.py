"""Futures jobs: contract panel, front month, chains, valuation, roll rules and continuous series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import futures, instruments
from sparkbars.sources.tables import Tables

PANEL_OUT = ["product", "date", "symbol", "open", "high", "low", "close", "volume", "open_interest", "expiration"]
ADJ_OUT = ["product", "date", "symbol", "close", "adjusted_open", "adjusted_high", "adjusted_low", "adjusted_close"]


def _panel(t: Tables) -> DataFrame:
    return futures.contract_panel(t.contract_bars, t.instrument_defs, t.exchange_stats)


def ingest_exchange_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exchange bar records normalised: UTC timestamps, double volume, spreads removed."""
    return futures.exchange_records(Tables(spark, table_dir).contract_bars)


# The newest snapshot of every instrument definition, in plain SQL.
LATEST_DEFINITIONS_SQL = """
SELECT DISTINCT d.instrument_id, d.raw_symbol, d.instrument_class, d.underlying,
       d.expiration, d.strike_price, d.snapshot_date
FROM instrument_defs d
JOIN (SELECT instrument_id, max(snapshot_date) AS newest FROM instrument_defs GROUP BY instrument_id) n
  ON d.instrument_id = n.instrument_id AND d.snapshot_date = n.newest
"""

# Last published open interest (statistic type 9) per contract and UTC day, in plain SQL.
DAILY_OPEN_INTEREST_SQL = """
SELECT symbol,
       CAST(ts_event AS DATE) AS date,
       CAST(first(quantity ORDER BY ts_event DESC NULLS LAST, ts_recv DESC NULLS LAST, quantity DESC) AS BIGINT)
           AS open_interest
FROM exchange_stats
WHERE stat_type = 9 AND quantity IS NOT NULL
GROUP BY symbol, CAST(ts_event AS DATE)
"""


def latest_definitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest snapshot of every instrument definition."""
    return futures.latest_definitions(Tables(spark, table_dir).instrument_defs)


def daily_open_interest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid open interest per contract and day."""
    return futures.daily_open_interest(Tables(spark, table_dir).exchange_stats)


def contract_master(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product, month and year of every traded or defined futures symbol."""
    t = Tables(spark, table_dir)
    symbols = (
        t.contract_bars.select("symbol")
        .union(t.instrument_defs.where(F.col("instrument_class") == "F").select(F.col("raw_symbol").alias("symbol")))
        .distinct()
    )
    return instruments.parse_contract_symbols(symbols)


def contract_panel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily contract bars with product, expiration and open interest."""
    return _panel(Tables(spark, table_dir)).select(*PANEL_OUT)


def front_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most traded contract per product and date."""
    return futures.front_month(_panel(Tables(spark, table_dir))).select(*PANEL_OUT)


def front_back_contracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The two nearest contracts expiring after each trading date of a product."""
    t = Tables(spark, table_dir)
    dates = _panel(t).select("product", "date").distinct()
    return futures.front_back(dates, futures.contract_chain(t.instrument_defs))


def contract_liquidity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every contract's share of its product's volume and open interest per day."""
    return futures.liquidity_shares(_panel(Tables(spark, table_dir))).select(
        "product", "date", "symbol", "expiration", "volume", "open_interest", "volume_share", "open_interest_share"
    )


def roll_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annualised carry between the two nearest contracts of a product, from settlement prices."""
    settles = futures.settlement_prices(Tables(spark, table_dir).exchange_stats.where("price IS NOT NULL"))
    return futures.roll_yield(front_back_contracts(spark, table_dir), settles)


def contract_valuation(spark: SparkSession, table_dir: str, ticks: float = 1.0) -> DataFrame:
    """Notional and tick value of each daily contract bar from its product specification."""
    t = Tables(spark, table_dir)
    df = _panel(t).join(t.contract_specs.select("product", "multiplier", "tick_size", "currency"), "product")
    tick_value = F.col("tick_size") * F.col("multiplier")
    return df.select(
        "product", "date", "symbol", "close", "multiplier",
        (F.col("close") * F.col("multiplier")).alias("notional"),
        tick_value.alias("tick_value"), (F.lit(ticks) * tick_value).alias("tick_pnl"), "currency",
    )


def standardize_futures_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Close from settlement, close or open; missing prices filled; cents converted by quote unit."""
    t = Tables(spark, table_dir)
    df = _panel(t).join(futures.settlement_prices(t.exchange_stats), ["symbol", "date"], "left")
    df = df.join(t.contract_specs.select("product", "quote_unit"), "product", "left")
    close = F.coalesce(F.col("settle"), F.col("close"), F.col("open"))
    df = df.withColumn("close", close).withColumns({p: F.coalesce(F.col(p), F.col("close")) for p in ("open", "high", "low")})
    scale = F.when(F.col("quote_unit") == "cents", F.lit(0.01)).otherwise(F.lit(1.0))
    df = df.withColumns({p: F.col(p) * scale for p in ("open", "high", "low", "close")})
    return df.select("product", "date", "symbol", "open", "high", "low", "close", "volume")


def _volume_rolls(t: Tables) -> DataFrame:
    panel = _panel(t)
    return futures.roll_volume_crossover(panel, futures.front_month(panel))


def roll_volume_crossover(spark: SparkSession, table_dir: str, min_days_between: int = 20) -> DataFrame:
    """Roll dates from crossovers of the two largest daily volumes."""
    t = Tables(spark, table_dir)
    panel = _panel(t)
    return futures.roll_volume_crossover(panel, futures.front_month(panel), min_days_between)


def roll_oi_crossover(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roll dates from crossovers of the two largest open interests."""
    return futures.roll_oi_crossover(_panel(Tables(spark, table_dir)))


def roll_before_expiry(spark: SparkSession, table_dir: str, days_before: int = 5, use_business_days: bool = True) -> DataFrame:
    """Roll dates a fixed number of (business) days before each expiration."""
    return futures.roll_before_expiry(_panel(Tables(spark, table_dir)), days_before, use_business_days)


def roll_first_notice(spark: SparkSession, table_dir: str, days_before_first_notice: int = 1) -> DataFrame:
    """Roll ahead of first notice for physical delivery, ahead of expiry for cash settlement."""
    t = Tables(spark, table_dir)
    panel = _panel(t)
    specs = t.contract_specs.select("product", "settlement_type", "first_notice_days")
    products = panel.select("product").distinct().join(specs, "product", "left")
    n = F.when(
        F.col("settlement_type") == "physical",
        F.coalesce(F.col("first_notice_days"), F.lit(25)) + F.lit(days_before_first_notice),
    ).otherwise(F.lit(5))
    offsets = products.select("product", n.alias("days_before"))
    return futures.roll_before_expiry(panel, offsets=offsets)


def roll_calendar(spark: SparkSession, table_dir: str, rank: int = 0) -> DataFrame:
    """Roll whenever the n-th nearest unexpired contract changes."""
    return futures.roll_calendar(_panel(Tables(spark, table_dir)), rank)


def roll_highest_volume(spark: SparkSession, table_dir: str, rank: int = 0, min_volume: float = 0.0) -> DataFrame:
    """Roll whenever the n-th contract by volume changes."""
    return futures.roll_highest_volume(_panel(Tables(spark, table_dir)), rank, min_volume)


def roll_highest_oi(spark: SparkSession, table_dir: str, rank: int = 0, min_oi: float = 0.0) -> DataFrame:
    """Roll whenever the n-th contract by open interest changes."""
    return futures.roll_highest_oi(_panel(Tables(spark, table_dir)), rank, min_oi)


def _adjusted(t: Tables, method: str) -> DataFrame:
    panel = _panel(t)
    front = futures.front_month(panel)
    rolls = futures.roll_volume_crossover(panel, front)
    return futures.back_adjust(front, rolls, method)


def adjust_additive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Front series back-adjusted additively at volume-crossover roll dates."""
    return _adjusted(Tables(spark, table_dir), "additive").select(*ADJ_OUT)


def adjust_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Front series back-adjusted by ratios at volume-crossover roll dates."""
    return _adjusted(Tables(spark, table_dir), "ratio").select(*ADJ_OUT)


def adjust_none(spark: SparkSession, table_dir: str) -> DataFrame:
    """Front series stitched at volume-crossover roll dates without adjustment: adjusted prices equal raw prices."""
    return _adjusted(Tables(spark, table_dir), "none").select(*ADJ_OUT)


def continuous_contract(spark: SparkSession, table_dir: str, method: str = "additive") -> DataFrame:
    """Back-adjusted continuous series per product with roll dates flagged."""
    out = _adjusted(Tables(spark, table_dir), method)
    return out.select(
        "product", "date", "symbol", "open", "high", "low", "close", "volume", "open_interest",
        "adjusted_open", "adjusted_high", "adjusted_low", "adjusted_close", "is_roll_date",
    )


def definition_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per product: how many traded contracts have definitions."""
    t = Tables(spark, table_dir)
    traded = instruments.parse_contract_symbols(t.contract_bars.select("symbol").distinct()).where("parsed")
    defined = instruments.parse_contract_symbols(
        t.instrument_defs.where(F.col("instrument_class") == "F").select(F.col("raw_symbol").alias("symbol")).distinct()
    ).where("parsed")
    return futures.definition_coverage(traded, defined)


def dataset_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored futures data per product, products without data, and a totals row."""
    t = Tables(spark, table_dir)
    panel = _panel(t)
    per = panel.groupBy("product").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("contracts"),
    )
    expected = t.contract_specs.select("product").distinct()
    rows = expected.join(per, "product", "full").select(
        "product", "first_date", "last_date",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
        F.col("rows").isNotNull().alias("has_data"),
    )
    total = panel.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("contracts"),
    ).select(
        F.lit(None).cast("string").alias("product"), "first_date", "last_date",
        F.col("rows").cast("bigint"), F.col("contracts").cast("bigint"), (F.col("rows") > 0).alias("has_data"),
    )
    return rows.unionByName(total)


def contract_checklist(
    spark: SparkSession, table_dir: str, years: tuple[int, ...] = (2023, 2024), months: dict[str, list[int]] | None = None
) -> DataFrame:
    """Futures contracts that should exist, by default four a year, and which of them lack bars or a definition."""
    t = Tables(spark, table_dir)
    defined = t.instrument_defs.where("instrument_class = 'F'").select(F.col("raw_symbol").alias("symbol"))
    return futures.contract_checklist(t.contract_specs.select("product"), _panel(t), defined, years, months or {}, (3, 6, 9, 12))
