"""Jobs on positioning reports, macro series and option chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key
from sparkbars.operators import futures, macro, options, positioning
from sparkbars.operators.joins import asof_join
from sparkbars.plans.common import smallest_value, stored_bars
from sparkbars.plans.equities import VENDOR
from sparkbars.plans.futures import _adjusted, _panel
from sparkbars.sources.tables import Tables

JOIN_OUT = ["open_interest", "lev_money_net", "managed_money_net", "commercial_net", "nonrept_net"]


def ingest_cot(spark: SparkSession, table_dir: str, substring_match: bool = False) -> DataFrame:
    """Weekly positioning reports of both layouts as one standard table per product."""
    t = Tables(spark, table_dir)
    return positioning.ingest_cot(t.cot_reports, t.contract_specs, substring_match)


def cot_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weekly positioning features per product."""
    return positioning.cot_features(ingest_cot(spark, table_dir))


def cot_positioning_extremes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weeks with a net speculator position in the top or bottom decile of three years, over current and archived reports."""
    t = Tables(spark, table_dir)
    reports = [positioning.ingest_cot(r, t.contract_specs).withColumn("_current", F.lit(n)) for n, r in enumerate((t.cot_archive, t.cot_reports))]
    both = latest_per_key(reports[0].unionByName(reports[1]), ["product", "report_date"], ["_current"])
    return positioning.positioning_extremes(both)


def _positioned(t: Tables, lag_days: int) -> DataFrame:
    front = futures.front_month(_panel(t)).select("product", "date", "symbol", "close", "volume")
    cot = positioning.ingest_cot(t.cot_reports, t.contract_specs).withColumn(
        "_visible", F.date_add("report_date", lag_days)
    )
    out = asof_join(front, cot, ["product"], "date", "_visible", ["report_date", *JOIN_OUT])
    return out.select("product", "date", "symbol", "close", "volume", "_match.report_date",
                      *[F.col(f"_match.{c}").alias(c) for c in JOIN_OUT])


def asof_join_cot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each front-month bar with the latest report dated on or before it."""
    return _positioned(Tables(spark, table_dir), 0)


def point_in_time_join(spark: SparkSession, table_dir: str, lag_days: int = 6) -> DataFrame:
    """Each front-month bar with the latest report already published (report date + lag)."""
    return _positioned(Tables(spark, table_dir), lag_days)


FEATURE_OUT = [
    "cot_open_interest", "cot_lev_money_pct_oi", "cot_managed_money_pct_oi", "cot_commercial_pct_oi",
    "cot_lev_money_zscore_52w", "cot_oi_change_pct",
]


def futures_with_positioning(spark: SparkSession, table_dir: str, start=None, end=None, lag_days: int = 6) -> DataFrame:
    """Continuous futures bars with positioning features as published, filtered to dates last."""
    t = Tables(spark, table_dir)
    bars = _adjusted(t, "additive").select("product", "date", "close", "adjusted_close", "volume")
    feats = positioning.cot_features(positioning.ingest_cot(t.cot_reports, t.contract_specs))
    feats = feats.withColumn("_visible", F.date_add("report_date", lag_days))
    out = asof_join(bars, feats, ["product"], "date", "_visible", ["report_date", *FEATURE_OUT])
    out = out.select("product", "date", "close", "adjusted_close", "volume", "_match.report_date",
                     *[F.col(f"_match.{c}").alias(c) for c in FEATURE_OUT])
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out


def ingest_macro_series(spark: SparkSession, table_dir: str, vintage_date=None) -> DataFrame:
    """Macro observations as bar-shaped series, one vintage per date."""
    return macro.macro_series(Tables(spark, table_dir).macro_obs, vintage_date)


def macro_as_known(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily macro values as published by each date, free of later releases and revisions."""
    return macro.as_known(Tables(spark, table_dir).macro_obs)


def align_series(spark: SparkSession, table_dir: str, series_ids=None, forward_fill: bool = True) -> DataFrame:
    """All (or the chosen) macro series aligned on the union of their dates."""
    series = macro.macro_series(Tables(spark, table_dir).macro_obs)
    return macro.align_series(series, forward_fill, series_ids)


def yield_curve_regime(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """Yield-curve slopes and a risk-on/off label per region and date."""
    return macro.yield_curve(macro.macro_series(Tables(spark, table_dir).macro_obs), threshold)


def option_chain(
    spark: SparkSession, table_dir: str, underlying: str | None = None, expiry=None, right: str = "both",
    spot: float | None = None, moneyness: float | None = None,
) -> DataFrame:
    """An underlying's option contracts by expiry, right and strike band around spot.

    Without an underlying, the alphabetically first optioned underlying is used.
    """
    if (spot is None) != (moneyness is None):
        raise ValueError("spot and moneyness go together")
    defs = Tables(spark, table_dir).instrument_defs.where(F.col("instrument_class").isin("C", "P"))
    defs = latest_per_key(defs, ["raw_symbol"], ["snapshot_date", "instrument_id"])
    if underlying is None:
        underlying = smallest_value(defs, "underlying")
    df = defs.where(F.col("underlying") == F.lit(underlying))
    if expiry is not None:
        df = df.where(F.to_date("expiration") == F.lit(expiry).cast("date"))
    if right in ("call", "put"):
        df = df.where(F.col("instrument_class") == ("C" if right == "call" else "P"))
    if spot is not None:
        df = df.where(F.col("strike_price").between(spot * (1 - moneyness), spot * (1 + moneyness)))
    return df.select("raw_symbol", "instrument_id", "instrument_class", "underlying", "strike_price", "expiration")


def chain_quotes(spark: SparkSession, table_dir: str, underlying: str | None = None) -> DataFrame:
    """Option quotes as spread rows labelled with contract symbols; unknown contracts kept."""
    t = Tables(spark, table_dir)
    defs = futures.latest_definitions(t.instrument_defs).select("instrument_id", "raw_symbol", "underlying")
    q = t.option_quotes.join(defs, "instrument_id", "left")
    if underlying is not None:
        q = q.where(F.col("underlying") == underlying)
    return q.select(
        F.coalesce("ts_recv", "ts_event").alias("timestamp"), "instrument_id", "raw_symbol", "bid_px_00", "ask_px_00",
        (F.col("ask_px_00") - F.col("bid_px_00")).alias("spread"), "bid_sz_00", "ask_sz_00",
    )


def option_day_chain(spark: SparkSession, table_dir: str) -> DataFrame:
    """Last quote of each option contract and day with its underlying's close, moneyness and days to expiry.

    An underlying is priced by its own bars, the vendor's before other providers', or else by its front-month future.
    """
    t = Tables(spark, table_dir)
    bars = stored_bars(t).where("close IS NOT NULL").select("symbol", "provider", F.to_date("timestamp").alias("date"), "close")
    spot = latest_per_key(bars.withColumn("other", F.col("provider") != VENDOR), ["symbol", "date"], ["other", "provider"], last=False)
    front = futures.front_month(futures.contract_panel(t.contract_bars, t.instrument_defs, t.exchange_stats))
    closes = spot.select(F.col("symbol").alias("underlying"), "date", "close").join(
        front.select(F.col("product").alias("underlying"), "date", F.col("close").alias("future_close")), ["underlying", "date"], "full"
    )
    contracts = futures.latest_definitions(t.instrument_defs).where("instrument_class IN ('C', 'P')")
    return options.day_chain(t.option_quotes, contracts, closes.select("underlying", "date", F.coalesce("close", "future_close").alias("underlying_close")))
