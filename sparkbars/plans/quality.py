"""Data-quality jobs over the bar table: anomaly detectors, checks, profiles, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import anomalies, asset_rules, instruments, profiling, tuning, validation
from sparkbars.plans.common import BAR_KEY, SERIES, smallest_value, stored_bars, written
from sparkbars.session import scratch_path
from sparkbars.sources.tables import Tables

ANOMALY_OUT = ["provider", "symbol", "timestamp", "severity", "value", "z_score", "expected_low", "expected_high"]
ISSUE_OUT = ["provider", "symbol", "check", "severity", "row_count", "metric", "sample_times"]
RULE_OUT = ["provider", "symbol", "check", "row_count", "metric"]


def _priced_bars(t: Tables) -> DataFrame:
    return stored_bars(t).where(F.col("close").isNotNull())


def _returns(t: Tables) -> DataFrame:
    return anomalies.with_returns(_priced_bars(t), SERIES)


def outliers_mad(spark: SparkSession, table_dir: str, threshold: float = 3.0) -> DataFrame:
    """Daily returns flagged by the MAD modified z-score."""
    return anomalies.outliers_mad(_returns(Tables(spark, table_dir)), SERIES, threshold).select(*ANOMALY_OUT)


def outliers_zscore(spark: SparkSession, table_dir: str, threshold: float = 3.0) -> DataFrame:
    """Daily returns flagged by the plain z-score."""
    return anomalies.outliers_zscore(_returns(Tables(spark, table_dir)), SERIES, threshold).select(*ANOMALY_OUT)


def outliers_iqr(spark: SparkSession, table_dir: str, threshold: float = 3.0) -> DataFrame:
    """Daily returns outside interquartile-range fences."""
    return anomalies.outliers_iqr(_returns(Tables(spark, table_dir)), SERIES, threshold).select(*ANOMALY_OUT)


def volume_spikes(spark: SparkSession, table_dir: str, window: int = 20, threshold: float = 3.0) -> DataFrame:
    """Days whose volume lies far from its trailing mean."""
    return anomalies.volume_spikes(stored_bars(Tables(spark, table_dir)), SERIES, window, threshold).select(*ANOMALY_OUT)


def stale_prices(spark: SparkSession, table_dir: str, limit: int = 5, close_only: bool = False) -> DataFrame:
    """Runs of unchanged prices longer than the limit."""
    return anomalies.stale_prices(stored_bars(Tables(spark, table_dir)), SERIES, limit, close_only)


def detect_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    """All three detectors over every daily series, one anomaly table."""
    return anomalies.detect_anomalies(_priced_bars(Tables(spark, table_dir)), SERIES)


def tuned_anomalies(spark: SparkSession, table_dir: str, settings: tuning.DetectorSettings = tuning.DEFAULT_SETTINGS) -> DataFrame:
    """Anomalies of every daily series under the settings of its symbol and asset class.

    The latest row of each bar is picked once and written, as every detector and the settings start from it with other columns.
    """
    bars = _priced_bars(Tables(spark, table_dir)).select(*BAR_KEY, "asset_class", "open", "high", "low", "close", "volume")
    return tuning.tuned_anomalies(written(bars, scratch_path(spark, "priced-bars")), SERIES, settings)


def anomaly_statistics(
    spark: SparkSession, table_dir: str, min_severity: str = "INFO", report_path: str | None = None
) -> DataFrame:
    """Per-series anomaly counts above a severity floor; the filtered report is written as JSON."""
    t = Tables(spark, table_dir)
    bars = _priced_bars(t)
    found = anomalies.filter_by_severity(anomalies.detect_anomalies(bars, SERIES), min_severity)
    path = report_path or scratch_path(spark, "anomaly-report")
    found.write.mode("overwrite").json(path)
    written = spark.read.schema(found.schema).json(path)
    return anomalies.anomaly_statistics(written, bars, SERIES)


def _bar_check(group: str):
    def job(spark: SparkSession, table_dir: str, **params) -> DataFrame:
        return validation.bar_check(Tables(spark, table_dir).price_bars, SERIES, group, **params).select(*ISSUE_OUT)

    job.__name__ = group
    job.__doc__ = f"Issue rows of {group.replace('_', ' ')} on every landed series."
    return job


check_nulls = _bar_check("check_nulls")
check_price_consistency = _bar_check("check_price_consistency")
check_negatives = _bar_check("check_negatives")
check_duplicates = _bar_check("check_duplicates")
check_order = _bar_check("check_order")
check_staleness = _bar_check("check_staleness")
check_extreme_returns = _bar_check("check_extreme_returns")
check_price_continuity = _bar_check("check_price_continuity")
check_volume_ratio = _bar_check("check_volume_ratio")
check_trading_times = _bar_check("check_trading_times")


def validation_report(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Every bar check under each series' asset-class preset; issues and summary are written as tables."""
    base = out_path or scratch_path(spark, "validation")
    totals = written(validation.validation_totals(Tables(spark, table_dir).price_bars, SERIES), scratch_path(spark, "check-totals"))
    validation.issue_rows(totals, [*SERIES, "preset"]).write.mode("overwrite").parquet(f"{base}/issues")
    return written(validation.validation_summary(totals, SERIES), f"{base}/summary")


def provider_quality(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Share of the series that each provider delivered in a month and that pass validation.

    What a provider landed of a symbol in one month is a batch and is validated by itself, except for its order of arrival. The result of
    every batch is written to ``out_path``/batches.
    """
    bars = Tables(spark, table_dir).price_bars.withColumn("month", F.trunc(F.to_date("ingested_at"), "month"))
    batch = [*SERIES, "month"]
    totals = validation.validation_totals(bars, batch, skip=["check_order"])
    results = written(validation.validation_summary(totals, batch), f"{out_path or scratch_path(spark, 'provider-quality')}/batches")
    counts = results.groupBy("provider", "month").agg(F.count("*").alias("total_validations"), F.count_if("passed").alias("valid"))
    share = (100 * F.col("valid") / F.col("total_validations")).cast("double")
    return counts.select("provider", "month", "total_validations", "valid", (F.col("total_validations") - F.col("valid")).alias("invalid"), share.alias("quality_score"))


def check_equity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Equity rules per landed series: off-hours share, weekend rows, implausible closes."""
    bars = Tables(spark, table_dir).price_bars.where(F.lower(F.col("asset_class")).isin("equity", "equities"))
    return asset_rules.equity_rules(bars, SERIES).select(*RULE_OUT)


def check_forex(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forex rules per landed series: Saturday rows and implausible rates."""
    bars = Tables(spark, table_dir).price_bars.where(F.lower(F.col("asset_class")) == "forex")
    return asset_rules.forex_rules(bars, SERIES).select(*RULE_OUT)


def check_crypto(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crypto rules per stored series: calendar gaps, weekends, zero volume, outliers, large moves."""
    bars = stored_bars(Tables(spark, table_dir)).where(F.lower(F.col("asset_class")) == "crypto")
    return asset_rules.crypto_rules(bars, SERIES).select(*RULE_OUT)


def check_stablecoin(spark: SparkSession, table_dir: str) -> DataFrame:
    """Peg rules on series whose base currency is a stablecoin."""
    t = Tables(spark, table_dir)
    bars = stored_bars(t)
    symbols = bars.select("symbol").distinct()
    stable = instruments.classify_symbols(symbols).where(F.col("is_stablecoin")).select("symbol")
    bars = bars.join(stable, "symbol", "left_semi")
    return asset_rules.stablecoin_rules(bars, SERIES).select(*RULE_OUT)


# Validation presets as rules: (max_return, stale_rows, volume_ratio, price_gap, disabled checks).
RULE_PRESETS = {
    "default": (0.5, 5, 10.0, 0.10, []),
    "equity": (0.2, 5, 10.0, 0.05, []),
    "crypto": (0.5, 3, 20.0, 0.15, ["weekend", "market_hours"]),
    "forex": (0.1, 10, 5.0, 0.02, ["market_hours"]),
    "commodity": (0.15, 5, 8.0, 0.05, []),
    "strict": (0.1, 3, 5.0, 0.02, []),
    "relaxed": (1.0, 10, 50.0, 0.25, ["negative_volume", "staleness", "extreme_returns", "continuity", "volume_ratio"]),
}


def resolve_rules_for(symbols: DataFrame, rules: list[tuple], default=RULE_PRESETS["default"]) -> DataFrame:
    """Resolve each symbol's rule: exact pattern, else the first matching ``prefix*`` in order, else default.

    The rule list is a parameter, so it becomes one CASE expression; no join is needed.
    """
    s = F.col("symbol")
    pick = None
    ordered = [(i, r) for i, r in enumerate(rules) if not r[0].endswith("*")]
    ordered += [(i, r) for i, r in enumerate(rules) if r[0].endswith("*")]
    for i, r in ordered:
        pat = r[0]
        cond = s.startswith(pat[:-1]) if pat.endswith("*") else s == pat
        pick = F.when(cond, F.lit(i)) if pick is None else pick.when(cond, F.lit(i))
    df = symbols.withColumn("_rule", pick if pick is not None else F.lit(None).cast("int"))

    def field(j, cast):
        expr = F.lit(default[j] if j < 4 else None)
        for i, r in enumerate(rules):
            expr = F.when(F.col("_rule") == i, F.lit(r[j + 1] if j < 4 else None)).otherwise(expr)
        return expr.cast(cast)

    disabled = F.array(*[F.lit(x) for x in default[4]]).cast("array<string>")
    for i, r in enumerate(rules):
        disabled = F.when(F.col("_rule") == i, F.array(*[F.lit(x) for x in r[5]]).cast("array<string>")).otherwise(disabled)
    rule_name = F.lit("default")
    for i, r in enumerate(rules):
        rule_name = F.when(F.col("_rule") == i, F.lit(r[0])).otherwise(rule_name)
    return df.select(
        "symbol",
        rule_name.alias("rule"),
        field(0, "double").alias("max_return"),
        field(1, "int").alias("stale_rows"),
        field(2, "double").alias("volume_ratio"),
        field(3, "double").alias("price_gap"),
        disabled.alias("disabled_checks"),
    )


def resolve_rules(spark: SparkSession, table_dir: str, rules: list[tuple] | None = None) -> DataFrame:
    """Thresholds for every bar symbol from an ordered rule list.

    Without a rule list, an example set is used: the alphabetically first symbol
    exactly under the strict preset, then ``Z*`` crypto, ``A*`` equity and ``AB*``
    relaxed (never reached, as ``A*`` comes first).
    """
    symbols = Tables(spark, table_dir).price_bars.select("symbol").distinct()
    if rules is None:
        first = smallest_value(symbols, "symbol")
        rules = [(first, *RULE_PRESETS["strict"])] if first else []
        rules += [("Z*", *RULE_PRESETS["crypto"]), ("A*", *RULE_PRESETS["equity"]), ("AB*", *RULE_PRESETS["relaxed"])]
    return resolve_rules_for(symbols, rules)


def profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact profile of every bar-table column."""
    return profiling.profile(Tables(spark, table_dir).price_bars)


def profile_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile of the tick table with approximate distinct counts (exact below 1000)."""
    return profiling.profile(Tables(spark, table_dir).ticks, approx_distinct=True)


def enforce_ohlc(
    spark: SparkSession, table_dir: str, mode: str = "drop", null_guard: bool = False, negative_guard: bool = False
) -> DataFrame:
    """Drop (default), flag or reject bars whose high and low contradict open and close."""
    from sparkbars.operators.cleaning import enforce_ohlc as enforce

    bars = Tables(spark, table_dir).price_bars.select(
        "seq", "provider", "symbol", "timestamp", "open", "high", "low", "close", "volume"
    )
    return enforce(bars, mode, null_guard=null_guard, negative_guard=negative_guard)


def reconcile_sources(
    spark: SparkSession, table_dir: str, primary: str = "eqvendor", reference: str = "mktfeed", threshold: float = 0.01
) -> DataFrame:
    """Compare two providers' closes per symbol; flag days disagreeing by more than the threshold.

    One full outer join on (symbol, timestamp) gives both the overlap and the
    symbols present on only one side.
    """
    t = Tables(spark, table_dir)
    a = stored_bars(t, primary).select("symbol", "timestamp", "close", F.lit(True).alias("_in_a"))
    b = stored_bars(t, reference).select(
        "symbol", "timestamp", F.col("close").alias("close_ref"), F.lit(True).alias("_in_b")
    )
    j = a.join(b, ["symbol", "timestamp"], "full")
    joined = F.coalesce(F.col("_in_a") & F.col("_in_b"), F.lit(False))
    rel = F.try_divide(F.abs(F.col("close") - F.col("close_ref")), F.when(F.col("close") != 0, F.col("close")))
    out = j.groupBy("symbol").agg(
        F.count_if(joined).alias("overlap"),
        F.count_if(joined & F.coalesce(rel > threshold, F.lit(False))).alias("mismatches"),
        F.max(F.when(joined, rel)).alias("max_rel_diff"),
    )
    sev = F.when((F.col("mismatches") > 0) | (F.col("overlap") == 0), "WARNING")
    return out.select("symbol", "overlap", "mismatches", "max_rel_diff", sev.alias("severity"))


def check_schema(spark: SparkSession, table_dir: str) -> DataFrame:
    """Required columns and types of each landed table against its declared kind."""
    from sparkbars.operators.cleaning import check_schema as check

    raw = {
        name: spark.read.parquet(f"{table_dir}/{name}.parquet")
        for name in ("price_bars", "contract_bars", "instrument_defs", "option_quotes", "ticks")
    }
    return check(spark, raw)
