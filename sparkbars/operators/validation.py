"""Bar-quality checks as one window pass and one aggregation over every series.

A check is a small spec: a per-row flag, a severity, a metric aggregate and an
optional switch. ``run_checks`` evaluates any set of specs together: one
exchange on the series key, one sort by (timestamp, seq) shared by all the
lags and running counts, then one ``groupBy`` whose result is unpivoted into
issue rows ``(series..., check, severity, row_count, metric, sample_times)``.
Thresholds may be columns, so each series can run under its own preset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_COLS = ("open", "high", "low", "close")
BAR_COLS = PRICE_COLS + ("volume",)

# Validation presets: (max_return, stale_rows, volume_ratio, price_gap, weekend check on, market-hours check on)
PRESETS = {
    "default": (0.5, 5, 10.0, 0.10, True, True),
    "equity": (0.2, 5, 10.0, 0.05, True, True),
    "crypto": (0.5, 3, 20.0, 0.15, False, False),
    "forex": (0.1, 10, 5.0, 0.02, True, False),
}
PARAM_NAMES = ("max_return", "stale_rows", "volume_ratio", "price_gap", "weekend_on", "hours_on")
SAMPLE_LIMIT = 10


def preset_name(asset_class: Column) -> Column:
    """equity/equities, crypto, forex (case-blind, plural equals singular); anything else default."""
    a = F.lower(F.trim(asset_class))
    return (
        F.when(a.isin("equity", "equities"), "equity")
        .when(a.isin("crypto", "cryptos"), "crypto")
        .when(a.isin("forex", "forexes"), "forex")
        .otherwise("default")
    )


def with_preset(df: DataFrame, asset_class: str = "asset_class") -> DataFrame:
    """Attach the preset name and its thresholds as columns."""
    df = df.withColumn("preset", preset_name(F.col(asset_class)))
    params = {}
    for i, name in enumerate(PARAM_NAMES):
        expr = None
        for preset, values in PRESETS.items():
            cond = F.col("preset") == preset
            expr = F.when(cond, F.lit(values[i])) if expr is None else expr.when(cond, F.lit(values[i]))
        params[name] = expr
    return df.withColumns(params)


def with_default_params(df: DataFrame, **overrides) -> DataFrame:
    values = dict(zip(PARAM_NAMES, PRESETS["default"]))
    values.update(overrides)
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    flag: str  # name of a boolean column computed by the preparation step
    metric: str  # "fraction", "min:<col>", "max:<col>", "pct", "count:<col>", "max_run"
    switch: str | None = None  # boolean column that enables the check per series


def _prepare(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-row helper columns for every check, all over one ordering per series."""
    by_seq = Window.partitionBy(*keys).orderBy("seq")
    df = df.withColumn("_prev_ts_seq", F.lag("timestamp").over(by_seq))
    w = Window.partitionBy(*keys).orderBy("timestamp", "seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ts = F.col("timestamp")
    c = F.col("close")
    prev_ts = F.lag("timestamp").over(w)
    prev2_ts = F.lag("timestamp", 2).over(w)
    prev_close_nn = F.last("close", ignorenulls=True).over(before)
    next_open = F.lead("open").over(w)
    idx = F.row_number().over(w)
    flags = {f"f_nulls_{col}": F.col(col).isNull() for col in BAR_COLS}
    flags.update(
        {
            "f_high_below_low": F.coalesce(F.col("high") < F.col("low"), F.lit(False)),
            "f_high_below_open_close": F.coalesce(F.col("high") < F.col("open"), F.lit(False))
            | F.coalesce(F.col("high") < c, F.lit(False)),
            "f_low_above_open_close": F.coalesce(F.col("low") > F.col("open"), F.lit(False))
            | F.coalesce(F.col("low") > c, F.lit(False)),
        }
    )
    flags.update({f"f_negative_{col}": F.coalesce(F.col(col) < 0, F.lit(False)) for col in BAR_COLS})
    flags["f_dup"] = F.coalesce(ts == prev_ts, F.lit(False))
    flags["f_dup_first"] = F.coalesce(ts == prev_ts, F.lit(False)) & F.coalesce(prev_ts != prev2_ts, F.lit(True))
    flags["f_order"] = F.coalesce(ts < F.col("_prev_ts_seq"), F.lit(False))
    df = df.withColumns(flags)
    df = df.withColumns(
        {
            "_step_back": F.when(F.col("f_order"), F.unix_micros(F.col("_prev_ts_seq")) - F.unix_micros(ts)) / 1e6,
            "_prev_close": F.when(c.isNotNull(), prev_close_nn),
            "_idx": idx,
            "_new_run": c.isNull() | F.coalesce(c != F.lag("close").over(w), F.lit(True)),
            "_gap": F.try_divide(F.abs(next_open - c), F.when(c != 0, c)),
            "_vol_n": F.count("volume").over(w.rowsBetween(-19, 0)),
            "_vol_mean": F.avg("volume").over(w.rowsBetween(-19, 0)),
            "_series_rows": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        }
    )
    # Return over consecutive non-null closes; a move away from a zero close is extreme.
    ret = F.when(F.col("_prev_close") != 0, c / F.col("_prev_close") - 1)
    df = df.withColumn("_ret", ret)
    df = df.withColumn(
        "f_extreme_returns",
        F.coalesce(F.abs(F.col("_ret")) > F.col("max_return"), F.lit(False))
        | ((F.col("_prev_close") == 0) & (c != 0)),
    )
    df = df.withColumn("f_price_continuity", F.coalesce(F.col("_gap") > F.col("price_gap"), F.lit(False)))
    ratio = F.when(
        (F.col("_series_rows") >= 20) & (F.col("_vol_n") >= 10) & (F.col("_vol_mean") > 0),
        F.col("volume") / F.col("_vol_mean"),
    )
    df = df.withColumn("_vol_ratio", ratio)
    df = df.withColumn("f_volume_ratio", F.coalesce(F.col("_vol_ratio") > F.col("volume_ratio"), F.lit(False)))
    # Runs of equal non-null closes: position of each row in its run.
    df = df.withColumn("_run_start", F.max(F.when(F.col("_new_run"), F.col("_idx"))).over(run))
    df = df.withColumn("_run_pos", F.when(c.isNotNull(), F.col("_idx") - F.col("_run_start") + 1))
    df = df.withColumn(
        "f_stale", F.coalesce((F.col("_run_pos") % F.col("stale_rows")) == 0, F.lit(False))
    )
    dow = F.dayofweek(ts)  # 1 = Sunday, 7 = Saturday
    minutes = F.hour(ts) * 60 + F.minute(ts)
    df = df.withColumn("f_weekend", dow.isin(1, 7))
    df = df.withColumn("f_off_hours", (minutes < 14 * 60 + 30) | (minutes >= 21 * 60))
    return df


def _running(df: DataFrame, keys: Sequence[str], flags: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("timestamp", "seq").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({f"_cum_{f}": F.sum(F.col(f).cast("int")).over(w) for f in flags})


BAR_CHECKS: dict[str, list[Check]] = {
    "check_nulls": [Check(f"nulls_{c}", "ERROR", f"f_nulls_{c}", "fraction") for c in BAR_COLS],
    "check_price_consistency": [
        Check("high_below_low", "ERROR", "f_high_below_low", "fraction"),
        Check("high_below_open_close", "ERROR", "f_high_below_open_close", "fraction"),
        Check("low_above_open_close", "ERROR", "f_low_above_open_close", "fraction"),
    ],
    "check_negatives": [Check(f"negative_{c}", "CRITICAL", f"f_negative_{c}", f"min:{c}") for c in PRICE_COLS]
    + [Check("negative_volume", "ERROR", "f_negative_volume", "min:volume")],
    "check_duplicates": [Check("duplicate_timestamps", "ERROR", "f_dup", "count:f_dup_first")],
    "check_order": [Check("chronological_order", "ERROR", "f_order", "max:_step_back")],
    "check_staleness": [Check("stale_prices", "WARNING", "f_stale", "max_run")],
    "check_extreme_returns": [Check("extreme_returns", "WARNING", "f_extreme_returns", "max_abs:_ret")],
    "check_price_continuity": [Check("price_continuity", "WARNING", "f_price_continuity", "max:_gap")],
    "check_volume_ratio": [Check("volume_ratio", "INFO", "f_volume_ratio", "max:_vol_ratio")],
    "check_trading_times": [
        Check("weekend_rows", "WARNING", "f_weekend", "pct", switch="_weekend_switch"),
        Check("off_hours", "INFO", "f_off_hours", "pct", switch="_hours_switch"),
    ],
}
ALL_BAR_CHECKS = [c for group in BAR_CHECKS.values() for c in group]


def _metric(check: Check) -> Column:
    flag = F.col(check.flag)
    kind, _, arg = check.metric.partition(":")
    if kind == "fraction":
        return F.count_if(flag) / F.count(F.lit(1))
    if kind == "pct":
        return F.count_if(flag) * 100.0 / F.count(F.lit(1))
    if kind == "min":
        return F.min(F.when(flag, F.col(arg)))
    if kind == "max":
        return F.max(F.when(flag, F.col(arg)))
    if kind == "max_abs":
        size = F.abs(F.col(arg))
        return F.max(F.when(size < F.lit(float("inf")), size))
    if kind == "count":
        return F.count_if(F.col(arg))
    if kind == "max_run":
        return F.max("_run_pos")
    raise ValueError(check.metric)


def _sample_flag(check: Check) -> str:
    return "f_dup_first" if check.name == "duplicate_timestamps" else check.flag


def check_totals(
    bars: DataFrame, keys: Sequence[str], checks: Sequence[Check], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """One row per series of ``bars`` (which carries the threshold columns) with its ``rows`` and what each check found.

    ``found`` has an entry per check in their order. ``sample_times`` are the first ten offending timestamps in ascending order.
    """
    df = _prepare(bars, keys)
    df = df.withColumns(
        {
            "_weekend_switch": F.col("weekend_on") & ~F.lower(F.col("asset_class")).isin("crypto"),
            "_hours_switch": F.col("hours_on") & ~F.lower(F.col("asset_class")).isin("crypto"),
        }
    )
    sample_flags = sorted({_sample_flag(c) for c in checks})
    df = _running(df, keys, sample_flags)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k in extra_keys:
        aggs.append(F.first(k).alias(k))
    for i, chk in enumerate(checks):
        sf = _sample_flag(chk)
        sample = F.when(F.col(sf) & (F.col(f"_cum_{sf}") <= SAMPLE_LIMIT), F.col("timestamp"))
        enabled = F.col(chk.switch) if chk.switch else F.lit(True)
        aggs += [
            F.count_if(F.col(chk.flag) & enabled).alias(f"_n{i}"),
            _metric(chk).cast("double").alias(f"_m{i}"),
            F.array_sort(F.collect_list(sample)).alias(f"_s{i}"),
        ]
    agg = df.groupBy(*keys).agg(*aggs)
    issues = F.array(
        *[
            F.struct(
                F.lit(chk.name).alias("check"),
                F.lit(chk.severity).alias("severity"),
                F.col(f"_n{i}").cast("bigint").alias("row_count"),
                F.col(f"_m{i}").alias("metric"),
                F.col(f"_s{i}").alias("sample_times"),
            )
            for i, chk in enumerate(checks)
        ]
    )
    return agg.select(*keys, *extra_keys, "rows", issues.alias("found"))


def run_checks(
    bars: DataFrame, keys: Sequence[str], checks: Sequence[Check], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """One issue row per (series, check) that found rows."""
    return issue_rows(check_totals(bars, keys, checks, extra_keys), [*keys, *extra_keys])


def issue_rows(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    return totals.select(*columns, F.inline("found")).where(F.col("row_count") > 0)


def bar_check(bars: DataFrame, keys: Sequence[str], group: str, **params) -> DataFrame:
    """One named group of checks with default (or given) thresholds.

    On/off switches follow each series' asset-class preset; thresholds are the
    defaults unless given.
    """
    thresholds = dict(zip(PARAM_NAMES[:4], PRESETS["default"][:4]))
    thresholds.update(params)
    df = with_preset(bars).withColumns({k: F.lit(v) for k, v in thresholds.items()})
    out = run_checks(df, keys, BAR_CHECKS[group])
    return out.select(*keys, "check", "severity", "row_count", "metric", "sample_times")


def validation_issues(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All bar checks under each series' asset-class preset."""
    df = with_preset(bars)
    return run_checks(df, keys, ALL_BAR_CHECKS, extra_keys=("preset",))


def validation_totals(bars: DataFrame, keys: Sequence[str], skip: Sequence[str] = ()) -> DataFrame:
    """What all bar checks but those of the groups in ``skip`` find in every series under its asset-class preset."""
    checks = [c for group, listed in BAR_CHECKS.items() if group not in skip for c in listed]
    return check_totals(with_preset(bars), keys, checks, extra_keys=("preset",))


def validation_summary(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: rows, issue counts by severity and pass/fail (fails on ERROR or CRITICAL)."""
    counts = {
        f"n_{s.lower()}": F.expr(f"size(filter(found, f -> f.row_count > 0 AND f.severity = '{s}'))").cast("bigint")
        for s in ("CRITICAL", "ERROR", "WARNING", "INFO")
    }
    out = totals.withColumns(counts)
    return out.select(*keys, "preset", "rows", *counts, ((F.col("n_critical") + F.col("n_error")) == 0).alias("passed"))
