"""Return-outlier, volume-spike and stale-price detectors over every series at once.

The detectors score with whole-series statistics (medians, means, quartiles),
computed as window aggregates over the series partition so that the lag,
the statistics and the scoring share one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import grade, severity_rank, simple_return

ANOMALY_COLUMNS = ["timestamp", "severity", "value", "z_score", "expected_low", "expected_high"]


def with_returns(bars: DataFrame, keys: Sequence[str], time: str = "timestamp", close: str = "close") -> DataFrame:
    """Add ``r = close / previous close - 1`` (null on the first row or after a zero close)."""
    w = Window.partitionBy(*keys).orderBy(time)
    return bars.withColumn("r", simple_return(F.col(close), F.lag(close).over(w)))


def _enough_rows(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    p = Window.partitionBy(*keys)
    return df.withColumn("_n_rows", F.count(F.lit(1)).over(p)).where(F.col("_n_rows") >= min_rows).drop("_n_rows")


def outliers_mad(
    returns: DataFrame, keys: Sequence[str], threshold: float | Column = 3.0, min_rows: int = 20, carry: Sequence[str] = ()
) -> DataFrame:
    """Modified z-score on the median absolute deviation. Columns named in ``carry`` stay in the result.

    ``z = 0.6745 (r - m) / MAD``; a zero MAD falls back to ``1.4826 median |r|``;
    a series whose fallback is also zero yields nothing.
    """
    p = Window.partitionBy(*keys)
    df = _enough_rows(returns, keys, min_rows)
    df = df.withColumn("_m", F.median("r").over(p))
    df = df.withColumn("_mad", F.median(F.abs(F.col("r") - F.col("_m"))).over(p))
    df = df.withColumn("_alt", F.lit(1.4826) * F.median(F.abs(F.col("r"))).over(p))
    df = df.withColumn("_scale", F.when(F.col("_mad") != 0, F.col("_mad")).otherwise(F.col("_alt")))
    df = df.where(F.col("r").isNotNull() & (F.col("_scale") != 0))
    df = df.withColumn("z_score", F.lit(0.6745) * (F.col("r") - F.col("_m")) / F.col("_scale"))
    df = df.where(F.abs(F.col("z_score")) > threshold)
    return df.select(
        *keys,
        "timestamp",
        grade(F.abs(F.col("z_score")), [(5, "CRITICAL"), (4, "ERROR")], "WARNING").alias("severity"),
        (F.col("r") * 100).alias("value"),
        "z_score",
        (F.col("_m") - threshold * F.col("_scale")).alias("expected_low"),
        (F.col("_m") + threshold * F.col("_scale")).alias("expected_high"),
        *[c for c in ("close",) if c in returns.columns],
        *carry,
    )


def outliers_zscore(returns: DataFrame, keys: Sequence[str], threshold: float = 3.0, min_rows: int = 20) -> DataFrame:
    """Plain z-score against the series' mean and sample standard deviation."""
    p = Window.partitionBy(*keys)
    df = _enough_rows(returns, keys, min_rows)
    df = df.withColumn("_mean", F.avg("r").over(p)).withColumn("_std", F.stddev_samp("r").over(p))
    df = df.where(F.col("r").isNotNull() & (F.col("_std") != 0))
    df = df.withColumn("z_score", (F.col("r") - F.col("_mean")) / F.col("_std"))
    df = df.where(F.abs(F.col("z_score")) > threshold)
    return df.select(
        *keys,
        "timestamp",
        grade(F.abs(F.col("z_score")), [(4, "CRITICAL"), (3, "ERROR")], "WARNING").alias("severity"),
        (F.col("r") * 100).alias("value"),
        "z_score",
        (F.col("_mean") - threshold * F.col("_std")).alias("expected_low"),
        (F.col("_mean") + threshold * F.col("_std")).alias("expected_high"),
    )


def outliers_iqr(returns: DataFrame, keys: Sequence[str], threshold: float = 3.0, min_rows: int = 20) -> DataFrame:
    """Interquartile fences; quartile q is the sorted return at index round((n-1) q), halves up."""
    p = Window.partitionBy(*keys)
    by_r = Window.partitionBy(*keys).orderBy(F.col("r").asc_nulls_last())
    df = _enough_rows(returns, keys, min_rows)
    df = df.withColumn("_i", F.row_number().over(by_r) - 1).withColumn("_n", F.count("r").over(p))
    for name, q in (("_q1", 0.25), ("_q3", 0.75)):
        idx = F.floor((F.col("_n") - 1) * F.lit(q) + F.lit(0.5))
        df = df.withColumn(name, F.max(F.when(F.col("_i") == idx, F.col("r"))).over(p))
    df = df.withColumn("_iqr", F.col("_q3") - F.col("_q1"))
    df = df.where(F.col("r").isNotNull() & (F.col("_iqr") != 0))
    lo = F.col("_q1") - threshold * F.col("_iqr")
    hi = F.col("_q3") + threshold * F.col("_iqr")
    df = df.where((F.col("r") < lo) | (F.col("r") > hi))
    crit = (F.col("r") < F.col("_q1") - 3 * F.col("_iqr")) | (F.col("r") > F.col("_q3") + 3 * F.col("_iqr"))
    return df.select(
        *keys,
        "timestamp",
        F.when(crit, "CRITICAL").otherwise("WARNING").alias("severity"),
        (F.col("r") * 100).alias("value"),
        F.lit(None).cast("double").alias("z_score"),
        lo.alias("expected_low"),
        hi.alias("expected_high"),
    )


def volume_spikes(
    bars: DataFrame, keys: Sequence[str], window: int = 20, threshold: float = 3.0, min_volume: float = 0.0
) -> DataFrame:
    """Two-sided rolling z-score of volume over the ``window`` rows ending at each row."""
    w = Window.partitionBy(*keys).orderBy("timestamp").rowsBetween(-(window - 1), 0)
    df = bars.where(F.col("volume").isNotNull())
    df = _enough_rows(df, keys, window + 1)
    full = F.count("volume").over(w) == window
    df = df.withColumn("_mean", F.when(full, F.avg("volume").over(w))).withColumn(
        "_std", F.when(full, F.stddev_samp("volume").over(w))
    )
    return _spikes(df, keys, F.lit(threshold), F.lit(min_volume))


def _spikes(df: DataFrame, keys: Sequence[str], threshold: Column, min_volume: Column, carry: Sequence[str] = ()) -> DataFrame:
    """Rows whose volume lies beyond ``threshold`` deviations ``_std`` from ``_mean``."""
    df = df.withColumn("z_score", F.try_divide(F.col("volume") - F.col("_mean"), F.col("_std")))
    df = df.where((F.col("volume") > min_volume) & (F.abs(F.col("z_score")) > threshold))
    return df.select(
        *keys,
        "timestamp",
        grade(F.abs(F.col("z_score")), [(5, "ERROR"), (4, "WARNING")], "INFO").alias("severity"),
        F.col("volume").cast("double").alias("value"),
        "z_score",
        (F.col("_mean") - threshold * F.col("_std")).alias("expected_low"),
        (F.col("_mean") + threshold * F.col("_std")).alias("expected_high"),
        *carry,
    )


def tuned_volume_spikes(
    bars: DataFrame, keys: Sequence[str], window: str, widest: int, threshold: Column, min_volume: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """``volume_spikes`` where the column ``window`` holds each series' own width, at most ``widest``.

    A window frame has one width for all rows, so each row takes the last ``widest`` volumes and uses as many as its series asks for.
    """
    frame = Window.partitionBy(*keys).orderBy("timestamp").rowsBetween(-(widest - 1), 0)
    df = bars.where(F.col("volume").isNotNull()).withColumn("_rows", F.count("*").over(Window.partitionBy(*keys)))
    df = df.where(F.col("_rows") > F.col(window)).withColumn("_last", F.collect_list(F.col("volume").cast("double")).over(frame))
    df = df.where(F.size("_last") >= F.col(window)).withColumn("_last", F.expr(f"slice(_last, -{window}, {window})"))
    df = df.withColumn("_mean", F.expr(f"aggregate(_last, 0D, (total, v) -> total + v) / {window}"))
    squares = F.expr("aggregate(_last, 0D, (total, v) -> total + (v - _mean) * (v - _mean))")
    return _spikes(df.withColumn("_std", F.sqrt(F.try_divide(squares, F.col(window) - 1))), keys, threshold, min_volume, carry)


def stale_prices(
    bars: DataFrame, keys: Sequence[str], limit: int | Column = 5, close_only: bool | Column = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Runs of bars equal to their predecessor in OHLC (or close), reported at the run's last bar.

    ``carry`` names columns that are constant within a series and stay in the result; ``limit`` may use them.
    """
    w = Window.partitionBy(*keys).orderBy("timestamp")
    same = F.coalesce(F.col("close") == F.lag("close").over(w), F.lit(False))
    if close_only is not True:
        all_same = same
        for c in ("open", "high", "low"):
            all_same = all_same & F.coalesce(F.col(c) == F.lag(c).over(w), F.lit(False))
        same = F.when(close_only, same).otherwise(all_same) if isinstance(close_only, Column) else all_same
    df = bars.withColumn("_new", F.when(same, 0).otherwise(1))
    df = df.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = df.groupBy(*keys, *carry, "_run").agg(
        F.min("timestamp").alias("run_start"),
        F.max("timestamp").alias("timestamp"),
        (F.count(F.lit(1)) - 1).alias("_unchanged"),
    )
    runs = runs.where(F.col("_unchanged") > limit)
    return runs.select(
        *keys,
        "timestamp",
        grade(F.col("_unchanged"), [(20, "CRITICAL"), (10, "ERROR"), (5, "WARNING")], "INFO").alias("severity"),
        F.col("_unchanged").cast("double").alias("value"),
        "run_start",
        *carry,
    )


def detect_anomalies(
    bars: DataFrame,
    keys: Sequence[str],
    *,
    return_threshold: float = 3.0,
    volume_window: int = 20,
    volume_threshold: float = 3.0,
    min_volume: float = 0.0,
    stale_limit: int = 5,
    close_only: bool = False,
) -> DataFrame:
    """Union of the MAD return-outlier, volume-spike and stale-price detectors."""
    ret = outliers_mad(with_returns(bars, keys), keys, return_threshold).select(
        *keys, "timestamp", F.lit("return_outlier").alias("detector"), "severity", "value",
        "expected_low", "expected_high", F.lit(float(return_threshold)).alias("threshold"),
    )
    vol = volume_spikes(bars, keys, volume_window, volume_threshold, min_volume).select(
        *keys, "timestamp", F.lit("volume_spike").alias("detector"), "severity", "value",
        "expected_low", "expected_high", F.lit(float(volume_threshold)).alias("threshold"),
    )
    stale = stale_prices(bars, keys, stale_limit, close_only).select(
        *keys, "timestamp", F.lit("stale_price").alias("detector"), "severity", "value",
        F.lit(None).cast("double").alias("expected_low"), F.lit(None).cast("double").alias("expected_high"),
        F.lit(float(stale_limit)).alias("threshold"),
    )
    return ret.unionByName(vol).unionByName(stale)


def filter_by_severity(anomalies: DataFrame, min_severity: str = "INFO") -> DataFrame:
    from sparkbars.functions.columns import SEVERITY_ORDER

    floor = SEVERITY_ORDER[min_severity.upper()]
    return anomalies.where(severity_rank(F.col("severity")) >= floor)


def anomaly_statistics(anomalies: DataFrame, bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series with bars: anomaly counts by severity and detector, and anomalies per bar."""
    rows = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))

    def n(cond):
        return F.count_if(cond)

    counts = anomalies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        n(F.col("severity") == "INFO").alias("n_info"),
        n(F.col("severity") == "WARNING").alias("n_warning"),
        n(F.col("severity") == "ERROR").alias("n_error"),
        n(F.col("severity") == "CRITICAL").alias("n_critical"),
        n(F.col("detector") == "return_outlier").alias("n_return_outlier"),
        n(F.col("detector") == "volume_spike").alias("n_volume_spike"),
        n(F.col("detector") == "stale_price").alias("n_stale_price"),
    )
    out = rows.join(counts, list(keys), "left")
    count_cols = ["total", "n_info", "n_warning", "n_error", "n_critical", "n_return_outlier", "n_volume_spike", "n_stale_price"]
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in count_cols})
    return out.select(
        *keys, "rows", *count_cols,
        F.coalesce(F.try_divide(F.col("total").cast("double"), F.col("rows")), F.lit(0.0)).alias("anomaly_rate"),
    )
