"""Gaps between observed bars, missing calendar ranges, gap filling and fetch-range consolidation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQUENCY_SECONDS = {"minute": 60, "hourly": 3600, "daily": 86400, "weekly": 7 * 86400, "monthly": 30 * 86400}
DAY = 86400


def detect_gaps(
    bars: DataFrame, keys: Sequence[str], frequency: str = "daily", tolerance: float = 0.1, crypto: Column | None = None
) -> DataFrame:
    """Gaps between consecutive observed timestamps longer than ``(1 + tolerance)`` intervals.

    For non-crypto series at minute or hourly frequency, Friday-to-Monday pairs
    starting from 21:00 UTC or ending before 14:00 UTC are weekend closes, not gaps.
    """
    interval = FREQUENCY_SECONDS[frequency]
    w = Window.partitionBy(*keys).orderBy("timestamp")
    t1, t2 = F.lag("timestamp").over(w), F.col("timestamp")
    if crypto is None:
        crypto = F.lower(F.col("asset_class")) == "crypto" if "asset_class" in bars.columns else F.lit(False)
    ts = bars.select(*keys, "timestamp", crypto.alias("_crypto"))
    df = ts.withColumn("gap_start", t1).withColumnRenamed("timestamp", "gap_end").where(F.col("gap_start").isNotNull())
    delta = F.unix_seconds(F.col("gap_end")) - F.unix_seconds(F.col("gap_start"))
    df = df.withColumn("duration_seconds", delta)
    is_gap = F.col("duration_seconds") > (1 + tolerance) * interval
    if frequency in ("minute", "hourly"):
        weekend = (
            (F.dayofweek("gap_start") == 6)
            & (F.dayofweek("gap_end") == 2)
            & ((F.hour("gap_start") >= 21) | (F.hour("gap_end") < 14))
        )
        is_gap = is_gap & (F.col("_crypto") | ~weekend)
    return df.where(is_gap).select(
        *keys,
        "gap_start",
        "gap_end",
        (F.floor(F.col("duration_seconds") / interval) - 1).cast("bigint").alias("missing_periods"),
        F.col("duration_seconds").cast("bigint"),
    )


def _off_weekend_forward(d: Column) -> Column:
    dow = F.dayofweek(d)
    return F.when(dow == 7, F.date_add(d, 2)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def _off_weekend_back(d: Column) -> Column:
    dow = F.dayofweek(d)
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_sub(d, 2)).otherwise(d)


def missing_ranges(
    bars: DataFrame, keys: Sequence[str], exclude_weekends: bool = True, start=None, end=None, interior_only: bool = False
) -> DataFrame:
    """Missing calendar-day ranges per series, optionally trimmed off weekends.

    Interior ranges lie between consecutive observed dates; with a requested
    period, leading and trailing ranges are added and a series without dates in
    the period yields the whole period.
    """
    dates = bars.select(*keys, F.to_date("timestamp").alias("d")).distinct()
    if start is not None:
        dates = dates.where(F.col("d") >= F.lit(start).cast("date"))
    if end is not None:
        dates = dates.where(F.col("d") <= F.lit(end).cast("date"))
    w = Window.partitionBy(*keys).orderBy("d")
    interior = (
        dates.withColumn("_next", F.lead("d").over(w))
        .where(F.datediff("_next", "d") > 1)
        .select(*keys, F.date_add("d", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"), F.lit("interior").alias("kind"))
    )
    parts = [interior]
    if not interior_only and (start is not None or end is not None):
        bounds = dates.groupBy(*keys).agg(F.min("d").alias("_first"), F.max("d").alias("_last"))
        if start is not None:
            parts.append(
                bounds.select(*keys, F.lit(start).cast("date").alias("gap_start"), F.date_sub("_first", 1).alias("gap_end"), F.lit("leading").alias("kind"))
            )
        if end is not None:
            parts.append(
                bounds.select(*keys, F.date_add("_last", 1).alias("gap_start"), F.lit(end).cast("date").alias("gap_end"), F.lit("trailing").alias("kind"))
            )
        if start is not None and end is not None:
            series = bars.select(*keys).distinct().join(bounds, list(keys), "left_anti")
            parts.append(
                series.select(*keys, F.lit(start).cast("date").alias("gap_start"), F.lit(end).cast("date").alias("gap_end"), F.lit("whole").alias("kind"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if exclude_weekends:
        out = out.withColumns({"gap_start": _off_weekend_forward(F.col("gap_start")), "gap_end": _off_weekend_back(F.col("gap_end"))})
    out = out.where(F.col("gap_start") <= F.col("gap_end"))
    return out.select(
        *keys, "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("size_days"), "kind"
    )


def gap_summary(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.sum("missing_periods").cast("bigint").alias("total_missing_periods"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.min("duration_seconds").alias("min_duration_seconds"),
        F.count_if(F.col("missing_periods") > 1).alias("multi_period_gaps"),
    )


FILL_COLUMNS = ("open", "high", "low", "close", "volume")


def fill_gaps(bars: DataFrame, gaps: DataFrame, keys: Sequence[str], method: str = "forward",
              columns: Sequence[str] = FILL_COLUMNS) -> DataFrame:
    """Put series that have gaps on a daily 00:00 UTC grid and fill the missing days.

    Series without gaps pass unchanged. Filling is forward, backward, linear in
    time (interpolate) or zero; backward scans run in descending order so each
    fill is one streaming window pass.
    """
    if method not in ("forward", "backward", "interpolate", "zero"):
        raise ValueError(method)
    gapped = gaps.select(*keys).distinct()
    untouched = bars.join(gapped, list(keys), "left_anti").withColumn("is_filled", F.lit(False))
    series = bars.join(gapped, list(keys), "left_semi")
    span = series.groupBy(*keys).agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    grid = span.select(
        *keys,
        F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"), F.expr("INTERVAL 1 DAY"))).alias("_day"),
    ).select(*keys, F.to_timestamp("_day").alias("timestamp"))
    on_grid = series.where(F.date_trunc("day", "timestamp") == F.col("timestamp")).withColumn("_have", F.lit(True))
    df = grid.join(on_grid, [*keys, "timestamp"], "left")
    asc = Window.partitionBy(*keys).orderBy("timestamp")
    before = asc.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc()).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("_have").isNull()
    fills = {}
    for c in columns:
        if method == "zero":
            value = F.lit(0.0)
        elif method == "forward":
            value = F.last(c, ignorenulls=True).over(before)
        elif method == "backward":
            value = F.last(c, ignorenulls=True).over(after)
        else:
            pv = F.last(c, ignorenulls=True).over(before)
            pt = F.last(F.when(F.col(c).isNotNull(), F.unix_seconds("timestamp")), ignorenulls=True).over(before)
            nv = F.last(c, ignorenulls=True).over(after)
            nt = F.last(F.when(F.col(c).isNotNull(), F.unix_seconds("timestamp")), ignorenulls=True).over(after)
            frac = F.try_divide(F.unix_seconds("timestamp") - pt, nt - pt)
            value = pv + (nv - pv) * frac
        fills[c] = F.when(missing, value).otherwise(F.col(c))
    df = df.withColumns(fills).withColumn("is_filled", missing)
    cols = [*keys, "timestamp", *columns, "is_filled"]
    return df.select(*cols).unionByName(untouched.select(*cols))


def consolidate_gaps(gaps: DataFrame, keys: Sequence[str], merge_threshold_days: int = 7, max_batch_days: int = 30) -> DataFrame:
    """Merge gaps at most ``merge_threshold_days`` whole days apart, then cut ranges into
    spans of at most ``max_batch_days`` (each next span starting a day after the previous end)."""
    w = Window.partitionBy(*keys).orderBy("gap_start", "gap_end")
    prev_end = F.max("gap_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = gaps.withColumn("_prev_end", prev_end)
    whole_days = F.floor((F.unix_seconds("gap_start") - F.unix_seconds("_prev_end")) / DAY)
    df = df.withColumn("_new", F.when(F.col("_prev_end").isNull() | (whole_days > merge_threshold_days), 1).otherwise(0))
    df = df.withColumn("_range", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("gap_count", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    merged = df.groupBy(*keys, "_range").agg(
        F.min("gap_start").alias("_s"), F.max("gap_end").alias("_e"), F.first("gap_count").alias("gap_count")
    )
    step = (max_batch_days + 1) * DAY
    n_spans = F.floor((F.unix_seconds("_e") - F.unix_seconds("_s")) / step)
    spans = merged.select(*keys, "_s", "_e", "gap_count", F.explode(F.sequence(F.lit(0), n_spans.cast("int"))).alias("_k"))
    start = F.timestamp_seconds(F.unix_seconds("_s") + F.col("_k") * step)
    spans = spans.withColumn("range_start", start)
    spans = spans.withColumn(
        "range_end", F.least(F.timestamp_seconds(F.unix_seconds("range_start") + max_batch_days * DAY), F.col("_e"))
    )
    spans = spans.withColumn("range_count", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    worthwhile = (F.col("gap_count") >= 3) & (1 - F.col("range_count") / F.col("gap_count") >= 0.30)
    return spans.select(
        *keys, "range_start", "range_end", F.col("gap_count").cast("bigint"), F.col("range_count").cast("bigint"),
        worthwhile.alias("worthwhile"),
    )
