"""Macro observations: vintages, bar-shaped series, aligned panels and yield-curve regimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key


def macro_series(obs: DataFrame, vintage_date=None) -> DataFrame:
    """One vintage per (series_id, date) as OHLC = value, volume 1; '.' or empty is null."""
    v = F.trim("value")
    df = obs.dropDuplicates(["series_id", "date", "realtime_start"])
    if vintage_date is not None:
        df = df.where(F.col("realtime_start") <= F.lit(vintage_date).cast("date"))
    df = latest_per_key(df, ["series_id", "date"], ["realtime_start"])
    value = F.when((v == ".") | (v == ""), F.lit(None)).otherwise(v.try_cast("double"))
    df = df.withColumn("_v", value)
    return df.select(
        "series_id", F.to_timestamp(F.to_date("date")).alias("timestamp"),
        *[F.col("_v").alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1.0).alias("volume"), "realtime_start",
    )


def complete_grid(df: DataFrame, time: str, keys: Sequence[str], value: str) -> DataFrame:
    """One row per time and key for every time and every key that ``df`` has, with a null ``value`` where it has none.

    ``df`` has one row per time and key. Each key is laid out over the times, which are one value of the plan: days or months, so
    their number is that of the calendar however many keys there are.
    """
    times = df.agg(F.sort_array(F.collect_set(time)).alias("times")).scalar()
    cells = df.select(*keys).distinct().withColumn(time, F.explode(times))
    return cells.join(df.select(time, *keys, value), [*keys, time], "left").select(time, *keys, value)


def align_series(series: DataFrame, forward_fill: bool = True, series_ids: Sequence[str] | None = None) -> DataFrame:
    """Series aligned on the union of their timestamps, optionally forward-filled, with ``is_filled``."""
    vals = series.select("timestamp", "series_id", F.col("close").alias("value"))
    if series_ids is not None:
        vals = vals.where(F.col("series_id").isin(list(series_ids)))
    grid = complete_grid(vals, "timestamp", ["series_id"], "value")
    if not forward_fill:
        return grid.withColumn("is_filled", F.lit(False))
    w = Window.partitionBy("series_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("value", ignorenulls=True).over(w)
    filled = F.col("value").isNull() & prev.isNotNull()
    return grid.select(
        "timestamp", "series_id", F.coalesce(F.col("value"), prev).alias("value"), filled.alias("is_filled")
    )


def yield_curve(series: DataFrame, threshold: float = 0.5) -> DataFrame:
    """10y-2y and 10y-5y slopes per region on the forward-filled union of the three tenors' dates."""
    df = series.withColumns(
        {"region": F.substring_index("series_id", ".", 1), "_name": F.expr("substring(series_id, instr(series_id, '.') + 1)")}
    ).where(F.col("_name").isin("YLD10Y", "YLD5Y", "YLD2Y"))
    full = df.groupBy("region").agg(F.count_distinct("_name").alias("_k")).where(F.col("_k") == 3).select("region")
    df = df.join(full, "region", "left_semi")
    per = df.groupBy("region", "timestamp").agg(
        *[F.max(F.when(F.col("_name") == n, F.col("close"))).alias(n.lower()) for n in ("YLD10Y", "YLD5Y", "YLD2Y")]
    )
    w = Window.partitionBy("region").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in ("yld10y", "yld5y", "yld2y")})
    s2 = F.col("yld10y") - F.col("yld2y")
    s5 = F.col("yld10y") - F.col("yld5y")
    return per.select(
        "region", "timestamp", "yld10y", "yld5y", "yld2y", s2.alias("slope_10y_2y"), s5.alias("slope_10y_5y"),
        F.when(F.coalesce(s2 > threshold, F.lit(False)), "risk_on").otherwise("risk_off").alias("regime"),
    )


DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def as_known(obs: DataFrame) -> DataFrame:
    """For every weekday and series the newest observation published by then, with the value it had by then.

    A published value holds until the observation's next revision. Days on which a newer observation holds for good
    are cut off before the days are laid out, so the rows made stay near those returned.
    """
    text = F.trim("value")
    df = obs.dropDuplicates(["series_id", "date", "realtime_start"]).select(
        "series_id", F.to_date("date").alias("observation_date"), F.col("realtime_start").alias("released"),
        F.when(text.rlike(DECIMAL), text.try_cast("double")).alias("value"),
    )
    last = df.agg(F.max("released")).first()[0]
    one = Window.partitionBy("series_id", "observation_date")
    df = df.withColumns(
        {
            "_until": F.lead("released").over(one.orderBy("released")),
            "_gone": F.max(F.when(F.col("value").isNull(), F.col("released"))).over(one),
        }
    )
    lasting = F.min(F.when(F.col("_gone").isNull() | (F.col("released") > F.col("_gone")), F.col("released"))).over(one)
    newer = Window.partitionBy("series_id").orderBy(F.unix_date("observation_date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_lasting", lasting).withColumn("_passed", F.min("_lasting").over(newer)).where("value IS NOT NULL")
    end = F.least(F.date_sub("_until", 1), F.date_sub("_passed", 1), F.lit(last))
    df = df.withColumn("_end", end).where("released <= _end")
    days = df.withColumn("date", F.explode(F.sequence("released", "_end"))).where(F.weekday("date") < 5)
    newest = F.max_by(F.struct("observation_date", "value", "released"), "observation_date")
    return days.groupBy("date", "series_id").agg(newest.alias("n")).select("date", "series_id", "n.*")
