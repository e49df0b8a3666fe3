"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITY_ORDER = {"INFO": 0, "WARNING": 1, "ERROR": 2, "CRITICAL": 3}

def col_or_lit(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is null or zero."""
    return F.try_divide(num, den)


def simple_return(close: Column, prev_close: Column) -> Column:
    """close / prev - 1; null if either side is null or prev is 0."""
    return F.try_divide(close, prev_close) - F.lit(1.0)


def grade(value: Column, bands: Sequence[tuple[float, str]], otherwise: str | None) -> Column:
    """Grade ``value`` by descending (threshold, label) bands: first ``value > t`` wins."""
    expr = None
    for threshold, label in bands:
        cond = value > F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def severity_rank(sev: Column) -> Column:
    expr = None
    for name, rank in SEVERITY_ORDER.items():
        expr = F.when(sev == name, rank) if expr is None else expr.when(sev == name, rank)
    return expr


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], *, last: bool = True) -> DataFrame:
    """One row per key: the row with the largest (``last``) or smallest ``order`` tuple.

    Every column has a ``max_by`` of its own over the same order, so all of them
    come from the same row. Later filters on the keys reach the scan, columns
    that nobody selects are neither read nor shuffled, and Spark combines
    map-side, so a hot key never reaches one reducer whole.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if last else F.min_by
    picked = [pick(c, ordering).alias(c) for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(*picked) if picked else df.select(*keys).distinct()).select(*df.columns)


def series_window(keys: Sequence[str], *order: str | Column) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def full_frame_guard(value: Column, counted: Column, w: Window, n: int) -> Column:
    """``value`` only where the frame ``w`` holds ``n`` non-null ``counted`` values."""
    return F.when(F.count(counted).over(w) == n, value)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def day_start(d: Column) -> Column:
    """A date as a UTC midnight timestamp."""
    return F.to_timestamp(d)


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order``, which must leave no ties, without bringing them into one task.

    Rows are dealt to ranges of the order and numbered there; each range starts after the rows of those before it. The
    ranges are checkpointed, because dealing again could cut them elsewhere.
    """
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn("_place", place).join(starts, "_range").withColumn(name, (F.col("_start") + F.col("_place")).cast("int")).drop("_range", "_place", "_start")
