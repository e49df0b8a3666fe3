"""As-of joins without a range join.

Both sides are tagged and unioned, then one window per key orders them by
time; each left row takes the nearest right row as one struct. This is a
single shuffle on the key and a sort, linear in the rows, instead of the
quadratic range-join-then-top-1. The right row is carried whole, so a null
field is never filled in from an older right row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    *,
    direction: str = "backward",
    allow_equal: bool = True,
    right_order: Sequence[str] = (),
    struct_name: str = "_match",
) -> DataFrame:
    """Attach to every left row the nearest right row of the same key.

    backward: largest right time <= left time (< when ``allow_equal`` is False).
    forward: smallest right time >= left time (> when ``allow_equal`` is False).
    Ties among right rows at one time go to the smallest ``right_order`` tuple.
    Returns the left columns plus a struct column ``struct_name`` (null if none).
    """
    if direction not in ("backward", "forward"):
        raise ValueError(direction)
    lcols = left.columns
    payload = F.struct(*[F.col(c) for c in right_cols])
    l_side = left.select(
        *[F.col(c) for c in keys], F.col(left_time).cast("timestamp").alias("_t"), F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in lcols]).alias("_left"), F.lit(None).cast(right.select(payload).schema[0].dataType).alias("_right"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"_ro{i}") for i, c in enumerate(right_order)],
    )
    r_side = right.select(
        *[F.col(c) for c in keys], F.col(right_time).cast("timestamp").alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(left.select(F.struct(*[F.col(c) for c in lcols])).schema[0].dataType).alias("_left"),
        payload.alias("_right"),
        *[F.col(c).alias(f"_ro{i}") for i, c in enumerate(right_order)],
    )
    both = l_side.unionByName(r_side)
    # Order so that the wanted right row is the last right row at or before each left row.
    # Right rows at equal time come before left rows when equality matches, after otherwise.
    side_order = F.col("_side").asc() if allow_equal else F.col("_side").desc()
    ro = [F.col(f"_ro{i}").desc() for i in range(len(right_order))]
    if direction == "backward":
        order = [F.col("_t").asc(), side_order, *ro]
    else:
        order = [F.col("_t").desc(), side_order, *ro]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn(struct_name, F.last("_right", ignorenulls=True).over(w))
    return matched.where(F.col("_side") == 1).select("_left.*", struct_name)
