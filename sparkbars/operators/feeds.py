"""Reports on landed vendor feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICES = ("open", "high", "low", "close")
BAR_FIELDS = ("timestamp", *PRICES, "volume")


def feed_report(payloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Completeness and faults of each source's bars.

    ``payloads`` has ``landing_id`` and ``source``; ``bars`` also the fields of a bar. A field that is null in every bar of a source is one missing
    column, not a null in each bar, and the other checks still run. Comparisons with null find nothing.
    """
    given = payloads.groupBy("source").agg(F.count_distinct("landing_id").alias("payloads"))
    # nulls per combination of filled fields, so that one pass tells missing columns from single nulls
    nulls = F.array(*[F.when(F.col(c).isNull(), c) for c in BAR_FIELDS])
    low, high = F.col("low"), F.col("high")

    def any_of(*faults: Column) -> Column:
        return F.greatest(*[F.coalesce(fault, F.lit(False)) for fault in faults])

    contradicts = any_of(high < low, *[high < F.col(c) for c in ("open", "close")], *[low > F.col(c) for c in ("open", "close")])
    negative = any_of(*[F.col(c) < 0 for c in PRICES])
    kinds = bars.withColumn("nulls", F.array_compact(nulls)).groupBy("source", "nulls").agg(
        F.count("*").alias("bars"), F.count_if(contradicts).alias("inconsistent_bars"), F.count_if(negative).alias("negative_bars")
    )
    totals = kinds.groupBy("source").agg(
        F.sum("bars").alias("bars"),
        F.sum("inconsistent_bars").alias("inconsistent_bars"),
        F.sum("negative_bars").alias("negative_bars"),
        F.collect_list(F.struct("nulls", "bars")).alias("kinds"),
    )
    missing = F.filter(F.array(*map(F.lit, BAR_FIELDS)), lambda c: F.forall("kinds", lambda kind: F.array_contains(kind["nulls"], c)))
    partly = F.filter("kinds", lambda kind: F.size(F.array_except(kind["nulls"], F.col("missing_columns"))) > 0)
    null_bars = F.aggregate(partly, F.lit(0).cast("long"), lambda total, kind: total + kind["bars"])
    found = totals.withColumn("missing_columns", missing).withColumn("null_bars", null_bars)
    distinct = bars.groupBy("source", "landing_id", "timestamp").agg(F.count("*").alias("n")).groupBy("source").agg(
        F.sum(F.col("n") - 1).alias("repeated_bars"), F.count_distinct("landing_id").alias("filled")
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("bars", "null_bars", "inconsistent_bars", "negative_bars", "repeated_bars")}
    rows = given.join(found, "source", "left").join(distinct, "source", "left").withColumns(
        {**counts, "missing_columns": F.coalesce("missing_columns", F.array().cast("array<string>"))}
    )
    critical = (F.size("missing_columns") > 0) | (F.col("negative_bars") > 0)
    faulty = F.greatest("null_bars", "inconsistent_bars", "repeated_bars") > 0
    return rows.select(
        "source",
        "payloads",
        (F.col("payloads") - F.coalesce("filled", F.lit(0))).alias("empty_payloads"),
        "bars",
        "missing_columns",
        "null_bars",
        "inconsistent_bars",
        "negative_bars",
        "repeated_bars",
        F.when(critical, "CRITICAL").when(faulty, "ERROR").alias("severity"),
    )
