"""Merging increments into stored bar tables, update planning and the update log.

Each merge is a pure function of the store and the increment, expressed as
anti/semi joins on the bar key; writing the result is left to the storage sinks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.gaps import missing_ranges


def upsert(store: DataFrame, increment: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every increment row, plus store rows whose key the increment lacks."""
    kept = store.join(increment.select(*key), list(key), "left_anti")
    return increment.unionByName(kept, allowMissingColumns=True)


def append_only(store: DataFrame, increment: DataFrame, series: Sequence[str], time: str = "timestamp") -> DataFrame:
    """Store rows plus increment rows later than the series' last stored time (new series whole)."""
    last = store.groupBy(*series).agg(F.max(time).alias("_last"))
    inc = increment.join(last, list(series), "left")
    added = inc.where(F.col("_last").isNull() | (F.col(time) > F.col("_last"))).drop("_last")
    return store.unionByName(added, allowMissingColumns=True)


def backfill(store: DataFrame, increment: DataFrame, series: Sequence[str], time: str = "timestamp") -> DataFrame:
    """Store rows plus increment rows inside the store's interior weekday gaps (new series whole)."""
    gaps = missing_ranges(store, series, exclude_weekends=True, interior_only=True)
    d = F.to_date(time)
    inside = increment.join(
        gaps, [increment[c] == gaps[c] for c in series] + [d >= gaps["gap_start"], d <= gaps["gap_end"]], "left_semi"
    )
    new_series = increment.join(store.select(*series).distinct(), list(series), "left_anti")
    return store.unionByName(inside, allowMissingColumns=True).unionByName(new_series, allowMissingColumns=True)


def full_refresh(store: DataFrame, increment: DataFrame, series: Sequence[str]) -> DataFrame:
    """Series present in the increment keep exactly their increment rows; others keep the store."""
    kept = store.join(increment.select(*series).distinct(), list(series), "left_anti")
    return increment.unionByName(kept, allowMissingColumns=True)


def change_log(store: DataFrame, increment: DataFrame, result: DataFrame, key: Sequence[str],
               series: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per series: rows before and after, keys added, and keys in both whose values differ."""
    s = store.select(*key, F.struct(*value_cols).alias("_old"), F.lit(True).alias("_in_store"))
    i = increment.select(*key, F.struct(*value_cols).alias("_new"), F.lit(True).alias("_in_inc"))
    both = s.join(i, list(key), "full")
    in_s, in_i = F.coalesce(F.col("_in_store"), F.lit(False)), F.coalesce(F.col("_in_inc"), F.lit(False))
    changed = in_s & in_i & ~F.col("_old").eqNullSafe(F.col("_new"))
    per = both.groupBy(*series).agg(
        F.count_if(in_s).alias("rows_before"),
        F.count_if(in_i & ~in_s).alias("rows_added"),
        F.count_if(changed).alias("rows_updated"),
    )
    after = result.groupBy(*series).agg(F.count(F.lit(1)).alias("rows_after"))
    return per.join(after, list(series), "full").select(
        *series,
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("rows_updated", F.lit(0)).cast("bigint").alias("rows_updated"),
    )


def latest_update(log: DataFrame, key: str = "dataset_key") -> DataFrame:
    """The latest update_log row of each dataset (updated_at, ties by update_id)."""
    order = F.struct("updated_at", "update_id")
    return log.groupBy(key).agg(F.max_by(F.struct(*log.columns), order).alias("_r")).select("_r.*")


def update_ranges(log: DataFrame, requested_start, requested_end, keys: DataFrame | None = None) -> DataFrame:
    """full / incremental / none per dataset, with the range to fetch."""
    last = latest_update(log).select("dataset_key", "last_timestamp", "rows_after")
    if keys is None:
        keys = log.select("dataset_key").distinct()
    df = keys.join(last, "dataset_key", "left")
    rs, re_ = F.lit(requested_start).cast("timestamp"), F.lit(requested_end).cast("timestamp")
    full = F.col("last_timestamp").isNull() | (F.col("rows_after") == 0)
    mode = F.when(full, "full").when(re_ <= F.col("last_timestamp"), "none").otherwise("incremental")
    df = df.withColumn("update_mode", mode)
    start = (
        F.when(F.col("update_mode") == "full", rs)
        .when(F.col("update_mode") == "none", re_)
        .otherwise(F.col("last_timestamp") + F.expr("INTERVAL 1 DAY"))
    )
    return df.select("dataset_key", "update_mode", start.alias("fetch_start"), re_.alias("fetch_end"))


def whole_days(later: Column, earlier: Column) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)).cast("bigint")


def dataset_health(log: DataFrame, as_of, stale_days: int = 7) -> DataFrame:
    """healthy / stale / error per dataset as of a time; the first matching rule wins."""
    w = Window.partitionBy("dataset_key").orderBy(F.col("updated_at").desc(), F.col("update_id").desc())
    recent = (
        log.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") <= 5)
        .groupBy("dataset_key")
        .agg(F.count_if(F.size("errors") > 0).cast("int").alias("recent_errors"))
    )
    last = latest_update(log)
    df = last.join(recent, "dataset_key")
    now = F.lit(as_of).cast("timestamp")
    days_update = whole_days(now, F.col("updated_at"))
    days_behind = whole_days(now - F.expr("INTERVAL 1 DAY"), F.col("last_timestamp"))
    status = (
        F.when(days_update > stale_days, "stale")
        .when((F.col("frequency") == "daily") & (days_behind > 3), "stale")
        .when(F.col("recent_errors") >= 3, "error")
        .otherwise("healthy")
    )
    return df.select("dataset_key", "provider", "asset_class", status.alias("status"),
                     days_update.alias("days_since_update"), "recent_errors")


def dataset_catalog(log: DataFrame, n: int = 10) -> DataFrame:
    """The n latest updates of each dataset, each row repeating the dataset's current state."""
    w = Window.partitionBy("dataset_key").orderBy(F.col("updated_at").desc(), F.col("update_id").desc())
    counts = log.groupBy("dataset_key").agg(F.count(F.lit(1)).alias("update_count"))
    last = latest_update(log).select(
        "dataset_key", "provider", "asset_class", "frequency", "symbol", "exchange",
        F.col("rows_after").alias("total_rows"), "first_timestamp", "last_timestamp", F.col("updated_at").alias("last_update"),
    )
    ranked = log.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "dataset_key", "rank", "update_type", "rows_added", "rows_updated", F.size("errors").alias("error_count")
    )
    out = ranked.join(last, "dataset_key").join(counts, "dataset_key")
    return out.select(
        "dataset_key", F.col("rank").cast("int"), "provider", "asset_class", "frequency", "symbol", "exchange",
        "total_rows", "first_timestamp", "last_timestamp", "last_update", "update_count", "update_type",
        "rows_added", "rows_updated", F.col("error_count").cast("int"),
    )


def store_status(log: DataFrame, as_of, stale_days: int = 7) -> DataFrame:
    """Datasets, rows, updates and health in total and by status, asset class, provider and age of the last update.

    Each dataset counts once, with the state of its latest update; grouping sets give all totals from one pass.
    """
    now = F.lit(as_of).cast("timestamp")
    updated = F.col("updated_at")
    age = F.when(updated < now - F.expr("INTERVAL 30 DAYS"), "stale_30d").when(updated < now - F.expr("INTERVAL 7 DAYS"), "stale_7d").otherwise("fresh")
    latest = latest_update(log).select("dataset_key", "rows_after", age.alias("age"))
    updates = log.groupBy("dataset_key").agg(F.count("*").alias("updates"))
    datasets = dataset_health(log, as_of, stale_days).join(latest, "dataset_key").join(updates, "dataset_key")
    dimensions = ["status", "asset_class", "provider", "age"]
    # the status is counted under another name, because outside its own grouping set it is null
    sets = datasets.withColumn("health", F.col("status")).groupingSets([[], *[[d] for d in dimensions]], *dimensions)
    name, value = F.lit("all"), F.lit("all")
    for d in dimensions:
        name, value = F.when(F.grouping(d) == 0, d).otherwise(name), F.when(F.grouping(d) == 0, F.col(d)).otherwise(value)
    totals = sets.agg(
        name.alias("dimension"),
        value.alias("value"),
        F.count("*").alias("datasets"),
        *[F.count_if(F.col("health") == state).alias(state) for state in ("healthy", "stale", "error")],
        F.sum("rows_after").alias("total_rows"),
        F.sum("updates").alias("total_updates"),
    )
    return totals.where("datasets > 0").drop(*dimensions)
