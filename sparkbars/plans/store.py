"""Jobs that write, read, export and maintain stored bar tables, and report on the update log.

Stores written by these jobs go to a fresh folder below the session's
checkpoint directory (``spark.checkpoint.dir``) unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key, with_rank
from sparkbars.operators import maintenance, profiling, returns, validation
from sparkbars.operators.gaps import detect_gaps, fill_gaps, missing_ranges
from sparkbars.operators.migrations import Migration, rehearse
from sparkbars.plans.common import BAR_KEY, SERIES, smallest_value, stored_bars
from sparkbars.session import prepare, scratch_path
from sparkbars.sources import storage
from sparkbars.sources.tables import Tables, as_instants

DEFAULT_CUTOFF = "2024-07-01 00:00:00"
DEFAULT_AS_OF = "2024-09-01 00:00:00"
MERGE_OUT = ["provider", "symbol", "timestamp", "seq", "open", "high", "low", "close", "volume"]
STORE_COLS = ["seq", "provider", "asset_class", "symbol", "timestamp", "open", "high", "low", "close", "volume",
              "split_ratio", "dividend", "adj_close"]


def write_bars(spark: SparkSession, table_dir: str, granularity: str = "month", path: str | None = None) -> DataFrame:
    """Write the stored bar table partitioned by time and read it back."""
    bars = stored_bars(Tables(spark, table_dir)).select(
        "provider", "symbol", "timestamp", "open", "high", "low", "close", "volume", "split_ratio", "dividend"
    )
    path = path or scratch_path(spark, "bars")
    return storage.write_bars(bars, path, granularity)


def read_bars(
    spark: SparkSession, table_dir: str, provider: str | None = None, symbol: str | None = None,
    start=None, end=None, end_inclusive: bool = False, columns=None, path: str | None = None,
) -> DataFrame:
    """Bars of one series within a time range; nothing is written.

    Reads the store that ``write_bars`` left at ``path``, or without one the landed bars of that series alone. Without a
    series key, the first provider and its first symbol are read.
    """
    t = Tables(spark, table_dir)
    bars = t.price_bars if path is None else spark.read.parquet(path)
    if provider is None:
        provider = smallest_value(bars, "provider")
    if symbol is None:
        symbol = smallest_value(bars.where(F.col("provider") == provider), "symbol")
    found = storage.select_bars(
        bars, provider=provider, symbol=symbol, start=start, end=end, end_inclusive=end_inclusive,
        granularity="none" if path is None else "month",
    )
    if path is None:
        found = latest_per_key(found, BAR_KEY, ["seq"])
    return found.select(*(columns or ["timestamp", "open", "high", "low", "close", "volume"]))


def entity_datasets(spark: SparkSession, table_dir: str, products: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Contract bars stored by product and year, loaded back by product and inclusive dates."""
    bars = Tables(spark, table_dir).contract_bars.where(~F.col("symbol").rlike("[-:]"))
    bars = bars.dropDuplicates(["symbol", "ts_event"])
    bars = bars.withColumns(
        {"product": F.expr("substring(symbol, 1, length(symbol) - 2)"), "year": F.year("ts_event").cast("int")}
    )
    path = scratch_path(spark, "contracts")
    loaded = storage.write_partitioned(bars, path, ["product", "year"], ["symbol", "ts_event"])
    if products is not None:
        loaded = loaded.where(F.col("product").isin(list(products)))
    if start is not None:
        loaded = loaded.where(F.col("year") >= F.year(F.lit(start).cast("date")))
        loaded = loaded.where(F.to_date("ts_event") >= F.lit(start).cast("date"))
    if end is not None:
        loaded = loaded.where(F.col("year") <= F.year(F.lit(end).cast("date")))
        loaded = loaded.where(F.to_date("ts_event") <= F.lit(end).cast("date"))
    return loaded.select(
        "product", F.col("year").cast("int"), F.col("ts_event").alias("timestamp"), "symbol",
        "open", "high", "low", "close", F.col("volume").cast("double").alias("volume"),
    )


def export_csv(
    spark: SparkSession, table_dir: str, prefix: str = "", start=None, end=None, columns=None,
    add_returns: bool = False, add_volatility: bool = False, gzip: bool = False, path: str | None = None,
) -> DataFrame:
    """One CSV file per vendor symbol; returns what the files hold, read back."""
    bars = stored_bars(Tables(spark, table_dir), "eqvendor")
    if add_returns or add_volatility:
        bars = returns.returns_volatility(bars, SERIES)
    bars = bars.where(F.col("symbol").startswith(prefix))
    if start is not None:
        bars = bars.where(F.to_date("timestamp") >= F.lit(start).cast("date"))
    if end is not None:
        bars = bars.where(F.to_date("timestamp") <= F.lit(end).cast("date"))
    cols = list(columns or ["timestamp", "open", "high", "low", "close", "volume"])
    if add_returns:
        cols.append("return")
    if add_volatility:
        cols.append("volatility")
    path = path or scratch_path(spark, "csv")
    storage.export_csv(bars, path, cols, gzip)
    # The symbol is the partition folder; declaring it keeps its type and column.
    schema = bars.select("symbol", *cols).schema
    back = spark.read.option("header", True).schema(schema).csv(path)
    return back.select("symbol", *cols)


def export_json(spark: SparkSession, table_dir: str, gzip: bool = False, path: str | None = None) -> DataFrame:
    """One JSON document per vendor symbol: records in time order plus metadata; files per symbol."""
    bars = stored_bars(Tables(spark, table_dir), "eqvendor")
    cols = ["timestamp", "open", "high", "low", "close", "volume"]
    per = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.sort_array(F.collect_list(F.struct(*cols))).alias("data"),
    )
    meta = F.struct(
        F.col("rows"),
        F.array(*[F.lit(c) for c in cols]).alias("columns"),
        F.struct(F.col("first_timestamp").alias("start"), F.col("last_timestamp").alias("end")).alias("date_range"),
    )
    doc = F.to_json(
        F.struct(F.col("symbol"), F.col("data"), meta.alias("metadata")),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    out = per.select("symbol", "rows", "first_timestamp", "last_timestamp", doc.alias("document"))
    storage.export_documents(out, path or scratch_path(spark, "json"), gzip)
    return out


def _store_and_increment(t: Tables, cutoff: str) -> tuple[DataFrame, DataFrame]:
    bars = t.price_bars
    c = F.lit(cutoff).cast("timestamp")
    store = latest_per_key(bars.where(F.col("ingested_at") < c), BAR_KEY, ["seq"])
    inc = latest_per_key(bars.where(F.col("ingested_at") >= c), BAR_KEY, ["seq"])
    return store, inc


def upsert(spark: SparkSession, table_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Increment rows replace stored rows with the same key; other stored rows stay."""
    store, inc = _store_and_increment(Tables(spark, table_dir), cutoff)
    return maintenance.upsert(store, inc, BAR_KEY).select(*MERGE_OUT)


def append_only(spark: SparkSession, table_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Only increment rows after each series' last stored time are added."""
    store, inc = _store_and_increment(Tables(spark, table_dir), cutoff)
    return maintenance.append_only(store, inc, SERIES).select(*MERGE_OUT)


def backfill(spark: SparkSession, table_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Only increment rows inside the store's interior gaps are added."""
    store, inc = _store_and_increment(Tables(spark, table_dir), cutoff)
    return maintenance.backfill(store, inc, SERIES).select(*MERGE_OUT)


def full_refresh(spark: SparkSession, table_dir: str, cutoff: str = DEFAULT_CUTOFF, path: str | None = None) -> DataFrame:
    """Series in the increment are replaced whole; the store is rewritten and emptied partitions removed."""
    store, inc = _store_and_increment(Tables(spark, table_dir), cutoff)
    result = maintenance.full_refresh(store, inc, SERIES)
    path = path or scratch_path(spark, "refresh")
    stored = storage.write_bars(store.select(*STORE_COLS), path, "month")
    touched_rows = (
        storage.with_time_partitions(stored.join(inc.select(*SERIES).distinct(), list(SERIES), "left_semi"), "month")
        .select("year", "month")
        .unionByName(storage.with_time_partitions(inc, "month").select("year", "month"))
        .distinct()
        .collect()
    )
    touched = spark.createDataFrame([tuple(r) for r in touched_rows], "year int, month int")
    new = storage.with_time_partitions(result.select(*STORE_COLS), "month").join(
        touched, ["year", "month"], "left_semi"
    )
    staged = scratch_path(spark, "refresh-stage")
    staged_df = storage.write_partitioned(new, staged, ["year", "month"], ["provider", "symbol", "timestamp"])
    storage.write_partitioned(staged_df, path, ["year", "month"], ["provider", "symbol", "timestamp"])
    storage.remove_empty_partitions(spark, path, touched, staged_df, ["year", "month"])
    return storage.read_store(spark, path, stored.schema).select(*MERGE_OUT)


def _missing_days(bars: DataFrame, refreshed: DataFrame, method: str) -> DataFrame:
    """Filled bars for the days that the refreshed series lack."""
    series = bars.join(refreshed.select(*SERIES).distinct(), list(SERIES), "left_semi")
    filled = fill_gaps(series, detect_gaps(series, SERIES), SERIES, method).where("is_filled").drop("is_filled")
    return filled.join(series.groupBy(*SERIES).agg(F.max("asset_class").alias("asset_class")), list(SERIES))


def refresh_table(
    spark: SparkSession, table_dir: str, cutoff: str = DEFAULT_CUTOFF, path: str | None = None, fill: str | None = None
) -> DataFrame:
    """Merge the landed increment into the store (increment wins), write touched partitions, log changes.

    The increment's validation report and the per-series update-log rows are
    written beside the store; validation never blocks the write. With ``fill`` (forward, backward, interpolate or zero) refreshed
    series that have gaps also get a bar for every missing calendar day, without a seq.
    """
    t = Tables(spark, table_dir)
    store, inc = _store_and_increment(t, cutoff)
    store, inc = store.select(*STORE_COLS), inc.select(*STORE_COLS)
    base = path or scratch_path(spark, "refresh-table")
    issues = validation.validation_issues(inc, SERIES)
    issues.write.mode("overwrite").parquet(f"{base}/validation")
    current = storage.write_bars(store, f"{base}/bars", "month").drop("year", "month")
    result = maintenance.upsert(current, inc, BAR_KEY).select(*STORE_COLS)
    times = inc.select("timestamp")
    if fill is not None:
        filled = _missing_days(result, inc, fill)
        result = result.unionByName(filled, allowMissingColumns=True)
        times = times.union(filled.select("timestamp"))
    touched = storage.with_time_partitions(times, "month").select("year", "month").distinct()
    changed = storage.with_time_partitions(result, "month").join(touched, ["year", "month"], "left_semi")
    staged = scratch_path(spark, "refresh-stage")
    merged = storage.write_partitioned(changed, staged, ["year", "month"], ["provider", "symbol", "timestamp"])
    log = maintenance.change_log(
        current, inc, result, BAR_KEY, SERIES, ["open", "high", "low", "close", "volume", "split_ratio", "dividend", "adj_close"]
    ).withColumn("updated_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{base}/update_log")
    bars = storage.write_partitioned(merged, f"{base}/bars", ["year", "month"], ["provider", "symbol", "timestamp"])
    return bars.select(*STORE_COLS)


def update_ranges(
    spark: SparkSession, table_dir: str, requested_start: str = "2023-01-01 00:00:00", requested_end: str = DEFAULT_AS_OF,
    keys: list[str] | None = None,
) -> DataFrame:
    """Full, incremental or no update per dataset for a requested period.

    Looks at the datasets ``keys``, or else at all in the update log; one that was never stored needs a full update.
    """
    asked = None if keys is None else spark.createDataFrame([(k,) for k in keys], "dataset_key string")
    return maintenance.update_ranges(Tables(spark, table_dir).update_log, requested_start, requested_end, asked)


def dataset_catalog(spark: SparkSession, table_dir: str, n: int = 10, provider: str | None = None,
                    asset_class: str | None = None, exchange: str | None = None) -> DataFrame:
    """Current state and last n updates of every stored dataset."""
    log = Tables(spark, table_dir).update_log
    for col, val in (("provider", provider), ("asset_class", asset_class), ("exchange", exchange)):
        if val is not None:
            log = log.where(F.col(col) == val)
    return maintenance.dataset_catalog(log, n)


def dataset_health(spark: SparkSession, table_dir: str, as_of: str = DEFAULT_AS_OF, stale_days: int = 7) -> DataFrame:
    """healthy, stale or error per dataset as of a time."""
    return maintenance.dataset_health(Tables(spark, table_dir).update_log, as_of, stale_days)


def store_status(spark: SparkSession, table_dir: str, as_of: str | None = None) -> DataFrame:
    """State of the whole store in total and by status, asset class, provider and age, by default at its latest update."""
    log = Tables(spark, table_dir).update_log
    return maintenance.store_status(log, as_of or log.agg(F.max("updated_at")).first()[0])


IMPORTANCE_WEIGHT = {"critical": 100, "high": 50, "normal": 10, "low": 1}


def backfill_priorities(
    spark: SparkSession, table_dir: str, as_of: str = DEFAULT_AS_OF, min_gap_days: int = 5,
    max_age_days: int = 30, k: int | None = None,
) -> DataFrame:
    """Recently updated series with long interior gaps, ranked by gap size, age and importance."""
    t = Tables(spark, table_dir)
    now = F.lit(as_of).cast("timestamp")
    last = maintenance.latest_update(t.update_log)
    age = maintenance.whole_days(now, F.col("updated_at"))
    recent = last.where((F.col("updated_at") <= now) & (age <= max_age_days)).select(
        "provider", "symbol", "importance", age.alias("age_days")
    )
    gaps = missing_ranges(stored_bars(t), SERIES, exclude_weekends=True, interior_only=True)
    biggest = gaps.groupBy(*SERIES).agg(F.max("size_days").cast("bigint").alias("gap_days"))
    df = biggest.where(F.col("gap_days") >= min_gap_days).join(recent, list(SERIES))
    weight = F.lit(10)
    for name, value in IMPORTANCE_WEIGHT.items():
        weight = F.when(F.col("importance") == name, F.lit(value)).otherwise(weight)
    df = df.withColumn("score", (2 * F.col("gap_days") + F.col("age_days") + weight).cast("double"))
    df = with_rank(df, [F.desc("score"), F.asc("symbol"), F.asc("provider")])
    if k is not None:
        df = df.where(F.col("rank") <= k)
    return df.select("provider", "symbol", "gap_days", "age_days", "importance", "score", "rank")


def _lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def _add_volume(df: DataFrame) -> DataFrame:
    return df if "volume" in df.columns else df.withColumn("volume", F.lit(0.0))


def _action_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "split_ratio": F.coalesce(F.col("split_ratio"), F.lit(1.0)) if "split_ratio" in df.columns else F.lit(1.0),
            "dividend": F.coalesce(F.col("dividend"), F.lit(0.0)) if "dividend" in df.columns else F.lit(0.0),
        }
    )


# Ordered schema upgrades of the bar table: (version, description, upgrade).
MIGRATIONS = [
    (1, "lower-case column names", _lower_names),
    (2, "add volume 0 where absent", _add_volume),
    (3, "default split ratio 1 and dividend 0", _action_defaults),
]


def migrate_table(spark: SparkSession, table_dir: str, to_version: int | None = None, path: str | None = None) -> DataFrame:
    """Rewrite the stored bar table through the ordered upgrades into a new location.

    Each step is a DataFrame transform; the result carries ``schema_version``.
    """
    df = stored_bars(Tables(spark, table_dir)).drop("ingested_at")
    version = 0
    for v, _desc, fn in MIGRATIONS:
        if to_version is not None and v > to_version:
            break
        df = df.transform(fn)
        version = v
    df = df.withColumn("schema_version", F.lit(version))
    path = path or scratch_path(spark, "migrated")
    return storage.write_bars(df, path, "month")


PRICE_NAMES = ["Open", "High", "Low", "Close"]
# Steps of the bar table's schema with the way back.
REVERSIBLE_STEPS = [
    Migration("1.0.0", lambda df: df.withColumn("volume", F.lit(0.0)), lambda df: df.drop("volume")),
    Migration("1.1.0", _lower_names, lambda df: df.toDF(*[next((p for p in PRICE_NAMES if p.lower() == c), c) for c in df.columns])),
]


def migration_rehearsal(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """Upgrade a copy of the landed bars step by step, roll back, and show that no row was lost or changed."""
    bars = Tables(spark, table_dir).price_bars.select("seq", "provider", "symbol", "timestamp", *[F.col(p.lower()).alias(p) for p in PRICE_NAMES])
    return rehearse(bars, "0.0.0", REVERSIBLE_STEPS, path or scratch_path(spark, "rehearsal"))


def _keep_current(spark: SparkSession, table_dir: str, base: str, files_per_trigger: int | None, profile_path: str | None = None) -> DataFrame:
    """Merge all landed records into the store below ``base`` and return it."""
    from sparkbars.streaming import bar_store

    prepare(spark)
    source = f"{table_dir.rstrip('/')}/price_bars.parquet"
    schema = spark.read.parquet(source).schema
    records = as_instants(bar_store.landed_stream(spark, source, schema, files_per_trigger))
    query = bar_store.keep_store_current(
        records, f"{base}/store", f"{base}/update_log", f"{base}/checkpoint", BAR_KEY, "seq", STORE_COLS, profile_path=profile_path
    )
    query.awaitTermination()
    return storage.read_store(spark, f"{base}/store", bar_store.store_schema(records.select(*STORE_COLS))).select(*STORE_COLS)


def incremental_ingest(
    spark: SparkSession, table_dir: str, path: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a month-partitioned bar store current from landed bar records read as a stream.

    The landed ``price_bars`` records are streamed (``availableNow``), each
    micro-batch merged idempotently into the store with the largest ``seq``
    winning, and one update-log row written per batch id. Started again on the
    same ``path`` the stream resumes from its checkpoint and merges only
    records landed since. By default a micro-batch takes a fixed share of the
    landed files, so a long backlog makes larger batches, not more of them.
    Returns the final store.
    """
    return _keep_current(spark, table_dir, path or scratch_path(spark, "incremental"), files_per_trigger)


def stored_profile(spark: SparkSession, table_dir: str, path: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Column profile of the bar store, kept by month beside it and brought up to date with each landing.

    A landing rewrites the profiles of the months it touches, and the store's profile is merged from all of them.
    """
    base = path or scratch_path(spark, "profiled")
    store = _keep_current(spark, table_dir, base, files_per_trigger, f"{base}/profile")
    kept = profiling.part_profiles(storage.with_time_partitions(store.limit(0)), ["year", "month"]).schema
    return profiling.merge_profiles(storage.read_store(spark, f"{base}/profile", kept), store.schema)
