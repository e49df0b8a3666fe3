"""Partitioned Parquet bar stores, entity datasets and per-symbol file exports.

Stores are partitioned by time (year, month, day or hour derived from the UTC
timestamp) and written with dynamic partition overwrite, so a write replaces
exactly the partitions its input touches. Rows are brought together by
partition, and a partition too large for one task is split over several. Files inside a partition are sorted
by (provider, symbol, timestamp) so Parquet min/max statistics prune row
groups for one-series reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

GRANULARITY_COLUMNS = {
    "none": [],
    "year": ["year"],
    "month": ["year", "month"],
    "day": ["year", "month", "day"],
    "hour": ["year", "month", "day", "hour"],
}
_PART_FN = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}


def with_time_partitions(df: DataFrame, granularity: str = "month", time: str = "timestamp") -> DataFrame:
    return df.withColumns({p: _PART_FN[p](F.col(time)).cast("int") for p in GRANULARITY_COLUMNS[granularity]})


def _writer_settings(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write Parquet (zstd, microsecond timestamps) replacing only the partitions present in ``df``.

    Returns the store as it is then, with the columns of ``df``, partition columns last.
    """
    _writer_settings(df.sparkSession)
    out = df
    if partition_cols:
        out = out.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    writer = out.write.mode(mode).option("compression", "zstd")
    for name in sort_cols:
        if isinstance(df.schema[name].dataType, StringType):
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", True).option(f"parquet.bloom.filter.adaptive.enabled#{name}", True)
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    writer.parquet(path)
    return read_store(df.sparkSession, path, df.select(*[c for c in df.columns if c not in partition_cols], *partition_cols).schema)


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table stored at ``path``, also where it holds no file to take a schema from."""
    return spark.read.schema(schema).parquet(path)


def write_bars(bars: DataFrame, path: str, granularity: str = "month", keys: Sequence[str] = ("provider", "symbol")) -> DataFrame:
    """Write a bar table partitioned by time, replacing only the touched partitions, and return the store."""
    parts = GRANULARITY_COLUMNS[granularity]
    return write_partitioned(with_time_partitions(bars, granularity), path, parts, [*keys, "timestamp"])


def time_partition_filter(granularity: str, start=None, end=None) -> Column:
    """Predicate on the partition columns implied by a time range, so Spark prunes directories."""
    cond = F.lit(True)
    parts = GRANULARITY_COLUMNS[granularity]
    if not parts:
        return cond
    if "month" in parts:
        key = F.col("year") * 100 + F.col("month")
        if start is not None:
            s = F.lit(start).cast("timestamp")
            cond = cond & (key >= F.year(s) * 100 + F.month(s))
        if end is not None:
            e = F.lit(end).cast("timestamp")
            cond = cond & (key <= F.year(e) * 100 + F.month(e))
    else:
        if start is not None:
            cond = cond & (F.col("year") >= F.year(F.lit(start).cast("timestamp")))
        if end is not None:
            cond = cond & (F.col("year") <= F.year(F.lit(end).cast("timestamp")))
    return cond


def select_bars(
    bars: DataFrame,
    *,
    provider: str | None = None,
    symbol: str | None = None,
    start=None,
    end=None,
    end_inclusive: bool = False,
    granularity: str = "month",
) -> DataFrame:
    """Bars of one series in ``[start, end)`` (or ``[start, end]``).

    The time range becomes both a predicate on the partition columns of ``granularity`` (directory pruning) and a
    pushed-down Parquet filter on ``timestamp``. Row groups without the series are skipped by their statistics,
    dictionaries and Bloom filters. A null ``provider`` or ``symbol`` selects all.
    """
    df = bars.where(time_partition_filter(granularity, start, end))
    if provider is not None:
        df = df.where(F.col("provider") == provider)
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    if start is not None:
        df = df.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        e = F.lit(end).cast("timestamp")
        df = df.where(F.col("timestamp") <= e if end_inclusive else F.col("timestamp") < e)
    return df


def remove_empty_partitions(spark: SparkSession, path: str, touched: DataFrame, result: DataFrame,
                            partition_cols: Sequence[str]) -> list[str]:
    """Delete partition folders of ``path`` that were touched but hold no rows of ``result``.

    Only for stores this library wrote in the same run: dynamic overwrite cannot
    empty a partition, so those folders are removed explicitly. The lists of
    partition values are small (one row per partition).
    """
    cols = list(partition_cols)
    empty = touched.select(*cols).distinct().join(result.select(*cols).distinct(), cols, "left_anti").collect()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = []
    for row in empty:
        sub = "/".join(f"{c}={row[c]}" for c in cols)
        p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{sub}")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed.append(sub)
    return removed


def export_csv(bars: DataFrame, path: str, columns: Sequence[str], gzip: bool = False, symbol: str = "symbol") -> None:
    """One CSV file with a header per symbol (folder ``symbol=<value>``), rows in time order."""
    out = bars.select(symbol, *[c for c in columns if c != symbol]).repartition(symbol).sortWithinPartitions(symbol, "timestamp")
    writer = out.write.mode("overwrite").option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.partitionBy(symbol).csv(path)


def export_documents(docs: DataFrame, path: str, gzip: bool = False, key: str = "symbol", text: str = "document") -> None:
    """Write one text file per key holding its document."""
    writer = docs.select(key, text).repartition(key).write.mode("overwrite")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.partitionBy(key).text(path)
