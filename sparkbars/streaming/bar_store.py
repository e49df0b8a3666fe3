"""Keep a month-partitioned bar store current from a stream of landed bar records.

Each micro-batch is merged into the store with ``foreachBatch``:

1. one pass over the keys of the batch gives the store partitions (months) that it touches and the figures for the log;
2. only those months are read back and unioned with the batch, and the last record
   (largest ``seq``) per key is kept;
3. they are written with dynamic partition overwrite, which replaces exactly those
   months, and only after all of their old files have been read;
4. with a profile path, the columns of just those months are profiled again, so the
   profile kept beside the store follows every correction;
5. one row describing the batch is written to the update log, in a partition
   named by the batch id, so a replayed batch rewrites its own row.

Every step is a deterministic function of the store and the batch, and the
largest ``seq`` wins whatever the order of arrival, so a replayed micro-batch or
a restart from the checkpoint leaves the same store as one uninterrupted run.
There is no watermark: late records are merged however old their timestamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sparkbars.functions.columns import latest_per_key
from sparkbars.operators import profiling
from sparkbars.sources import storage

LOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("records", LongType()),
        StructField("keys", LongType()),
        StructField("partitions", LongType()),
        StructField("first_timestamp", TimestampType()),
        StructField("last_timestamp", TimestampType()),
        StructField("max_seq", LongType()),
        StructField("updated_at", TimestampType()),
        StructField("store", StringType()),
    ]
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def store_schema(records: DataFrame, granularity: str = "month") -> StructType:
    """Columns of the store that keeps ``records``."""
    return storage.with_time_partitions(records, granularity).schema


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    store_path: str,
    log_path: str,
    key: Sequence[str] = ("provider", "symbol", "timestamp"),
    order: str = "seq",
    columns: Sequence[str] | None = None,
    granularity: str = "month",
    profile_path: str | None = None,
) -> None:
    """Merge one micro-batch into the store; the largest ``order`` value per key wins."""
    spark = batch.sparkSession
    cols = list(columns or batch.columns)
    parts = storage.GRANULARITY_COLUMNS[granularity]
    records = storage.with_time_partitions(batch.select(*cols), granularity)
    part_name = F.concat_ws("-", *parts)
    keys = records.groupBy(*key, *parts).agg(F.count("*").alias("records"), F.max(order).alias("last"))
    stats = keys.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.count("*").alias("keys"),
        F.collect_set(part_name).alias("touched"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("last").cast("long").alias("max_seq"),
    ).first()

    def touched() -> DataFrame:
        return storage.read_store(spark, store_path, records.schema).where(part_name.isin(stats["touched"]))

    known = touched().unionByName(records) if _path_exists(spark, store_path) else records
    storage.write_partitioned(latest_per_key(known, key, [order]), store_path, parts, [*key])
    if profile_path:
        storage.write_partitioned(profiling.part_profiles(touched(), parts), profile_path, parts)
    row = (
        int(batch_id), stats["records"], stats["keys"], len(stats["touched"]), stats["first_timestamp"],
        stats["last_timestamp"], stats["max_seq"], dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), store_path,
    )
    log = spark.createDataFrame([row], LOG_SCHEMA)
    log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path)


def keep_store_current(
    records: DataFrame,
    store_path: str,
    log_path: str,
    checkpoint_location: str,
    key: Sequence[str] = ("provider", "symbol", "timestamp"),
    order: str = "seq",
    columns: Sequence[str] | None = None,
    granularity: str = "month",
    available_now: bool = True,
    profile_path: str | None = None,
) -> StreamingQuery:
    """Start the merge stream over a streaming DataFrame of bar records.

    With ``available_now`` the query processes everything landed so far, in as
    many micro-batches as the source's rate limits give, and stops; started
    again on the same checkpoint it resumes after the last committed batch.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda df, batch_id: merge_batch(df, batch_id, store_path, log_path, key, order, columns, granularity, profile_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


#: Micro-batches in which a backlog is read. Each may rewrite every month of the store, so their number must not grow with the backlog.
BACKLOG_BATCHES = 4


def landed_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Landed Parquet records read as a stream, oldest file first.

    Without ``files_per_trigger`` a micro-batch takes an equal share of the files that have landed, so that all of them
    come in at most ``BACKLOG_BATCHES``.

    ``path`` is a landing folder, a glob, or one landed file. The file source
    needs a folder or a glob, so one file is named as the one-element glob
    ``folder/{name}``.
    """
    if files_per_trigger is None:
        landed = len(spark.read.schema(schema).parquet(path).inputFiles())
        files_per_trigger = max(1, -(-landed // BACKLOG_BATCHES))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if not _is_directory(spark, path) and not any(ch in path for ch in "{}[]*?"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)
