"""From raw documents to training shards: drop toxic ones, near-copies and benchmark leaks, mix sources, shard.

Each stage takes ``(spark, docs, table_dir)`` and returns a DataFrame. ``run`` writes every
stage to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.decontamination import benchmark_hits
from sparkbars.llm.mixing import mix_sources
from sparkbars.llm.near_duplicates import near_duplicates
from sparkbars.llm.sharding import with_shards
from sparkbars.llm.staging import staged
from sparkbars.llm.toxicity import fit_lexicon, toxicity_score


def _with_results(docs: DataFrame, results: DataFrame, *names: str) -> DataFrame:
    """``docs`` packed as ``row``, with the named results for the same id and text. Repeated rows have one result."""
    left = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("of"), F.xxhash64("text").alias("text_of"))
    right = results.groupBy("doc_id", "text_key").agg(*[F.first(n).alias(n) for n in names])
    same = F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("text_of") == F.col("text_key"))
    return left.join(right, same).select("row", *names)


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{table_dir}/labels.parquet"))
    return docs.where(toxicity_score(lexicon) < 0.5)


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` packed as ``row``, with ``text`` and a ``row_id``: the ``doc_id``, or a hash of id and text where an id has several texts."""
    text_key = F.xxhash64("text")
    several = docs.groupBy(F.col("doc_id").alias("of")).agg(F.min(text_key).alias("lo"), F.max(text_key).alias("hi"))
    several = staged(several.where("of IS NOT NULL AND lo < hi").select("of", F.lit(True).alias("several")), "ids-of-several-texts")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("of"), "text")
    return rows.join(several, "of", "left").select("row", "text", F.when(F.col("several"), F.xxhash64("of", "text")).otherwise(F.col("of")).alias("row_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near-copies; rows without an id all stay, and so do different texts under one id."""
    rows = _identified(docs)
    kept = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("row_id"))
    one_each = rows.join(kept.distinct(), "row_id", "left_semi").dropDuplicates(["row_id"])
    return one_each.select("row").unionByName(rows.where("row_id IS NULL").select("row")).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    return _with_results(docs, hits, "contaminated").where("NOT contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = F.explode(F.expr("array_repeat(row, cast(copies AS int))"))
    return _with_results(docs, mix_sources(docs), "copies").select(copies.alias("row")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Every row of the mix with the name of its shard."""
    return with_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of ``table_dir``."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, table_dir), name)
    return docs
