"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged

#: Weights of the sources in order of their names, repeated from the start when they run out.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, cap: float) -> DataFrame:
    """(source, source_size, target): split ``share`` of all sizes by weight, no source above ``cap`` times its own.

    ``sizes`` has one row per source (source, source_size) and ``weights`` (source, weight). What a capped source can't take
    goes to the others by weight, until none is above its cap. That fixed point is found at once: sources are ordered by the level
    at which they reach their cap, and the final level is the first that its own source doesn't reach. The
    window sees one row per source.
    """
    order = Window.orderBy(F.col("full") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    rows = (
        sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "source_size", "weight", (F.col("source_size") * F.lit(cap)).alias("full"))
        .withColumn("wanted", F.sum("source_size").over(whole) * F.lit(share))
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("shared_by", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("shared_by"))
        .withColumn("final", F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(F.col("full") / F.col("weight"), "source", "level"))).over(whole))
    )
    target = F.least("full", F.coalesce(F.col("final.level") * F.col("weight"), "full"))
    return rows.select("source", "source_size", target.alias("target"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """(source, weight): ``weights`` dealt in turn to the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, *, share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """How often each document goes into a mix of ``share`` times the corpus that follows the sources' weights.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. A source's rate is its target over its size in words. Each of its
    documents is taken floor(rate) times, and once more with the rest as probability, drawn from
    a hash of id and text: reruns agree and no random state is kept. ``weights`` (source, weight) defaults to
    ``SOURCE_WEIGHTS`` in turn; sources without a positive weight are not taken.

    Returns one row per input row: ``doc_id``, ``text_key``, ``size``, ``source``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies). Null sources form one source, and null texts have size 0.
    """
    sized = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", word_count("text").alias("size")), "sizes"
    )
    sources = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    weighted = cycled_weights(sources) if weights is None else weights.where("weight > 0")
    targets = staged(source_targets(sources, weighted, share, cap), "source-targets").withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit("mix")), 11) / F.lit(float(1 << 53))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("rate", rate)
        .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")))
        .select(
            "doc_id",
            "text_key",
            "size",
            "source",
            "source_size",
            F.coalesce("target", F.lit(0.0)).alias("target"),
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )
