"""Split a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged

#: Bits of the key that a shard's prefix can use.
KEY_BITS = 62


def _prefix(bits: int):
    return F.shiftright("key", KEY_BITS - bits)


def _keyed(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - KEY_BITS).alias("key"),
        *more,
    )


def _directory(keyed: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """(slot, leaves) for every prefix of the average depth, and that depth.

    A slot lists the leaves that its bucket was split into, so one crowded bucket makes its own list longer and not the directory deeper.
    """
    total = keyed.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(KEY_BITS, max(0, math.ceil(math.log2(max(1.0, total / max_bytes)))))
    start, leaves, crowded = depth, None, keyed
    while True:
        buckets = staged(
            crowded.groupBy(_prefix(depth).alias("prefix")).agg(F.sum("n_bytes").alias("bytes"), F.min("key").alias("lo"), F.max("key").alias("hi")),
            "shard-buckets",
        )
        fits = (F.col("bytes") <= max_bytes) | (F.col("lo") == F.col("hi"))
        found = buckets.where(fits).select(F.lit(depth).alias("depth"), "prefix", (F.col("bytes") > max_bytes).alias("repeats"))
        leaves = found if leaves is None else leaves.unionByName(found)
        over = buckets.where(~fits).select("prefix")
        if over.isEmpty():
            break
        crowded = crowded.join(over, _prefix(depth) == F.col("prefix"), "left_semi")
        depth += 1

    slots = leaves.groupBy(F.expr(f"shiftright(prefix, depth - {start})").alias("slot")).agg(F.collect_list(F.struct("depth", "prefix", "repeats")).alias("leaves"))
    return staged(slots, "shard-directory"), start


def _named(keyed: DataFrame, directory: DataFrame, depth: int, max_bytes: int, *columns: str) -> DataFrame:
    """The given columns and ``shard`` of every row."""
    name = F.when(F.col("leaf.depth") == 0, "all").otherwise(F.expr(f"right(lpad(bin(leaf.prefix), {KEY_BITS}, '0'), leaf.depth)"))
    own_leaf = F.expr(f"filter(leaves, l -> shiftright(key, {KEY_BITS} - l.depth) = l.prefix)[0]")
    placed = keyed.withColumn("slot", _prefix(depth)).join(directory, "slot").withColumn("leaf", own_leaf).withColumn("shard", name)
    order = Window.partitionBy("shard").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))))
    cut = placed.where("leaf.repeats").withColumn("number", F.floor((F.count("*").over(order) - 1) / per_shard))
    return (
        placed.where("NOT leaf.repeats")
        .select(*columns, "shard")
        .unionByName(cut.select(*columns, F.concat_ws("-", "shard", F.col("number").cast("string")).alias("shard")))
    )


def shard_documents(docs: DataFrame, *, max_bytes: int = 64 << 20) -> DataFrame:
    """Give every document a shard so that no shard's texts exceed ``max_bytes`` of UTF-8.

    ``docs`` needs ``doc_id`` and ``text``. A document's key is a hash of both. The directory starts at the
    depth where average buckets fit; only buckets above the limit are split on the next bit of the key, and
    the others stay as they are. Rows with one key (repeats of the same id and text) can't be parted by more bits;
    the few buckets that consist of them are cut by a running total. A single text above the limit has a shard to itself.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_bytes``, ``shard`` (the key's leading bits as text, with a
    number after a dash where repeats were cut), ``shard_bytes`` and ``shard_documents``. A null text has 0 bytes.
    """
    keyed = staged(_keyed(docs), "shard-keys")
    named = _named(keyed, *_directory(keyed, max_bytes), max_bytes, "doc_id", "text_key", "n_bytes")
    sums = named.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_documents"))
    return named.join(sums, "shard").select("doc_id", "text_key", "n_bytes", "shard", "shard_bytes", "shard_documents")


def with_shards(docs: DataFrame, *, max_bytes: int = 64 << 20) -> DataFrame:
    """Every row of ``docs`` with all its columns and its ``shard``, as ``shard_documents`` names it. An earlier ``shard`` column is replaced.

    Rows find their shard in the directory, which is small, so texts stay where they are.
    """
    directory, depth = _directory(staged(_keyed(docs), "shard-keys"), max_bytes)
    rows = _keyed(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"]).alias("row"))
    return _named(rows, directory, depth, max_bytes, "row").select("row.*", "shard")
