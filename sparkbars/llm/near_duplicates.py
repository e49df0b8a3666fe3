"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.components import connected_components
from sparkbars.llm.staging import staged
from sparkbars.llm.words import NOT_SPACE, mix, shingle_hashes, shingle_sets, split_words

#: Members of one bucket that a task holds at once while other texts are compared with them.
BLOCK_ROWS = 256


def _band_hashes(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """(texts, bands): each band's hash of ``rows`` universal hash minima over a text's shingles."""
    random = np.random.default_rng(7)
    scale = random.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), bands), dtype=np.uint64)
    for band in range(bands):
        total = np.full(len(starts), band + 1, dtype=np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat(values * scale[k] + shift[k], starts)
            total = mix(total ^ least.astype(np.uint64)) + np.uint64(k)
        out[:, band] = total
    return out


def _sketcher(shingle: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), NOT_SPACE):
                hashes, bounds = shingle_hashes(words, shingle)
                size = len(bounds) - 1
                counts, keys = np.zeros(size, dtype=np.int64), np.zeros((2, size), dtype=np.uint64)
                for row in np.flatnonzero(np.diff(bounds)):
                    own = np.unique(hashes[bounds[row] : bounds[row + 1]])
                    counts[row] = len(own)
                    keys[0, row] = np.sum(mix(own), dtype=np.uint64)
                    keys[1, row] = np.sum(mix(own ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
                filled = counts > 0
                made = _band_hashes(hashes, bounds[:-1][filled], bands, rows) if filled.any() else np.empty(0, np.uint64)
                ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                own = batch.slice(words.first_row, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc_id"),
                        own.column("text_key"),
                        pa.array(counts),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(made.reshape(-1).view(np.int64))),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"],
                )

    return sketch


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)) if len(a) else 0


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = _shared(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def _head_confirmer(shingle: int, percent: int):
    """Rows come sorted by group with the group's head first; each member is compared with that head."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, head_set = None, None
        for batch in batches:
            found = []
            sets = shingle_sets(batch.column("text"), NOT_SPACE, shingle)
            for a, b, own in zip(batch.column("head").to_pylist(), batch.column("node").to_pylist(), sets):
                if a == b:
                    head, head_set = a, own
                elif a == head and _alike(head_set, own, percent):
                    found.append((a, b))
            yield _pairs(found)

    return confirm


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"]
    )


def _block_confirmer(shingle: int, percent: int):
    """Rows come sorted by block, its members first and then the texts to compare with each of them.

    A pair that meets in several buckets is compared in the first of its bands only, without bands in each, and a
    text that is linked with one member of a component skips the others.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, []
        for batch in batches:
            found = []
            sets = shingle_sets(batch.column("text"), NOT_SPACE, shingle)
            columns = [batch.column(c).to_pylist() for c in ("bucket", "part", "probe", "root", "bands")]
            for bucket, part, probe, root, bands, own in zip(*columns, sets):
                if (bucket, part) != block:
                    block, members = (bucket, part), []
                bands = np.array(bands, dtype=np.int64)
                if not probe:
                    members.append((root, bands, own))
                    continue
                linked = {root}
                for other, other_bands, other_set in members:
                    if other not in linked and (not len(bands) or bands[np.argmax(bands == other_bands)] == bucket):
                        if _alike(own, other_set, percent):
                            linked.add(other)
                            found.append((root, other))
            yield _pairs(list(set(found)))

    return confirm


def link_alike(
    in_bucket: DataFrame, texts_of: Callable[[DataFrame], DataFrame], more_links: DataFrame | None, *, shingle: int, percent: int
) -> DataFrame:
    """(node, root) for the nodes that are linked with a smaller one, over any number of links.

    ``in_bucket`` has distinct (node, bucket) rows. ``texts_of`` takes the nodes that share a bucket with others and returns their
    ``node``, ``text`` and ``bands``, the buckets in order or nothing. Nodes of one bucket are linked if their shingle sets are alike.

    Each bucket's members are first compared with the smallest one. Where a bucket still holds several components, its other members
    are compared with all of it in blocks. So no link within a bucket is lost, and no bucket is gathered in one task.
    """
    heads = in_bucket.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("size")).where("size > 1")
    buckets = staged(in_bucket.join(heads, "bucket"), "buckets")
    texts = staged(texts_of(buckets.select("node").distinct()), "texts")

    pairs = buckets.where("head <> node").select("head", "node").distinct()
    parts = pairs.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    members = pairs.join(parts, "head").select("head", F.expr("pmod(xxhash64(node), parts)").alias("part"), "node")
    requests = members.unionByName(members.select("head", "part", F.col("head").alias("node")).distinct())
    close = (
        requests.join(texts, "node")
        .select("head", "part", "node", "text")
        .repartition("head", "part")
        .sortWithinPartitions("head", "part", F.col("node") != F.col("head"))
        .mapInArrow(_head_confirmer(shingle, percent), "a long, b long")
    )
    first = connected_components(close if more_links is None else close.unionByName(more_links))

    rooted = buckets.where("size > 2").join(first, "node", "left").withColumn("root", F.coalesce("root", "node"))
    head_roots = rooted.where("node = head").select("bucket", F.col("root").alias("head_root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    open_rows = (
        rooted.join(mixed.select("bucket"), "bucket")
        .join(head_roots, "bucket")
        .withColumn("parts", F.ceil(F.col("size") / BLOCK_ROWS))
    )
    part = F.expr("pmod(xxhash64(node), parts)").alias("part")
    held = open_rows.select("bucket", part, "node", "root", F.lit(False).alias("probe"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    probes = open_rows.where("root <> head_root").select("bucket", every_part, "node", "root", F.lit(True).alias("probe"))
    rest = (
        held.unionByName(probes)
        .join(texts, "node")
        .select("bucket", "part", "probe", "root", "bands", "text")
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part", "probe")
        .mapInArrow(_block_confirmer(shingle, percent), "a long, b long")
    )
    second = connected_components(rest).toDF("root", "top")
    return (
        first.join(second, "root", "left")
        .select("node", F.coalesce("top", "root").alias("root"))
        .unionByName(second.toDF("node", "root").join(first, "node", "left_anti"))
    )


def near_duplicates(
    docs: DataFrame, *, shingle: int = 5, percent: int = 80, bands: int = 24, rows: int = 4
) -> DataFrame:
    """Link documents whose sets of word shingles overlap, and name each linked group.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are runs
    without ASCII white space, lower-cased in A-Z. Two documents are linked if their
    distinct ``shingle``-word shingles satisfy ``100 * |A and B| >= percent * |A or B|``.

    Texts with the same set become one node. Bands of ``rows`` minima propose candidates: at a similarity
    ``s`` a pair is missed with probability ``(1 - s**rows)**bands``, 3e-6 at 0.8. ``link_alike`` confirms them.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable over links) and ``kept`` (true for that document). A text that is null or
    has no words has no shingles and stands alone. Rows that repeat a ``doc_id`` are the
    same document and share its links. A row without ``doc_id`` has no component and is kept.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketches = staged(
        keyed.mapInArrow(
            _sketcher(shingle, bands, rows),
            "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "sketches",
    )
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    least = usable.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_key", "bands")).alias("s"))
    sets = staged(least.select("set_a", "set_b", F.col("s.doc_id").alias("node"), "s.text_key", "s.bands"), "sets")

    owners = usable.join(sets.select("set_a", "set_b", "node"), ["set_a", "set_b"]).select("doc_id", "node")
    split = owners.groupBy("doc_id").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    same_id = owners.join(split.select("doc_id"), "doc_id").toDF("a", "b")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = nodes.join(sets, "node").select("node", "text_key", "bands")
        named = keyed.withColumnRenamed("doc_id", "node")
        return named.join(wanted, ["node", "text_key"]).dropDuplicates(["node", "text_key"])

    in_bucket = sets.select("node", F.explode("bands").alias("bucket"))
    linked = link_alike(in_bucket, texts_of, same_id, shingle=shingle, percent=percent)
    roots = sets.join(linked, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    return (
        sketches.join(roots, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
