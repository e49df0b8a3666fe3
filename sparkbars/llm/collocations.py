"""Phrases whose words stand together more often than chance, mined shard by shard (SON) and then counted exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.filters import shared_filter
from sparkbars.llm.staging import staged
from sparkbars.llm.tally import tally
from sparkbars.llm.words import Words, byte_class, mix, split_words

#: Pieces end at these characters; phrases never reach across.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_ENDS = ~byte_class(*[(ord(c), ord(c)) for c in PIECE_ENDS])
_IN_WORD = byte_class((0x20, 0x20), (0x09, 0x0D)) & ~_ENDS
#: Bits of the filter of locally frequent phrases; its size is fixed, whatever the corpus's size.
FILTER_BITS = 28
#: Places marked in the filter for each phrase. With one alone, the share of rare phrases that pass by chance would grow with the corpus.
PLACES = 3
#: Shards of the corpus. More of them lower the support at which each is mined, and so let more phrases pass that are rare overall.
SHARDS = 5
#: Tasks per core of the exact count. Each gives out one partial count per phrase, so their number must not grow with the corpus.
TASKS_PER_CORE = 3
#: UTF-8 bytes of text per block; what a task holds of a shard comes from about so much text.
BLOCK_BYTES = 4 << 20
#: Phrases gathered in a task before they are counted.
BUFFERED = 3_000_000


def _phrases(words: Words, seeds: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(first word, hash, n) of all runs of n = 1 to ``longest`` words within pieces; ``seeds`` part the rows by language."""
    total = len(words.starts)
    if not total:
        return
    ends_before = np.concatenate([[0], np.cumsum(_ENDS[words.data], dtype=np.int64)])
    opens = np.zeros(total + 1, dtype=bool)
    opens[words.bounds] = True
    opens[1:-1] |= ends_before[words.starts[1:]] != ends_before[words.starts[:-1]]
    pieces = np.flatnonzero(opens)
    room = np.repeat(pieces[1:], np.diff(pieces)) - np.arange(total)
    first = np.arange(total)
    value = mix(words.hashes ^ np.repeat(seeds, np.diff(words.bounds)))
    for n in range(1, longest + 1):
        if n > 1:
            stays = room[first] >= n
            first = first[stays]
            value = mix(value[stays] * np.uint64(3) + words.hashes[first + n - 1])
        yield first, value, n


def _seeds(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("lang_key").to_numpy(zero_copy_only=False).view(np.uint64)


def _local_counts(shards: int, block_bits: int, support: int):
    """Counts of each task's phrases, capped at ``support``, as one row of packed arrays per shard and range of hashes.

    A range is named by the leading ``block_bits`` of the hash, and the next 32 bits tell its phrases apart. Phrases that
    agree in both only look more frequent.
    """
    count_type = np.min_scalar_type(support)

    def packed(shard: int, values: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(values) >> np.uint64(32 - block_bits), return_counts=True)
        blocks, at = np.unique(keys >> np.uint64(32), return_index=True)
        low, seen = keys.astype("<u4"), np.minimum(counts, support).astype(count_type)
        cuts = [*at.tolist(), len(keys)]
        parts = list(zip(cuts[:-1], cuts[1:]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([shard] * len(blocks), pa.int32()),
                pa.array(blocks.astype(np.int32)),
                pa.array([low[a:b].tobytes() for a, b in parts], pa.binary()),
                pa.array([seen[a:b].tobytes() for a, b in parts], pa.binary()),
            ],
            names=["shard", "block", "phrases", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values: list[np.ndarray] = []
        shard = 0
        for batch in batches:
            seeds = _seeds(batch)
            shard = batch.column("part")[0].as_py() % shards if len(batch) else shard
            for words in split_words(batch.column("text"), _IN_WORD):
                rows = len(words.bounds) - 1
                values += [value for _, value, _ in _phrases(words, seeds[words.first_row : words.first_row + rows], 5)]
                if sum(map(len, values)) >= BUFFERED:
                    yield packed(shard, values)
                    values = []
        if values:
            yield packed(shard, values)

    return count


def _summed(table: pa.Table, count_type: np.dtype, unseen: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases of a block and their summed counts, each count taken ``unseen`` lower."""
    keys = np.concatenate([np.frombuffer(x, "<u4") for x in table.column("phrases").to_pylist()])
    counts = np.concatenate([np.frombuffer(x, count_type) for x in table.column("counts").to_pylist()])
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[at], np.add.reduceat(counts[order].astype(np.int64) - unseen, at) if len(at) else np.zeros(0, dtype=np.int64)


def _frequent(least: int, support: int):
    """The phrases that one shard holds at least ``least`` times, with their counts."""
    count_type = np.min_scalar_type(support)

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = _summed(table, count_type)
        often = counts >= least
        found, seen = keys[often], np.minimum(counts[often], support).astype(count_type)
        return pa.table(
            {
                "block": pa.array([table.column("block")[0].as_py()], pa.int32()),
                "phrases": pa.array([found.tobytes()], pa.binary()),
                "counts": pa.array([seen.tobytes()], pa.binary()),
            }
        )

    return merge


def _place(keys: np.ndarray, k: int, key_bits: int) -> np.ndarray:
    """The ``k``-th of the places in the filter that are marked for a phrase; it passes if all of them are."""
    if k == 0:
        return keys >> np.uint64(key_bits - FILTER_BITS)
    spread = mix(keys)
    return spread >> np.uint64(64 - FILTER_BITS) if k == 1 else spread & np.uint64((1 << FILTER_BITS) - 1)


def _marks(shards: int, least: int, block_bits: int, support: int):
    """Filter cells of the phrases that can reach ``support`` in all shards together.

    A shard that doesn't report a phrase holds it ``least - 1`` times at most.
    """
    count_type = np.min_scalar_type(support)

    def merge(table: pa.Table) -> pa.Table:
        keys, above = _summed(table, count_type, least - 1)
        found = keys[above + shards * (least - 1) >= support].astype(np.uint64)
        block = np.uint64(table.column("block")[0].as_py())
        found |= block << np.uint64(32)
        slots = np.concatenate([_place(found, k, 32 + block_bits) for k in range(PLACES)])
        slots.sort()
        cells, at = np.unique(slots >> np.uint64(6), return_index=True)
        bits = np.uint64(1) << (slots & np.uint64(63))
        merged = np.bitwise_or.reduceat(bits, at) if len(at) else bits
        return pa.table({"cell": pa.array(cells.view(np.int64)), "bits": pa.array(merged.view(np.int64))})

    return merge


def _passing(values: np.ndarray, bits: np.ndarray, block_bits: int) -> np.ndarray:
    """Positions of the phrase hashes that pass the filter."""
    left = np.arange(len(values))
    keys = values >> np.uint64(32 - block_bits)
    # most hashes fail at the first place, so the others are worked out for few
    for k in range(PLACES):
        slot = _place(keys, k, 32 + block_bits)
        hit = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        left, keys = left[hit], keys[hit]
    return left


def _exact_counts(filters: Broadcast, block_bits: int):
    """Counts of all phrases that pass the filter, and of all words under a null phrase, per language."""

    def name(words: Words, first: np.ndarray, sizes: np.ndarray, langs: list[str]) -> Callable[[int], str]:
        def text(i: int) -> str:
            last = first[i] + sizes[i] - 1
            lang = langs[words.first_row + int(np.searchsorted(words.bounds, first[i], "right")) - 1]
            return lang + "\n" + b" ".join(words.data[words.starts[first[i]] : words.ends[last]].tobytes().split()).decode()

        return text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes: dict[str, int] = {}
        bits = filters.value

        def passed():
            for batch in batches:
                langs, seeds = batch.column("lang").to_pylist(), _seeds(batch)
                for words in split_words(batch.column("text"), _IN_WORD, 1 << 20):
                    rows = slice(words.first_row, words.first_row + len(words.bounds) - 1)
                    for lang, n in zip(langs[rows], np.diff(words.bounds).tolist()):
                        sizes[lang] = sizes.get(lang, 0) + n
                    found = []
                    for first, value, n in _phrases(words, seeds[rows], 5):
                        hit = _passing(value, bits, block_bits)
                        found.append((first[hit], value[hit], np.full(len(hit), n)))
                    if found:
                        first, value, n = (np.concatenate(x) for x in zip(*found))
                        yield value, name(words, first, n, langs)

        for counts in tally(passed()):
            langs, phrases = zip(*(key.split("\n", 1) for key in counts))
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(phrases), pa.array(list(counts.values()))], names=["lang", "phrase", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sizes), pa.string()), pa.nulls(len(sizes), pa.string()), pa.array(list(sizes.values()), pa.int64())], names=["lang", "phrase", "n"]
        )

    return scan


def frequent_phrases(docs: DataFrame, *, support: int = 100) -> DataFrame:
    """(lang, phrase, n): every phrase of 1 to 5 words that a language holds ``support`` times, and its word count under a null phrase.

    The documents are dealt to ``SHARDS`` shards. A phrase with that many occurrences has at least its
    share of them, ``support`` divided by the number of shards, in one of the shards, however uneven these are. Each shard is mined completely at that
    lower support, spread over ranges of hashes so that a task's memory doesn't grow with the corpus. The
    locally frequent phrases that can reach ``support`` in all shards together mark a filter of fixed size, and a second scan
    counts whatever passes it.
    """
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + volume // BLOCK_BYTES
    shards = min(blocks, SHARDS)
    block_bits = min(24, (-(-blocks // shards) - 1).bit_length())
    keyed = docs.select("text", "lang", F.xxhash64("lang").alias("lang_key"), F.spark_partition_id().alias("part"))
    local = keyed.mapInArrow(_local_counts(shards, block_bits, support), "shard int, block int, phrases binary, counts binary")
    least = -(-support // shards)
    frequent = local.groupBy("shard", "block").applyInArrow(_frequent(least, support), "block int, phrases binary, counts binary")
    marks = frequent.groupBy("block").applyInArrow(_marks(shards, least, block_bits, support), "cell long, bits long")
    filters = shared_filter(marks, 1 << (FILTER_BITS - 6))
    tasks = TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    counted = keyed.coalesce(tasks).mapInArrow(_exact_counts(filters, block_bits), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= support))


def collocations(docs: DataFrame, *, support: int = 100, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    ``docs`` needs ``text`` and ``lang``; a null language is ``und`` and a null text is empty. Texts are lower-cased in A-Z and cut into pieces at
    ``PIECE_ENDS``; words are parted by blanks and tabs. A phrase of 2 to 5 words counts with ``a`` occurrences, at least
    ``support``. Cut in two, its parts occur ``l`` and ``r`` times, and its score is 1000 * a * n / (l * r), rounded down, with
    the language's ``n`` words. The weakest cut decides, the first of equal ones. A phrase that never occurs outside one longer phrase is left out.

    Returns ``lang``, ``rank`` (from 1, by score, then ``a``, then the phrase's bytes), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = staged(frequent_phrases(docs, support=support), "phrases")
    known = counted.where("phrase IS NOT NULL")
    phrases = known.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    def part(start: str, size: str) -> str:
        return f"array_join(slice(words, {start}, {size}), ' ')"

    longer = phrases.where("size(words) > 2").select(
        "lang", F.explode(F.array(F.expr(part("1", "size(words) - 1")), F.expr(part("2", "size(words) - 1")))).alias("phrase"), F.col("n").alias("inside")
    )
    inside = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    alone = phrases.join(inside, ["lang", "phrase"], "left").where("inside IS NULL OR inside < n").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(part("1", "k")).alias("head"), F.expr(part("k + 1", "size(words) - k")).alias("tail")
    )
    whole = counted.where("phrase IS NULL").select("lang", F.col("n").cast("decimal(38,0)").alias("n"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .join(whole, "lang")
        .withColumn("score", F.expr("(cast(a AS decimal(20,0)) * 1000 * n) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))"))
    )
    best = scored.groupBy("lang", "phrase", "a", F.col("n").cast("long").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # the best of each language are found among the best of 64 parts, so no task ranks a whole language
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = rows.withColumn("rank", share).where(F.col("rank") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
