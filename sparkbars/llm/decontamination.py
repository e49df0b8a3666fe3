"""Benchmark passages in training documents, found by a prefix-filtered join of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged
from sparkbars.llm.words import ALPHANUMERIC, Words, split_words

#: Bits of the filter of benchmark shingles; its size is fixed, whatever the benchmark's size.
FILTER_BITS = 1 << 24


def _word_list(words: Words, first: int, last: int) -> list[str]:
    return [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[first:last], words.ends[first:last])]


def _run_hashes(words: Words, n: int) -> np.ndarray:
    """For each word the hash of the ``n`` words that start there, whether or not the text ends before."""
    padded = np.concatenate([words.hashes, np.zeros(n, dtype=np.uint64)])
    out = np.full(len(words.hashes), n, dtype=np.uint64)
    for k in range(n):
        out = (out ^ padded[k : k + len(out)]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return out


def _windows(window: int, shingle: int):
    """One row per run of ``window`` words of an item, or for the whole of a shorter item, with filter slots."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item_id").to_pylist()
            for words in split_words(batch.column("text"), ALPHANUMERIC):
                rows = []
                for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    if a == b:
                        continue
                    n = min(shingle, int(b - a))
                    slots = _run_hashes(words, n) % np.uint64(FILTER_BITS)
                    own, width = _word_list(words, a, b), min(window, int(b - a))
                    for k in range(len(own) - width + 1):
                        rows.append((items[words.first_row + row], own[k : k + width], slots[a + k : a + k + width - n + 1].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], batch.column("item_id").type),
                        pa.array([r[1] for r in rows], pa.list_(pa.string())),
                        pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                    ],
                    names=["item_id", "words", "slots"],
                )

    return cut


def _candidates(bits: np.ndarray, shingles: list[int], least: int):
    """Word counts of each document, and its runs of at least ``least`` words whose shingles all pass the filter."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.list_(pa.string()))]))
        for batch in batches:
            for words in split_words(batch.column("text"), ALPHANUMERIC):
                total = len(words.hashes)
                left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(total)
                runs: list[list[dict]] = [[] for _ in range(len(words.bounds) - 1)]
                for n in shingles:
                    slots = _run_hashes(words, n) % np.uint64(FILTER_BITS)
                    passed = (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 & (left >= n)
                    cuts = np.concatenate([[0], passed, [0]]).astype(np.int8)
                    # a shingle that starts a row never continues the run of the row before
                    first = np.zeros(total + 1, dtype=bool)
                    first[words.bounds[:-1]] = True
                    opens = np.flatnonzero((cuts[1:-1] == 1) & ((cuts[:-2] == 0) | first[:-1]))
                    closes = np.flatnonzero((cuts[1:-1] == 1) & ((cuts[2:] == 0) | first[1:])) + n
                    wide = closes - opens >= (least if n == max(shingles) else n)
                    rows = np.searchsorted(words.bounds, opens[wide], "right") - 1
                    for row, a, b in zip(rows, opens[wide], closes[wide]):
                        runs[row].append({"start": int(a - words.bounds[row]), "words": _word_list(words, a, b)})
                own = batch.slice(words.first_row, len(runs))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("text_key"), pa.array(np.diff(words.bounds)), pa.array(runs, kind)],
                    names=["doc_id", "text_key", "n_words", "runs"],
                )

    return scan


def _shingles(words: str, n: str) -> str:
    return f"transform(sequence(1, size({words}) - {n} + 1), i -> struct(i AS place, array_join(slice({words}, i, {n}), ' ') AS shingle))"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, shingle: int = 3) -> DataFrame:
    """Count the words of each document that belong to a passage of a benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are ignored. Words
    are runs of ASCII letters and digits and of all characters beyond ASCII, lower-cased in A-Z. A passage is any ``window``
    consecutive words of an item, or the whole of a shorter item.

    One scan keeps the stretches of text whose shingles all pass a fixed-size filter of benchmark
    shingles. Of each passage only the shingle that is rarest in those stretches is joined;
    its offset gives the place where the passage must start and end, and the words there are compared.

    Returns one row per input row: ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``n_hit``, ``n_items``
    (items with a passage in the text), ``items`` (their ids as sorted strings) and ``contaminated``. A null text has
    no words; items without words or without an id name no item, but the latter's passages still count as hits.
    """
    passages = staged(
        benchmark.select("item_id", "text").mapInArrow(
            _windows(window, shingle),
            f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, words array<string>, slots array<long>",
        ),
        "passages",
    )
    sizes = sorted(r[0] for r in passages.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect())
    least = passages.where(F.size("words") >= shingle).agg(F.min(F.size("words"))).first()[0] or max(sizes, default=shingle)
    marked = passages.select(F.explode("slots").alias("slot")).groupBy(F.expr("slot div 64").alias("cell"))
    cells = marked.agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, dtype="<i8")
    bits[cells["cell"].to_numpy(dtype=np.int64)] = cells["bits"].to_numpy(dtype=np.int64)

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = staged(
        keyed.mapInArrow(
            _candidates(bits.view(np.uint8), sizes, least),
            f"doc_id {id_type}, text_key long, n_words long, runs array<struct<start: long, words: array<string>>>",
        ),
        "benchmark-candidates",
    )
    runs = scanned.select("doc_id", "text_key", F.explode("runs").alias("run")).select("doc_id", "text_key", "run.*").distinct()
    places = None
    for n in sizes:
        own = runs.where(f"size(words) >= {n}").select(
            "doc_id", "text_key", "start", F.lit(n).alias("n"), "words", F.explode(F.expr(_shingles("words", str(n)))).alias("s")
        )
        places = own if places is None else places.unionByName(own)
    if places is None:
        places = runs.select("*", F.lit(0).alias("n"), F.lit(None).cast("struct<place: int, shingle: string>").alias("s")).limit(0)
    places = places.select(
        "doc_id",
        "text_key",
        "n",
        F.col("s.shingle").alias("shingle"),
        (F.col("start") + F.col("s.place") - 1).alias("at"),
        F.least("s.place", F.lit(window)).alias("here"),
        F.expr(f"slice(words, greatest(s.place - {window - 1}, 1), least(s.place, {window}) + {window - 1})").alias("near"),
    )
    rarity = places.groupBy("n", "shingle").agg(F.count("*").alias("seen"))
    keys = (
        passages.select("words")
        .distinct()
        .withColumn("n", F.least(F.size("words"), F.lit(shingle)))
        .withColumn("s", F.explode(F.expr(_shingles("words", "n"))))
        .select("words", "n", F.col("s.shingle").alias("shingle"), (F.col("s.place") - 1).alias("offset"))
        .join(rarity, ["n", "shingle"], "left")
        .groupBy("words", "n")
        .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "offset", "shingle")).alias("key"))
        .where("key.seen > 0")
        .select("words", "n", "key.shingle", "key.offset")
    )
    found = staged(
        places.join(keys, ["n", "shingle"])
        .where("here > offset AND slice(near, here - offset, size(words)) = words")
        .select("doc_id", "text_key", (F.col("at") - F.col("offset")).alias("first"), "words")
        .distinct(),
        "benchmark-hits",
    )
    hit = (
        found.select("doc_id", "text_key", F.explode(F.expr("sequence(first, first + size(words) - 1)")).alias("at"))
        .distinct()
        .groupBy("doc_id", "text_key")
        .agg(F.count("*").alias("n_hit"))
    )
    named = (
        found.select("doc_id", "text_key", "words")
        .distinct()
        .join(passages.select("words", F.col("item_id").cast("string").alias("item")).distinct(), "words")
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    out = scanned.select("doc_id", "text_key", "n_words").alias("d")
    for name, side in (("h", hit), ("i", named)):
        same = F.col("d.doc_id").eqNullSafe(F.col(f"{name}.doc_id")) & (F.col("d.text_key") == F.col(f"{name}.text_key"))
        out = out.join(side.alias(name), same, "left")
    items = F.coalesce("i.items", F.array().cast("array<string>"))
    return out.select(
        "d.doc_id",
        "d.text_key",
        "d.n_words",
        F.coalesce("h.n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("items"),
        F.col("h.n_hit").isNotNull().alias("contaminated"),
    )
