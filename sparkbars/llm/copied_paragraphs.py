"""Paragraphs that texts share word for word or nearly so: MinHash over windows of words proposes, the words around decide.

Copied passages often stand inside other text without a line break around them. So every window of ``WINDOW`` runs of ``RUN`` words is
sketched by its smallest hash. Texts that share ``WINDOW + RUN - 1`` words in a row share a whole window and with it a
minimum, wherever the words stand. Texts meet if they also share ``SHARED`` words that begin or end with that run, which those words
always hold; so common phrases bring few texts together. From there the passage is followed word by word in both directions, over changed words too.

Of the texts that meet, each is compared with the first. Where two later ones go on alike and the first doesn't, the words around the
place at which they leave it bring them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged
from sparkbars.llm.words import NOT_SPACE, Words, mix, sequence_hashes, shingle_hashes, split_words

#: Words of a run, and runs of a window. Any 22 words in a row that two texts share are found, as a passage of 45 words with one
#: changed word has them.
RUN, WINDOW = 8, 15
SHARED = 2 * RUN - 1
#: Words beyond the outermost shared minima that are compared, and the most words that a change can replace.
MARGIN = 64


def _minima(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the ``SHARED`` words that begin or end with the smallest run of a window, the first of equal ones."""
    hashes, bounds = shingle_hashes(words, RUN)
    value = mix(hashes)
    least, width = np.arange(len(value)), 1
    while width < WINDOW and len(least):
        step = min(width, WINDOW - width)
        a, b = least[:-step], least[step:]
        least, width = np.where(value[a] <= value[b], a, b), width + step
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[: len(least)] == row[WINDOW - 1 :][: len(least)]
    found = np.unique(least[inside])
    # text that repeats itself within a window has the same minimum again and again; one in MARGIN words leads to the others
    part = (found - bounds[row[found]]) // MARGIN
    again = np.zeros(len(found), dtype=bool)
    again[1:] = (value[found[1:]] == value[found[:-1]]) & (np.diff(found) < WINDOW) & (row[found[1:]] == row[found[:-1]]) & (part[1:] == part[:-1])
    found = found[~again]
    found = np.union1d(found, found[found >= RUN - 1] - (RUN - 1))
    found = found[found + RUN - 1 < len(row)]
    found = found[row[found] == row[found + RUN - 1]]
    return found - bounds[row[found]] + words.bounds[row[found]], mix(value[found] + value[found + RUN - 1] * np.uint64(3))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words as four bytes each, and the places and hashes by which it meets others."""
    for batch in batches:
        for words in split_words(batch.column("text"), NOT_SPACE):
            size = len(words.bounds) - 1
            first, value = _minima(words)
            ends = np.searchsorted(first, words.bounds).astype(np.int32)
            row = np.searchsorted(words.bounds, first, "right") - 1
            seeds = pa.StructArray.from_arrays(
                [pa.array((first - words.bounds[row]).astype(np.int32)), pa.array(value.view(np.int64))], names=["word", "bucket"]
            )
            short = words.hashes.astype("<u4")
            own = batch.slice(words.first_row, size)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("doc"),
                    pa.array([short[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), seeds),
                ],
                names=["doc", "words", "seeds"],
            )


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from the beginning are the same."""
    done, size, total = 0, MARGIN, min(len(a), len(b))
    while done < total:
        last = min(done + size, total)
        other = np.flatnonzero(a[done:last] != b[done:last])
        if len(other):
            return done + int(other[0])
        done, size = last, size * 2
    return total


def _follow(a: np.ndarray, b: np.ndarray, shingle: int) -> list[tuple[int, int, int]]:
    """(place in a, place in b, words) of equal runs from the beginning on.

    A change may replace, add or leave out up to ``MARGIN`` words if at least as many equal ones come after it, and a whole shingle.
    """
    runs, i, j = [], 0, 0
    n = _equal_words(a, b)
    while True:
        runs.append((i, j, n))
        i, j = i + n, j + n
        near_a, near_b = (x[k : k + MARGIN + shingle].tobytes() for x, k in ((a, i), (b, j)))
        width, places = 4 * shingle, {}
        for q in range(0, len(near_b) - width + 1, 4):
            places.setdefault(near_b[q : q + width], q // 4)
        skip = None
        for p in range((len(near_a) - width) // 4 + 1):
            if skip and p >= sum(skip):
                break
            q = places.get(near_a[4 * p : 4 * p + width])
            if q is not None and (skip is None or p + q < sum(skip)):
                skip = p, q
        if skip is None:
            return runs
        i, j = i + skip[0], j + skip[1]
        n = _equal_words(a[i:], b[j:])
        if n < max(skip):
            return runs


def _alike_stretches(runs: np.ndarray, shingle: int, percent: int, least_words: int) -> list[tuple[int, int]]:
    """From each run on the longest stretch whose shingles are alike in both texts, if it has ``least_words``."""
    a, b, n = runs.T
    both = np.concatenate([[0], np.cumsum(np.maximum(n - shingle + 1, 0))]) * (100 + percent)
    opens = both[:-1] - percent * (a + b)
    closes = both[1:] - percent * (a + b + 2 * n - 2 * (shingle - 1))
    best = np.maximum.accumulate(closes[::-1])[::-1]
    last = np.searchsorted(-best, -opens, "right") - 1
    return [(int(a[x]), int(a[y] + n[y])) for x, y in enumerate(last) if y >= x and a[y] + n[y] - a[x] >= least_words]


def _copied(own: np.ndarray, other: np.ndarray, begin: int, shift: int, first: int, last: int, same: bool, shingle: int, percent: int, least_words: int):
    """Stretches of ``own`` that ``other``, the words of the kept text from ``begin`` on, has as well.

    ``shift`` is how much later the shared runs between ``first`` and ``last`` stand in ``own``. In the ``same`` text only earlier words count.
    """
    move = shift + begin
    equal = np.concatenate([[False], own[first:last] == other[first - move : last - move], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1]) + first
    found, reached = [], -1
    for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if stop - start < SHARED or start < reached:
            continue
        low = max(0, first - MARGIN)
        before = _follow(own[low:start][::-1], other[: start - move][::-1], shingle)
        after = _follow(own[start : last + MARGIN], other[start - move :], shingle)
        runs = [(start - i - n, start - move - j - n, n) for i, j, n in reversed(before) if n]
        # the run that holds the start is one, not two
        if before[0][2]:
            i, j, n = runs.pop()
            after[0] = (-n, -n, n + after[0][2])
        runs += [(start + i, start - move + j, n) for i, j, n in after]
        reached = runs[-1][0] + runs[-1][2]
        if same:
            runs = [r for r in runs if r[0] > r[1] + begin]
        if runs:
            found += _alike_stretches(np.array(runs, dtype=np.int64), shingle, percent, least_words)
    return found


def _partings(own: np.ndarray, other: np.ndarray, begin: int, shift: int, first: int, last: int, size: int) -> np.ndarray:
    """First words of the ``size`` words in a row that share ``SHARED`` words with ``other`` but aren't all in it."""
    low, high = max(0, first + SHARED - size), min(len(own), last + size - SHARED)
    if high - low < size:
        return np.zeros(0, dtype=np.int64)
    equal = np.zeros(high - low, dtype=bool)
    a, b = max(low, shift + begin), min(high, shift + begin + len(other))
    equal[a - low : b - low] = own[a:b] == other[a - shift - begin : b - shift - begin]
    same = np.concatenate([[0], np.cumsum(equal)])
    shared = np.concatenate([[0], np.cumsum(same[SHARED:] - same[:-SHARED] == SHARED)])
    meets = shared[size - SHARED + 1 :] > shared[: -(size - SHARED + 1)]
    return np.flatnonzero(meets & (same[size:] - same[:-size] < size)) + low


def _joined(spans: list[tuple[int, int, int]]) -> list[dict[str, int]]:
    """Spans of ``start``, ``stop`` and the beginning of the next word, joined where they overlap or touch."""
    joined: list[dict[str, int]] = []
    for start, stop, after in sorted(spans):
        if joined and start <= joined[-1]["after"]:
            if stop > joined[-1]["stop"]:
                joined[-1] |= {"stop": stop, "after": after}
        else:
            joined.append({"start": start, "stop": stop, "after": after})
    return joined


_SPAN = [("start", pa.int32()), ("stop", pa.int32()), ("after", pa.int32())]


def _marker(shingle: int, percent: int, least_words: int):
    """The stretches to remove from each text, in bytes, and the hashed words around the places where it leaves a kept text."""
    size = max(least_words, RUN + WINDOW - 1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), NOT_SPACE):
                rows = len(words.bounds) - 1
                own = batch.slice(words.first_row, rows)
                short, spans, partings = words.hashes.astype("<u4"), [], []
                for row in range(rows):
                    a, b = words.bounds[row], words.bounds[row + 1]
                    found, places = [], []
                    for m in own.column("matches")[row].as_py() or []:
                        other = np.frombuffer(m.pop("words"), dtype="<u4")
                        found += _copied(short[a:b], other, **m, shingle=shingle, percent=percent, least_words=least_words)
                        m.pop("same")
                        places.append(_partings(short[a:b], other, **m, size=size))
                    starts, ends = ((x[a:b] - words.offsets[row]).tolist() for x in (words.starts, words.ends)) if places else ([], [])
                    starts.append(ends[-1] if ends else 0)
                    spans.append(_joined([(starts[s], ends[e - 1], starts[e]) for s, e in found]))
                    at = np.unique(np.concatenate(places)) if places else np.zeros(0, dtype=np.int64)
                    buckets = sequence_hashes(words.hashes[a:b], at, size).view(np.int64).tolist()
                    partings.append(
                        [{"start": starts[k], "stop": ends[k + size - 1], "after": starts[k + size], "bucket": h} for k, h in zip(at.tolist(), buckets)]
                    )
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc"),
                        own.column("n_bytes"),
                        pa.array(spans, pa.list_(pa.struct(_SPAN))),
                        pa.array(partings, pa.list_(pa.struct([*_SPAN, ("bucket", pa.int64())]))),
                    ],
                    names=["doc", "n_bytes", "spans", "partings"],
                )

    return mark


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = zip(batch.column("spans").to_pylist(), batch.column("more").to_pylist())
        spans = [_joined([tuple(s.values()) for s in a + (b or [])]) if b else a for a, b in both]
        kind = pa.list_(pa.struct(_SPAN[:2]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, kind)], names=["doc_id", "n_bytes", "spans"])


def copied_paragraphs(docs: DataFrame, *, shingle: int = 5, percent: int = 80, least_words: int = 24) -> DataFrame:
    """Find paragraphs to remove so that one of each group of alike paragraphs stays.

    ``docs`` needs ``doc_id`` and ``text``. Texts that share a minimum and the words next to it meet in a bucket, and each is compared with the
    bucket's first one, by id and place, which stays. A stretch of ``least_words`` words or more goes if its runs of ``shingle`` words and
    those of the kept text satisfy ``100 * |A and B| >= percent * |A or B|``; shorter ones are common phrases and stay.
    Every sequence of ``least_words`` words (of 22, if fewer are asked for) that also stands earlier goes as well, whichever text holds it.

    Returns one row per input row: ``doc_id``, ``n_bytes`` and ``spans``, the stretches to remove as ``start`` and exclusive ``stop`` in
    UTF-8 bytes, in order. Null and empty texts have none. Rows that repeat an id and text are one document and have the same spans.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc"), "text")
    sketches = staged(
        keyed.mapInArrow(_sketch, f"doc struct<doc_id: {id_type}, text_key: bigint>, words binary, seeds array<struct<word: int, bucket: bigint>>"),
        "word-minima",
    )
    seeds = sketches.select("doc", F.explode("seeds").alias("seed")).select("seed.bucket", "doc", "seed.word")
    heads = seeds.groupBy("bucket").agg(F.min(F.struct("doc", "word")).alias("kept"), F.count("*").alias("size")).where("size > 1")
    # shared words at the same distance belong to one comparison
    pairs = staged(
        seeds.join(staged(heads.select("bucket", "kept"), "shared-minima"), "bucket")
        .where(F.struct("doc", "word") != F.col("kept"))
        .groupBy("doc", F.col("kept.doc").alias("other"), (F.col("word") - F.col("kept.word")).alias("shift"))
        .agg(F.min("word").alias("first"), (F.max("word") + SHARED).alias("last"))
        .withColumn("begin", F.greatest(F.lit(0), F.col("first") - F.col("shift") - MARGIN)),
        "passage-pairs",
    )
    others = sketches.select(F.col("doc").alias("other"), "words").join(pairs.select("other").distinct(), "other", "left_semi")
    kept_words = staged(others.dropDuplicates(["other"]), "kept-words")
    around = F.expr(f"substring(words, 4 * begin + 1, 4 * (last - shift + {MARGIN} - begin))").alias("words")
    match = F.struct("begin", "shift", "first", "last", (F.col("doc") == F.col("other")).alias("same"), around)
    matches = pairs.join(kept_words, "other").select("doc", match.alias("match")).groupBy("doc").agg(F.collect_list("match").alias("matches"))
    span = "start: int, stop: int, after: int"
    marked = staged(
        keyed.join(matches, "doc", "left")
        .select(
            "doc",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.when(F.col("matches").isNotNull(), F.col("text")).alias("text"),
            "matches",
        )
        .mapInArrow(
            _marker(shingle, percent, least_words),
            f"doc struct<doc_id: {id_type}, text_key: bigint>, n_bytes long, spans array<struct<{span}>>, partings array<struct<{span}, bucket: bigint>>",
        ),
        "marked-texts",
    )
    partings = marked.select("doc", F.inline("partings"))
    earliest = partings.groupBy("bucket").agg(F.min(F.struct("doc", "start")).alias("kept"), F.count("*").alias("size")).where("size > 1")
    more = (
        partings.join(earliest, "bucket")
        .where(F.struct("doc", "start") != F.col("kept"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "stop", "after")).alias("more"))
    )
    return (
        marked.join(more, "doc", "left")
        .select("doc.doc_id", "n_bytes", "spans", "more")
        .mapInArrow(_join_spans, f"doc_id {id_type}, n_bytes long, spans array<struct<start: int, stop: int>>")
    )
