"""Long byte strings that occur more than once in a corpus, by prefix-free parsing.

A rolling hash picks trigger positions from the content alone. Every string of ``length`` bytes belongs to the
trigger with the smallest hash inside it, so equal strings have equal triggers at equal offsets. The trigger
positions parse a text into phrases: runs of starts that share a trigger. Equal phrases
form one dictionary entry, and a text that occurs often costs one entry and its counts.

Only entries that share a trigger with a different entry are taken apart into single starts. For these
it is enough to know which suffixes agree in their first ``length`` bytes, not their full
order, so they are grouped by a hash of these bytes instead of being sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged
from sparkbars.llm.words import mix, prefix_hashes, range_hashes, text_chunks

#: Bytes under the rolling hash. Only strings that share as many are ever compared.
TRIGGER_BYTES = 100
#: Starts that are compared by what their strings have in common before they are compared one by one.
BLOCK_STARTS = 16


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the index of the first smallest of ``width`` values from there on."""
    least, at, reach = values, np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.minimum(least[step:], least[:-step])
        reach += step
    return at


def _parser(length: int):
    """One row per phrase: its first and last start, the trigger's place and hash, and the hash of all bytes its strings cover."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_chunks(batch.column("text")):
                if len(data) < length:
                    continue
                total = prefix_hashes(data)
                places = np.arange(len(data) - TRIGGER_BYTES + 1)
                triggers = range_hashes(total, places, places + TRIGGER_BYTES)
                at = _least_in_window(triggers, length - TRIGGER_BYTES + 1)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
                inside = places[: len(at)] + length <= offsets[1:][row]
                starts = np.flatnonzero(inside)
                if not len(starts):
                    continue
                cut = np.flatnonzero((np.diff(at[starts]) != 0) | (np.diff(row[starts]) != 0)) + 1
                lo, hi = starts[np.concatenate([[0], cut])], starts[np.concatenate([cut, [len(starts)]]) - 1]
                phrase = mix(range_hashes(total, lo, hi + length) + (at[lo] - lo).astype(np.uint64))
                own = batch.select(["doc_id", "text_key"]).take(pa.array(first_row + row[lo]))
                base = offsets[:-1][row[lo]]
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc_id"),
                        own.column("text_key"),
                        pa.array((lo - base).astype(np.int32)),
                        pa.array((hi - base).astype(np.int32)),
                        pa.array((at[lo] - base).astype(np.int32)),
                        pa.array(triggers[at[lo]].view(np.int64)),
                        pa.array(phrase.view(np.int64)),
                    ],
                    names=["doc_id", "text_key", "lo", "hi", "at", "trigger", "phrase"],
                )

    return parse


def _blocks(length: int, size: int):
    """Cut the ranges ``open`` into blocks of ``size`` starts, counted back from the trigger.

    One row per block: its range, the trigger's place and hash, and the hash of the bytes that all strings
    of a whole block have in common. With ``size`` 1 these are the strings themselves.
    """
    columns = ("lo", "hi", "at", "trigger")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("open").to_pylist()
            named = batch.select(["doc_id", "text_key"])
            for first_row, data, offsets in text_chunks(batch.column("text")):
                own = [(k, *(r[c] for c in columns)) for k in range(len(offsets) - 1) for r in ranges[first_row + k]]
                if not own:
                    continue
                total = prefix_hashes(data)
                row, lo, hi, at, trigger = np.array(own, dtype=np.int64).T
                nearest, farthest = (at - hi) // size, (at - lo) // size
                counts = farthest - nearest + 1
                back = np.repeat(nearest - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
                row, lo, hi, at, trigger = (np.repeat(x, counts) for x in (row, lo, hi, at, trigger))
                start = offsets[row] + at - back * size
                common = range_hashes(total, start, start + length - size + 1) + back.astype(np.uint64)
                refs = named.take(pa.array(first_row + row))
                yield pa.RecordBatch.from_arrays(
                    [
                        refs.column("doc_id"),
                        refs.column("text_key"),
                        pa.array(np.maximum(lo, at - back * size - size + 1).astype(np.int32)),
                        pa.array(np.minimum(hi, at - back * size).astype(np.int32)),
                        pa.array(at.astype(np.int32)),
                        pa.array(trigger),
                        pa.array(common.view(np.int64)),
                    ],
                    names=["doc_id", "text_key", "lo", "hi", "at", "trigger", "common"],
                )

    return spread


def _cutter(length: int):
    """Merge repeated starts into spans and hash what is left of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                data, spans = text.encode(), []
                for lo, hi in sorted((r["lo"], r["hi"] + length) for r in ranges):
                    if spans and lo <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], hi)
                    else:
                        spans.append({"start": lo, "stop": hi})
                edges = [0, *(x for s in spans for x in (s["start"], s["stop"])), len(data)]
                kept = hashlib.sha256()
                for a, b in zip(edges[::2], edges[1::2]):
                    kept.update(data[a:b])
                out.append((spans, kept.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([s for s, _ in out], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array([h for _, h in out], pa.string()),
                ],
                names=["doc_id", "text_key", "spans", "kept_sha256"],
            )

    return cut


def repeated_passages(docs: DataFrame, *, length: int = 200) -> DataFrame:
    """Find the bytes of each text that lie in a ``length``-byte string which also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; texts are UTF-8 bytes, and strings never cross texts. The
    other start may be in the same text, and the two may overlap. Rows that repeat an id and text are separate texts.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal runs of such bytes as start and exclusive stop)
    and ``kept_sha256`` of the bytes outside them. A null text counts as empty; texts under ``length`` bytes have no spans.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ref = f"doc_id {id_type}, text_key long"
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    phrases = keyed.where(F.octet_length("text") >= length).mapInArrow(
        _parser(length), f"{ref}, lo int, hi int, at int, trigger long, phrase long"
    )
    # A text has dozens of phrases, so even a trigger that most texts share has few of all rows; both windows spill
    # and use one shuffle.
    by_trigger = Window.partitionBy("trigger")
    by_phrase = Window.partitionBy("trigger", "phrase")
    shared = staged(
        phrases.withColumn("seen", F.count("*").over(by_trigger))
        .withColumn("mixed", F.min("phrase").over(by_trigger) != F.max("phrase").over(by_trigger))
        .withColumn("copies", F.count("*").over(by_phrase))
        .withColumn("place", F.row_number().over(by_phrase.orderBy("doc_id", "text_key", "lo")))
        .where("seen > 1")
        .select("doc_id", "text_key", "lo", "hi", "at", "trigger", "copies", (F.col("mixed") & (F.col("place") == 1)).alias("entry")),
        "shared-phrases",
    )

    def same(other: str):
        return F.col("t.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (F.col("t.text_key") == F.col(f"{other}.text_key"))

    touched = shared.select("doc_id", "text_key").distinct()
    texts = staged(
        keyed.alias("t").join(touched.alias("u"), same("u"), "left_semi").dropDuplicates(["doc_id", "text_key"]), "touched-texts"
    )

    def repeated_blocks(ranges: DataFrame, size: int) -> DataFrame:
        """The blocks whose common bytes occur in another block."""
        grouped = ranges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("lo", "hi", "at", "trigger")).alias("open"))
        blocks = staged(
            texts.alias("t")
            .join(grouped.alias("o"), same("o"))
            .select("t.*", "open")
            .mapInArrow(_blocks(length, size), f"{ref}, lo int, hi int, at int, trigger long, common long"),
            "blocks",
        )
        again = blocks.groupBy("trigger", "common").agg(F.count("*").alias("n")).where("n > 1").select("trigger", "common")
        return blocks.join(again, ["trigger", "common"]).select("doc_id", "text_key", "lo", "hi", "at", "trigger")

    whole = shared.where("copies > 1").select("doc_id", "text_key", "lo", "hi")
    single = repeated_blocks(repeated_blocks(shared.where("entry"), BLOCK_STARTS), 1).select("doc_id", "text_key", "lo", "hi")
    ranges = whole.unionByName(single).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges"))
    found = texts.alias("t").join(ranges.alias("r"), same("r")).select("t.*", "ranges").mapInArrow(
        _cutter(length), f"{ref}, spans array<struct<start: int, stop: int>>, kept_sha256 string"
    )
    text = F.coalesce("text", F.lit(""))
    all_rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole")
    )
    return all_rows.alias("t").join(found.alias("f"), same("f"), "left").select(
        "t.doc_id",
        "n_bytes",
        F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>")).alias("spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
