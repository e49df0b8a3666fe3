"""Words that differ by one character, found by probing generated edits against Bloom filters of the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.filters import shared_filter
from sparkbars.llm.staging import staged
from sparkbars.llm.tally import tally
from sparkbars.llm.words import byte_class, mix, split_words

#: Letters of words: a-z, and the characters of Latin-1 from U+00C0 on, whose UTF-8 form is 0xC3 and one more byte.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], dtype=np.uint8)
#: The filters of all lengths together have this many cells of 64 bits, 32 MB, whatever the vocabulary's size.
CELLS = 1 << 22
#: Words of this length and longer ones share a filter.
LONGEST = 40
#: Characters of words whose edits are generated at a time.
CHARACTERS = 200_000

_ASCII_LETTER = ~byte_class((0x41, 0x5A), (0x61, 0x7A))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _in_word(data: np.ndarray) -> np.ndarray:
    inside = _ASCII_LETTER[data] | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return inside


def _count_words(least: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for words in split_words(batch.column("text"), _in_word, 1 << 21):
                    begins = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                    long = np.flatnonzero(begins[words.ends] - begins[words.starts] >= least)
                    starts, ends, data = words.starts[long], words.ends[long], words.data
                    yield words.hashes[long], lambda i: data[starts[i] : ends[i]].tobytes().decode()

        for counts in tally(found()):
            yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()))], names=["word", "n"])

    return scan


class _Characters:
    """The characters of some words in a row, one byte each, with the hashes by which edits are looked up."""

    def __init__(self, words: list[str]):
        encoded = [w.encode("latin-1") for w in words]
        self.data = np.frombuffer(b"".join(encoded), np.uint8)
        self.sizes = np.array([len(w) for w in encoded], dtype=np.int64)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.at = np.arange(len(self.data)) - self.first[self.word]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)[self.at]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[self.data] * self.powers)])
        self.hashes = self.sums[self.first[1:]] - self.sums[self.first[:-1]]


def _places(hashes: np.ndarray, sizes: np.ndarray, shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each hash in the filter of its length, and its four bits there."""
    h = mix(hashes)
    size = np.minimum(sizes, LONGEST)
    cells = shards[size] + (((h >> np.uint64(32)) * (shards[size + 1] - shards[size])) >> np.uint64(32))
    bits = np.zeros(len(h), dtype=np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return cells, bits


def _mark(shards: np.ndarray):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _Characters(batch.column("word").to_pylist())
            cells, bits = _places(own.hashes, own.sizes, shards)
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(bits.view(np.int64))], names=["cell", "bits"])

    return mark


def _probe(shared: Broadcast, shards: np.ndarray, least: int):
    """Edits of each word that the filters hold: one character left out, or replaced by a later one.

    Every near pair is found from one of its sides: the longer word, or the one whose character comes first.
    """

    def edits(words: list[str]) -> tuple[list[str], list[str]]:
        own = _Characters(words)
        left, right = [], []

        def keep(at: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, letter: str) -> None:
            cells, bits = _places(hashes, sizes, shards)
            for i in at[shared.value[cells] & bits == bits].tolist():
                word, k = words[own.word[i]], own.at[i]
                left.append(word)
                right.append(word[:k] + letter + word[k + 1 :])

        again = np.zeros(len(own.data), dtype=bool)
        again[1:] = (own.data[1:] == own.data[:-1]) & (own.at[1:] > 0)
        shorter = np.flatnonzero(~again & (own.sizes[own.word] > least))
        word = own.word[shorter]
        before = own.sums[shorter] - own.sums[own.first[word]]
        after = own.sums[own.first[word + 1]] - own.sums[shorter + 1]
        keep(shorter, before + after * _INVERSE, own.sizes[word] - 1, "")
        for letter in LETTERS:
            at = np.flatnonzero(own.data < letter)
            change = (_VALUES[letter] - _VALUES[own.data[at]]) * own.powers[at]
            keep(at, own.hashes[own.word[at]] + change, own.sizes[own.word[at]], chr(letter))
        return left, right

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, start, size = batch.column("word").to_pylist(), 0, 0
            for k, word in enumerate(words, 1):
                size += len(word)
                if size >= CHARACTERS or k == len(words):
                    left, right = edits(words[start:k])
                    yield pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["word", "near"])
                    start, size = k, 0

    return probe


def vocabulary(docs: DataFrame, *, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of letters, lower-cased in A-Z, with enough characters and occurrences in all texts."""
    counted = docs.select("text").mapInArrow(_count_words(least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame, *, least_length: int = 7) -> DataFrame:
    """(word, near): both directions of every pair of distinct ``words`` that differ by one inserted, deleted or replaced character.

    All words mark Bloom filters, one per length, that have a fixed size together. Generated edits that pass their
    length's filter are joined with the vocabulary, which removes the false ones.
    """
    words = words.select("word")
    sizes = dict(words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("size")).count().collect())
    room = np.array([sizes.get(k, 0) for k in range(LONGEST + 1)], dtype=float)
    shards = np.concatenate([[0], np.floor(np.cumsum(room) / max(room.sum(), 1) * (CELLS - LONGEST - 1)) + np.arange(1, LONGEST + 2)]).astype(np.uint64)
    filters = shared_filter(words.mapInArrow(_mark(shards), "cell long, bits long"), CELLS)
    proposed = words.mapInArrow(_probe(filters, shards, least_length), "word string, near string")
    pairs = staged(proposed.join(words.withColumnRenamed("word", "near"), "near", "left_semi").select("word", "near"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) of every word with a form; each step doubles the distance that is followed."""
    roots = staged(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root")
        if moved.isEmpty():
            return roots
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, *, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of a corpus with the much more frequent words they are probably misspellings of.

    ``docs`` needs ``text``; a null text has no words. Words are runs of ASCII letters and of U+00C0 to U+00FF, lower-cased
    in A-Z, with at least ``least_length`` characters and ``least_count`` occurrences. A word's form is the most frequent word
    that differs by one character, the first in code-point order of equal ones, if it is at least ``times`` as frequent.

    Returns one row per word: ``word``, ``form`` (null if none), ``root`` (the last word that forms lead to; the word itself
    if it has none), ``n``, ``n_near`` (words that differ by one character) and ``form_n``.
    """
    words = staged(vocabulary(docs, least_length=least_length, least_count=least_count), "vocabulary")
    near = near_words(words, least_length=least_length).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= F.lit(times) * F.col("n")
    grouped = staged(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spellings",
    )
    roots = _roots(grouped.where("form IS NOT NULL"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
