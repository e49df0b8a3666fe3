"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A text column arrives as one buffer of UTF-8 bytes with offsets, so words are
found and hashed for many rows at once, without a Python object per word. The
functions work on slices of about ``CHUNK_BYTES``, which bounds their memory by
that size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = _RANDOM.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true outside the given inclusive byte ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Words end at ASCII white space only.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of some rows: row ``i`` owns words ``bounds[i]:bounds[i + 1]`` and its bytes begin at ``offsets[i]``."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of about ``limit`` bytes; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``range_hashes`` takes substrings out of it."""
    powers, _ = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=total[1:])
    return total


def range_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal ranges have equal hashes wherever they stand."""
    _, inverse = _powers(1 << max(20, int(len(total) - 1).bit_length()))
    return mix((total[ends] - total[starts]) * inverse[starts])


def split_words(column: pa.Array, in_word: np.ndarray | Callable[[np.ndarray], np.ndarray], limit: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of each row after lower-casing A-Z; ``in_word`` is a table of bytes, or a function of all bytes where their neighbours matter."""
    for first_row, raw, offsets in text_chunks(column, limit):
        data = LOWER[raw]
        inside = in_word(data) if callable(in_word) else in_word[data]
        filled = offsets[1:] > offsets[:-1]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[offsets[:-1][filled]] = False
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[offsets[1:][filled] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        hashes = range_hashes(prefix_hashes(data), starts, ends)
        yield Words(first_row, data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and each row's bounds in them.

    A row of fewer words, but not none, has its whole sequence as one shingle.
    """
    sizes = np.diff(words.bounds)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    padded = np.concatenate([words.hashes, np.zeros(n, dtype=np.uint64)])
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(n):
        out += padded[first + k] * _ORDER[k % len(_ORDER)]
    for row in np.flatnonzero((sizes > 0) & (sizes < n)):
        own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        out[bounds[row]] = np.sum(own * _ORDER[: len(own)], dtype=np.uint64) + np.uint64(len(own))
    return mix(out), bounds


def sequence_hashes(words: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each of the places ``first`` on; ``words`` are the hashes of one text's words."""
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(3) + words[first + k])
    return out


def shingle_sets(column: pa.Array, in_word: np.ndarray, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    out: list[np.ndarray] = []
    for words in split_words(column, in_word):
        hashes, bounds = shingle_hashes(words, n)
        out += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return out
