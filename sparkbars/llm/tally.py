"""Counts of strings met inside one task, keyed by their hashes so that each string is decoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np


def tally(found: Iterable[tuple[np.ndarray, Callable[[int], str]]], limit: int = 250_000) -> Iterator[dict[str, int]]:
    """Strings and how often they were met, given out whenever ``limit`` different ones have come together.

    ``found`` yields hashes of strings and a function that returns the string behind the i-th of them. A string may come
    in several of the results, so they are partial counts.
    """
    names: dict[int, str] = {}
    counts: dict[int, int] = {}
    for hashes, name in found:
        keys, first, seen = np.unique(hashes, return_index=True, return_counts=True)
        for key, at, n in zip(keys.tolist(), first.tolist(), seen.tolist()):
            if key in counts:
                counts[key] += n
            else:
                counts[key], names[key] = n, name(at)
        if len(counts) >= limit:
            yield {names[key]: n for key, n in counts.items()}
            names, counts = {}, {}
    if counts:
        yield {names[key]: n for key, n in counts.items()}
