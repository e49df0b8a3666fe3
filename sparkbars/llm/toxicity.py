"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Text is folded first: case, look-alike letters and digits that stand for letters. The
lexicon holds word beginnings, so inflected and compounded forms match as well. An
Aho-Corasick automaton finds all of them in one pass over a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "ј": "j",
    "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "υ": "u", "ν": "v", "κ": "k", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}

#: Harmless phrases that begin with a lexicon entry; the longer match wins and weighs nothing.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "stupid simple")

STEM_LENGTHS = (4, 5, 6, 7, 8)


@lru_cache(maxsize=1)
def _fold_table() -> dict[int, str]:
    marks = {c: " " for c in range(128) if not chr(c).isalnum()}
    wide = {0xFF41 + k: chr(97 + k) for k in range(26)}
    return marks | wide | {ord(k): v for k, v in LOOKALIKES.items()}


def fold(text: str | None) -> str:
    """Lower-case text with look-alikes replaced and every ASCII mark turned into a blank."""
    return f" {(text or '').lower().translate(_fold_table())}"


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, and the logistic curve from length-normalised weight to probability."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0


def _automaton(lexicon: Lexicon, exceptions: Sequence[str]) -> ahocorasick.Automaton | None:
    if not lexicon.weights:
        return None
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        found.add_word(f" {stem}", weight)
    for phrase in exceptions:
        found.add_word(fold(phrase), 0.0)
    found.make_automaton()
    return found


def _strength(automaton: ahocorasick.Automaton | None, text: str | None) -> float:
    """Summed weight of the lexicon's longest matches over the square root of the number of words."""
    if automaton is None or not text:
        return 0.0
    folded = fold(text)
    total = sum(weight for _, weight in automaton.iter_long(folded))
    return total / max(1, folded.count(" ")) ** 0.5 if total else 0.0


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of alike texts that hold each stem, by label; such texts share a partition and a ``group``."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        groups: dict[tuple[int, int], set[str]] = {}
        for group, label, text in zip(*(batch.column(c).to_pylist() for c in ("group", "toxic", "text"))):
            groups.setdefault((group, label), set()).update(fold(text).split())
        for (_, label), words in groups.items():
            stems = {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}
            (toxic if label else clean).update([*stems, ""])
    stems = list(toxic.keys() | clean.keys())
    counts = [pa.array([side[s] for s in stems], pa.int64()) for side in (toxic, clean)]
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *counts], names=["stem", "toxic", "clean"])


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    least_share: float = 0.005,
    least_weight: float = 3.0,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn stem weights and the score's curve from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, picked by a hash of their id; that bounds the rows sent
    to executors and the pairs fitted on the driver. A stem's weight is the log ratio of its frequencies in
    toxic and clean texts. Texts whose smallest word hash agrees count once,
    so groups of copies don't pass for evidence. Labels that are null are ignored; without toxic or
    without clean examples the lexicon is empty and every score is low.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(picked), "doc_id")
        .withColumn("group", F.expr("array_min(transform(split(lower(text), ' '), w -> xxhash64(w)))"))
        .repartition("group")
        .sortWithinPartitions("group")
        .select("text", "toxic", "group")
        .persist()
    )
    counts = (
        sample.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ).persist()
    totals = counts.where("stem = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        sample.unpersist()
        counts.unpersist()
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (totals["clean"] + 1))
    terms = (
        counts.where(F.col("toxic") >= max(2, least_share * totals["toxic"]))
        .select("stem", "toxic", weight.alias("weight"))
        .where(F.col("weight") >= least_weight)
        .where("stem <> ''")
        .orderBy("stem")
        .collect()
    )
    lexicon = Lexicon({r["stem"]: r["weight"] for r in terms})
    pairs = sample.select(_strength_column(lexicon, exceptions)("text").alias("x"), "toxic").toPandas()
    sample.unpersist()
    counts.unpersist()
    return Lexicon(lexicon.weights, *_fit_curve(pairs["x"].to_numpy(), pairs["toxic"].to_numpy()))


def _fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic regression with one input, by damped Newton steps."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.array([0.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) / len(y) - ridge * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design / len(y) + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
    return float(beta[0]), float(beta[1])


def _strength_column(lexicon: Lexicon, exceptions: Sequence[str]):
    @F.pandas_udf("double")
    def strength(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(lexicon, exceptions)
        for texts in batches:
            yield pd.Series([_strength(automaton, t) for t in texts], dtype="float64")

    return strength


def toxicity_score(lexicon: Lexicon, text: str = "text", exceptions: Sequence[str] = EXCEPTIONS):
    """Column: probability from 0 to 1 that the text is toxic. Null and empty texts have no match, hence a low score."""
    strength = _strength_column(lexicon, exceptions)(F.col(text))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(strength * lexicon.slope + lexicon.offset)))
