"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged
from sparkbars.llm.words import NOT_SPACE, byte_class, shingle_hashes, split_words, text_chunks

#: Words and pairs of neighbouring words share 2 ** TERM_BITS weights by their hashes.
TERM_BITS = 15
#: Numbers about how a text is written, next to the words in it.
STYLE = ("capitals", "signs", "repeats", "length", "sentences", "digits", "long_words")
N_WEIGHTS = len(STYLE) + (1 << TERM_BITS)

_SIGNS = np.isin(np.arange(256), np.frombuffer(b"!|*$%#&<>{}\\=_~^", np.uint8))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
_CAPITALS = ~byte_class((65, 90))
_DIGITS = ~byte_class((48, 57))
#: A site weighs at least as much as this many labels of the level above it.
LEAST_WEIGHT = 1.0
#: A site is dealt to so many tasks, because one site may hold a large part of all documents.
SITE_PARTS = 16


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: how many they are, and the row, place and value of each feature that isn't 0.

    The first places are ``STYLE``, each from 0 to about 1. The others count hashed words and word pairs, damped and
    scaled to length 1, so that long texts don't weigh more. Null and empty texts have no features.
    """
    for (_, raw, offsets), words in zip(text_chunks(column), split_words(column, NOT_SPACE)):
        n_rows, n_words = len(offsets) - 1, np.diff(words.bounds)
        rows = np.arange(n_rows)

        def share(marked: np.ndarray, among: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked)])
            return np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(among, 1))

        last = np.zeros(len(raw), dtype=bool)
        last[words.ends - 1] = True
        capital = _CAPITALS[raw]
        next_to = np.zeros(len(raw), dtype=bool)
        next_to[1:] = capital[:-1]
        word_row = np.repeat(rows, n_words)
        order = np.lexsort((words.hashes, word_row))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(word_row[order]) != 0)
        n_bytes = np.diff(offsets)
        style = np.stack(
            [
                share(capital & next_to, n_bytes),
                share(_SIGNS[raw], n_words),
                np.where(n_words > 0, 1 - np.bincount(word_row[order][first], minlength=n_rows) / np.maximum(n_words, 1), 0),
                np.log1p(n_words) / 10,
                share(_STOPS[raw] & last, n_words),
                share(_DIGITS[raw], n_bytes),
                np.sqrt(np.bincount(word_row[words.ends - words.starts > 25], minlength=n_rows) / np.maximum(n_words, 1)),
            ],
            axis=1,
        )
        pairs, pair_bounds = shingle_hashes(words, 2)
        hashes = np.concatenate([words.hashes, pairs])
        term_row = np.concatenate([word_row, np.repeat(rows, np.diff(pair_bounds))])
        terms = (term_row << TERM_BITS) | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        terms, counts = np.unique(terms, return_counts=True)
        term_row, values = terms >> TERM_BITS, 1 + np.log(counts)
        values /= np.sqrt(np.bincount(term_row, values**2, minlength=n_rows))[term_row]
        style_row, style_place = np.nonzero(style)
        yield (
            n_rows,
            np.concatenate([style_row, term_row]),
            np.concatenate([style_place, len(STYLE) + (terms & ((1 << TERM_BITS) - 1))]),
            np.concatenate([style[style_row, style_place], values]),
        )


def _fit(rounds: int = 80, ridge: float = 1e-5):
    """Logistic regression over all rows of a task by accelerated gradient steps; gives out nothing if all labels are alike."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels, n = [], [], 0
        for batch in batches:
            labels.append(batch.column("good").to_numpy())
            for n_rows, row, place, value in text_features(batch.column("text")):
                parts.append((row + n, place, value))
                n += n_rows
        good = np.concatenate([np.zeros(0), *labels])
        if len(np.unique(good)) < 2:
            return
        row, place, value = (np.concatenate(x) for x in zip(*parts))
        # the last weight is the offset; the steps are as long as the longest row allows
        step = 4 / (1 + np.bincount(row, value**2).max())
        weights = ahead = np.zeros(N_WEIGHTS + 1)
        for k in range(rounds):
            odds = np.bincount(row, value * ahead[place], minlength=n) + ahead[-1]
            error = (1 / (1 + np.exp(-odds)) - good) / n
            slope = np.append(np.bincount(place, value * error[row], minlength=N_WEIGHTS), error.sum())
            slope[:-1] += ridge * ahead[:-1]
            before, weights = weights, ahead - step * slope
            ahead = weights + k / (k + 3) * (weights - before)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()], pa.list_(pa.float64()))], names=["weights"])

    return fit


def fit_text_classifier(docs: DataFrame, marks: DataFrame, max_rows: int = 5_000) -> np.ndarray | None:
    """Weights of a logistic regression on ``text_features``, the offset last; None if the labels are all alike.

    ``marks`` has ``doc_id`` and ``good``. At most ``max_rows`` of them, picked by a hash of the id, are learned from, in one task. A
    text has at most ``N_WEIGHTS`` features however long it is, which bounds the task's memory.
    """
    picked = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "good")
    found = texts.repartition(1).mapInArrow(_fit(), "weights array<double>").first()
    return None if found is None else np.array(found["weights"])


def text_log_odds(weights: np.ndarray, text: str = "text") -> Column:
    """The classifier's log odds that a text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.bincount(row, value * weights[place], minlength=n) for n, row, place, value in text_features(texts)]
        return pa.array(np.concatenate([np.zeros(0), *out]) + weights[-1])

    return score(F.col(text))


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def site_posteriors(labelled: DataFrame, levels: Sequence[str], label: str, whole: float) -> list[DataFrame]:
    """For each level from host to path the expected share of good documents under it.

    A site's share is drawn towards that of the level above, for hosts to ``whole``. How strongly comes from the data: the spread
    of shares between sites beyond what their few labels explain. Without such spread, sites take the share above them.
    One row per site and level.
    """
    out: list[DataFrame] = []
    above: list[str] = []
    for name in levels:
        keys = [*above, name]
        sites = labelled.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(label).alias("good"))
        sites = sites.join(out[-1], above).withColumnRenamed("share", "prior") if above else sites.withColumn("prior", F.lit(whole))
        # moments of a beta-binomial: the labels of a site agree with each other more than chance has it by this share
        noise = F.col("prior") * (1 - F.col("prior"))
        spread = sites.agg(
            F.sum(noise * (F.col("n") - 1)).alias("chance"),
            F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) - noise).alias("excess"),
        ).first()
        if (spread["excess"] or 0.0) > 0 and spread["chance"] > 0:
            weight = max(LEAST_WEIGHT, spread["chance"] / spread["excess"] - 1)
            share = (F.col("good") + F.lit(weight) * F.col("prior")) / (F.col("n") + F.lit(weight))
        else:
            share = F.col("prior")
        out.append(staged(sites.select(*keys, share.alias("share")), "site-shares"))
        above = keys
    return out


def score_quality(docs: DataFrame, labels: DataFrame, *, levels: Sequence[str] = ("host", "path")) -> DataFrame:
    """Probability that each document is good, from its text and its site.

    ``docs`` needs ``doc_id``, ``text`` and the columns of ``levels``, from the widest part of a site to the narrowest;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The text classifier gives the evidence, as log odds against
    the global share, and the narrowest known site gives the prior. Sites with few labels hardly differ from
    the level above, and unknown sites take that level's share.

    Returns one row per input row: ``doc_id``, ``evidence``, ``site_share``, ``score`` and ``keep`` (score of 0.5 or more). Null
    labels and ids are ignored; a null site part is a value of its own. Without labels every score is 0.5 and all is kept.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))
    names = [f"level{k}" for k in range(len(levels))]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(n) for n, c in zip(names, levels)]
    labelled = staged(docs.select("doc_id", *parts).join(marks, "doc_id").select(*names, "good"), "site-labels")
    whole = labelled.agg(((F.sum("good") + 1) / (F.count("*") + 2)).alias("p")).first()["p"] or 0.5
    model = fit_text_classifier(docs, marks)
    evidence = F.lit(0.0) if model is None else text_log_odds(model) - _log_odds(F.lit(whole))
    scored = docs.select("doc_id", *parts, evidence.alias("evidence")).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SITE_PARTS)))
    share = F.lit(whole)
    every_part = F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1)).cast("array<long>"))
    for depth, sites in enumerate(site_posteriors(labelled, names, "good", whole), 1):
        scored = scored.join(sites.withColumnRenamed("share", f"share{depth}").withColumn("part", every_part), ["part", *names[:depth]], "left")
        share = F.coalesce(F.col(f"share{depth}"), share)
    score = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(share))))
    return scored.select("doc_id", "evidence", share.alias("site_share"), score.alias("score"), (score >= 0.5).alias("keep"))
