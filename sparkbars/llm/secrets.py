"""Credentials in text, found by regular expressions behind a trigram index. DataFrame functions only."""

from __future__ import annotations

import re._parser as regex_tree
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged

#: Kind of secret: pattern, group that holds its value, fewest characters of that group.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
}

#: Stands for any text between the fixed parts of a pattern.
GAP = "\0"


def _fixed_parts(tree) -> list[str]:
    """The alternatives of a parsed pattern, each its fixed lower-case text with gaps."""
    out = [""]
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            own = [chr(value).lower()]
        elif name == "SUBPATTERN":
            own = _fixed_parts(value[3])
        elif name == "BRANCH":
            own = [x for branch in value[1] for x in _fixed_parts(branch)]
        elif name == "MAX_REPEAT" and value[1] == 1 and GAP not in "".join(inner := _fixed_parts(value[2])):
            own = ["", *inner]
        elif name == "MAX_REPEAT" and value[0] == value[1]:
            own = [x * int(value[0]) for x in _fixed_parts(value[2])]
        else:
            own = [GAP]
        out = [a + b for a in out for b in own]
    return out


def trigram_query(pattern: str) -> list[set[str]] | None:
    """The pattern's Boolean query: every match holds all trigrams of at least one of these sets.

    None if some match may hold no known trigram, so that only a full scan finds it.
    """
    options = []
    for fixed in _fixed_parts(regex_tree.parse(pattern)):
        runs = fixed.split(GAP)
        options.append({run[k : k + 3] for run in runs for k in range(len(run) - 2)})
    return options if all(options) else None


def _spans(text: Column, kind: str, order: int, rule: tuple[str, int, int]) -> Column:
    """Matches of one rule from left to right: ``start`` and exclusive ``stop`` in characters.

    Splitting at the matches gives the text between them, so running totals of both lengths are the positions.
    """
    pattern, group, least = rule
    found = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, place: int, stop: int, kind: string>>").alias("spans"))

    def add(total: Column, match: Column) -> Column:
        start = total["at"] + F.length(match["gap"])
        stop = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), stop.alias("stop"), F.lit(kind).alias("kind"))
        kept = F.when(F.length(match["value"]) >= least, F.array_append(total["spans"], span)).otherwise(total["spans"])
        return F.struct(stop.alias("at"), kept.alias("spans"))

    return F.aggregate(found, empty, add, lambda total: total["spans"])


def find_secrets(docs: DataFrame, rules: Mapping[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """Find every rule's leftmost, non-overlapping matches in each whole text.

    ``docs`` needs ``doc_id`` and ``text``. The index maps each trigram that some rule needs to the texts that hold it.
    Intersecting these postings as a rule's query says leaves the few texts on which its
    expression has to run. A rule without such a query runs on all texts.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``start``, ``place`` (the rule's number), ``stop`` and
    ``kind`` in order of start and rule. Positions count characters from 0. A null text counts as empty.
    """
    queries = {kind: trigram_query(rule[0]) for kind, rule in rules.items()}
    grams = sorted({g for query in queries.values() if query for option in query for g in option})
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    folded = keyed.select("doc_id", "text_key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in grams]))
    postings = folded.select("doc_id", "text_key", F.explode(held).alias("gram"))

    def answers(query: list[set[str]]) -> Column:
        options = [F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(o))))) == len(o) for o in query]
        return F.array_max(F.array(*options))

    chosen = F.array_compact(F.array(*[F.when(answers(q), F.lit(kind)) for kind, q in queries.items() if q]))
    candidates = staged(
        postings.groupBy("doc_id", "text_key")
        .agg(F.collect_set("gram").alias("grams"))
        .select("doc_id", "text_key", chosen.alias("kinds"))
        .where(F.size("kinds") > 0),
        "secret-candidates",
    )
    none = F.array().cast("array<struct<start: int, place: int, stop: int, kind: string>>")
    same = F.col("t.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("t.text_key") == F.col("c.text_key"))
    found = [
        _spans(F.col("text"), kind, order, rule)
        if queries[kind] is None
        else F.when(F.array_contains("kinds", kind), _spans(F.col("text"), kind, order, rule)).otherwise(none)
        for order, (kind, rule) in enumerate(rules.items())
    ]
    return (
        keyed.alias("t")
        .join(candidates.alias("c"), same, "left")
        .select("t.doc_id", "text", "kinds")
        .select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
    )
