"""Collocations, spelling variants and chat formats against plain versions on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparkbars.llm import collocations as mining
from sparkbars.llm import queries
from sparkbars.llm.collocations import collocations
from sparkbars.llm.conversations import INSTRUCTIONS, format_conversations, read_conversations
from sparkbars.llm.filters import shared_filter
from sparkbars.llm.spellings import near_words, spelling_variants
from sparkbars.llm.templates import Template, TemplateError, Text


def plain_collocations(rows: list[tuple[str | None, str | None]], support: int) -> list[tuple]:
    """All phrases counted in dictionaries."""
    out = []
    for lang in {r[1] or "und" for r in rows}:
        counts, total = Counter(), 0
        for text in (t or "" for t, own in rows if (own or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                total += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= phrases[p[i:j]]}
        best = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * total // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, total, -score) for n, (score, a, p, left, right) in enumerate(sorted(best), 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    draw = random.Random(3)
    words = ["Re", "al", "É", "estate", "agent", "new", "york", "x\x00y", "the", "of"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", "\t", "  ", " ", ", ", ".\n"]) for _ in range(draw.randint(0, 40))), draw.choice(["en", "fr", None])) for _ in range(400)]
    rows += [("real estate agent " * 3000, "en"), (None, "en"), ("", None), ("...", "xx"), ("one", "yy")] + [("san francisco bay", "en")] * 50
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(7)
    assert sorted(map(tuple, collocations(docs, support=20).collect())) == plain_collocations(rows, 20)
    assert {r.rank for r in collocations(docs, support=20, top=3).collect()} == {1, 2, 3}
    assert collocations(docs.limit(0)).count() == 0


def test_only_phrases_that_can_reach_the_support_are_counted_exactly(spark, monkeypatch):
    """Five shards: most phrases reach a fifth of the support in one of them, but never the support in all."""
    rows = [("new york", "en")] * 150
    rows += [(f"rare{k} word{k}", "en") for k in range(300) for _ in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    marked = []

    def watched(marks, cells):
        marked.append(marks.selectExpr("sum(bit_count(bits))").first()[0])
        return shared_filter(marks, cells)

    monkeypatch.setattr(mining, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(mining, "shared_filter", watched)
    got = mining.frequent_phrases(docs, support=100).where("phrase IS NOT NULL")
    assert sorted(map(tuple, got.collect())) == [("en", "new", 150), ("en", "new york", 150), ("en", "york", 150)]
    assert marked[0] <= 9


def test_collocations_of_many_shards_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_BYTES", 500)
    draw = random.Random(8)
    rows = [(" ".join(f"w{int(draw.paretovariate(0.7)) % 50}" for _ in range(30)), draw.choice(["en", None])) for _ in range(600)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(40)
    assert sorted(map(tuple, collocations(docs, support=23).collect())) == plain_collocations(rows, 23)


def distance_is_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_all_pairs(spark):
    draw = random.Random(5)
    base = ["".join(draw.choices("abcéÿ", k=draw.randint(7, 10))) for _ in range(60)] + ["aaaaaaaa", "z" * 3000]
    near = [w[:k] + c + w[k + d :] for w in base for k, c, d in [(3, "", 1), (0, "b", 1), (len(w), "é", 0), (5, "", 1)]]
    words = [w for w in base for _ in range(draw.choice([2, 30, 400]))] + [w for w in near for _ in range(draw.choice([1, 2, 3, 35]))]
    draw.shuffle(words)
    texts = [" ".join(words[k : k + 50]).replace("a", "A") for k in range(0, len(words), 50)] + [None, "", "Short × ÷ 12"]
    counts = {w: n for w, n in Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").replace("A", "a"))).items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in counts if distance_is_one(w, v)] for w in counts}
    best = {w: min(a, key=lambda v: (-counts[v], v)) for w, a in around.items() if a}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want and form
    assert spelling_variants(docs.limit(0)).count() == 0


def test_roots_are_followed_over_several_forms(spark):
    chain = ["abcdefgh", "abcdefgi", "abcdefji", "abcdekji"]
    docs = spark.createDataFrame([(f"{w} " * 10 ** k * 2,) for k, w in enumerate(chain)], "text string")
    assert {r.word: r.root for r in spelling_variants(docs).collect()} == dict.fromkeys(chain, chain[-1])
    assert near_words(spark.createDataFrame([(w,) for w in chain], "word string")).count() == 6


def test_templates_fold_constants_and_stay_inside(spark):
    folded = Template("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% elif not 0 %}d{% else %}no{% endif %}").tree
    assert folded == [Text("abcd")]
    shown = Template("{% for t in turns %}{{ loop.index }}{% if t.x == 'a' or t.y %}!{% endif %}{{ t.x | upper }}{% generation %}g{% endgeneration %}{% endfor %}")
    out = shown.render(turns=[{"x": "a"}, {"x": "b", "y": 0}])
    assert (out.text, out.spans) == ("1!Ag2Bg", [(3, 4), (6, 7)])
    assert Template("{{ x.__class__ }}{{ nothing.at.all }}").render(x="s").text == ""
    for wrong in ("{{ open('f') }}", "{{ x ** 9 }}", "{{ [1] }}", "{% for %}", "{% if x %}", "{% endif %}", "{{ 1 + }}", "{% import os %}", "{{ x | eval }}"):
        with pytest.raises(TemplateError):
            Template(wrong)


def test_conversations_come_back_whole(spark):
    draw = random.Random(9)
    bits = [*INSTRUCTIONS.controls, "[INST] ", "<\\s>", "[\\\\/INST]", "\\", "<", "[", "]", "/s>", "é\U0001f600", "\n", " ", "word"]
    rows = [(k // 5, k % 5, draw.choice(["user", "assistant", "system", "", "</s>", None]), "".join(draw.choices(bits, k=draw.randint(0, 9)))) for k in range(1500)]
    rows += [(900, 0, "user", None), (900, 0, "user", None), (901, None, "assistant", "last words"), (None, 1, "assistant", "no id"), (902, 0, "assistant", "long " * 200_000)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    want: dict = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] if r[1] is not None else -1, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = read_conversations(format_conversations(turns)).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    assert {r.conv_id: r.learnt for r in got} == {c: [text for role, text in t if role == "assistant"] for c, t in want.items()}
    assert format_conversations(turns.limit(0)).count() == 0
    digests = {r.conv_id: r for r in queries.conversation_digests(turns).collect()}
    assert digests[901].loss_chars == 10 and digests[900].n_turns == 2 and len(digests) == len(want)


def test_collocation_query_reads_the_documents(spark, tmp_path):
    docs = spark.createDataFrame([("new york. " * 120, "en"), ("new york, old town", None)], "text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    [row] = queries.phrase_collocations(spark, str(tmp_path)).select("phrase", "a", "score").collect()
    assert tuple(row) == ("new york", 120, 1000 * 120 * 240 // (120 * 120))
