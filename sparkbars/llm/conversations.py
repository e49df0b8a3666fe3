"""Conversations as training texts with marked turns, and back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.templates import Rendered, Template

_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


class ChatFormat:
    """A template with the control strings that mark its turns, and the pattern that finds them again.

    The template gets ``turns``, a list with ``role`` and ``text`` each, and the filter ``shield``, which puts a backslash into control
    strings of a text so that only the template's own ones remain. The pattern names a turn's groups ``role`` and ``text``, or
    has one group that is named for the role and holds the text. Control strings begin with a character that none of them holds again.
    """

    def __init__(self, template: str, controls: tuple[str, ...], turn: str):
        self.template, self.controls, self.turn = template, controls, turn

    def __getstate__(self) -> dict:
        """What executors need to compile the format themselves; closures stay where they are."""
        return {"template": self.template, "controls": self.controls, "turn": self.turn}

    @cached_property
    def _compiled(self) -> Template:
        return Template(self.template, {"shield": self.shield})

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern, re.Pattern]:
        bare, shielded = ("|".join(re.escape(c[0]) + rf"\\{many}" + re.escape(c[1:]) for c in self.controls) for many in "*+")
        return re.compile(bare), re.compile(shielded), re.compile(self.turn, re.DOTALL)

    def shield(self, text: str) -> str:
        return self._patterns[0].sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unshield(self, text: str) -> str:
        return self._patterns[1].sub(lambda m: m[0][0] + m[0][2:], text)

    def render(self, turns: list[dict]) -> Rendered:
        return self._compiled.render(turns=turns)

    def read(self, text: str) -> list[dict]:
        """The turns of a rendered text."""
        turns = []
        for found in self._patterns[2].finditer(text):
            named = found.groupdict()
            role, own = (named["role"], named["text"]) if found.lastgroup in ("role", "text") else (found.lastgroup, found[found.lastgroup])
            turns.append({"role": self.unshield(role), "text": self.unshield(own)})
        return turns


#: Instructions in brackets and answers that end with an end-of-text mark; other roles are named.
INSTRUCTIONS = ChatFormat(
    template=(
        "{% for turn in turns %}"
        "{% if turn.role == 'user' %}[INST] {{ turn.text | shield }} [/INST]"
        "{% elif turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | shield }}{% endgeneration %}</s>"
        "{% else %}[ROLE]{{ turn.role | shield }}[TEXT]{{ turn.text | shield }}[/TEXT]{% endif %}"
        "{% endfor %}"
    ),
    controls=("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/TEXT]"),
    turn=r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/TEXT\]",
)


def format_conversations(turns: DataFrame, form: ChatFormat = INSTRUCTIONS) -> DataFrame:
    """One training text per conversation, with the places that a model should learn to write.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns follow ``turn``, nulls first, and equal ones role
    and text; repeated rows stay. Null roles and texts are empty. Rows without ``conv_id`` form one conversation.
    A conversation is one text, so it is one row here and must fit a task.

    Returns ``conv_id``, ``text`` and ``spans`` (start and stop in code points, stop exclusive).
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [form.render(rows) for rows in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "stop": b} for a, b in one.spans] for one in done]
            columns = [batch.column("conv_id"), pa.array([one.text for one in done], pa.string()), pa.array(spans, pa.list_(_SPAN))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "text", "spans"])

    row = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(render, f"conv_id {kind}, text string, spans array<struct<start: long, stop: long>>")


def read_conversations(texts: DataFrame, form: ChatFormat = INSTRUCTIONS) -> DataFrame:
    """The turns of formatted conversations, and the texts between their generation markers, as they were before formatting.

    ``texts`` needs what ``format_conversations`` returns. Returns ``conv_id``, ``turns`` (role and text) and ``learnt`` (texts).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            learnt = [[form.unshield(t[s["start"] : s["stop"]]) for s in spans] for t, spans in zip(texts, batch.column("spans").to_pylist())]
            columns = [batch.column("conv_id"), pa.array(map(form.read, texts), pa.list_(_TURN)), pa.array(learnt, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("text")], names=["conv_id", "turns", "learnt", "text"])

    kind = texts.schema["conv_id"].dataType.simpleString()
    return texts.mapInArrow(read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learnt array<string>, text string")
