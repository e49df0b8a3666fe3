"""A small template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value, ``{% for name in expression %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}`` with their
``{% endfor %}`` and ``{% endif %}`` steer, and ``{% generation %}`` ... ``{% endgeneration %}`` marks what a model should learn to write. Expressions
are constants, names, fields (``turn.role``), comparisons, ``and``, ``or``, ``not``, ``+`` and filters (``text | trim``). There are no calls,
and fields are only looked up in mappings, so a template reaches nothing but its input.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_COMPARE = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """The template is not part of the language."""


@dataclass
class Rendered:
    """Text of a rendered template and the (start, stop) places that stand between generation markers."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Text:
    text: str


@dataclass
class Show:
    value: ast.expr


@dataclass
class Loop:
    name: str
    items: ast.expr
    body: list


@dataclass
class Choice:
    test: ast.expr
    body: list
    other: list


@dataclass
class Generation:
    body: list


def _parse(source: str) -> list:
    """The syntax tree of a template."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(source):
        tokens.append(("text", source[at : tag.start()]))
        tokens.append(("show", tag[1].strip()) if tag[1] is not None else ("tag", tag[2].strip()))
        at = tag.end()
    tokens += [("text", source[at:]), ("end", "")]
    tokens.reverse()

    def expression(text: str) -> ast.expr:
        try:
            return ast.parse(text, mode="eval").body
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {text}") from error

    def choice(test: str) -> Choice:
        body, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return Choice(expression(test), body, [choice(end[4:].strip())])
        return Choice(expression(test), body, block("endif")[0] if end == "else" else [])

    def block(*ends: str) -> tuple[list, str]:
        nodes: list = []
        while True:
            kind, text = tokens.pop()
            word, _, rest = text.partition(" ")
            if kind == "text":
                nodes += [Text(text)] if text else []
            elif kind == "show":
                nodes.append(Show(expression(text)))
            elif kind == "tag" and word in ends or kind == "end" and not ends:
                return nodes, text
            elif kind == "tag" and word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                nodes.append(Loop(loop[1], expression(loop[2]), block("endfor")[0]))
            elif kind == "tag" and word == "if":
                nodes.append(choice(rest))
            elif kind == "tag" and text == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {text or 'end of the template'}")

    return block()[0]


class Template:
    """A compiled template; ``filters`` are the functions that its expressions can apply."""

    def __init__(self, source: str, filters: Mapping[str, Callable] | None = None):
        self.filters = {"trim": str.strip, "lower": str.lower, "upper": str.upper} | dict(filters or {})
        self.tree = self._fold(_parse(source))
        self._write = self._block(self.tree)

    def render(self, **values: object) -> Rendered:
        out = Rendered()
        self._write(out, values)
        return out

    def _value(self, node: ast.expr) -> Callable[[Mapping], object]:
        """A closure that computes an expression."""
        match node:
            case ast.Constant(value=str() | int() | None as value):
                return lambda scope: value
            case ast.Name(id=name) if name not in self.filters:
                return lambda scope: scope.get(name)
            case ast.Attribute(value=of, attr=name):
                owner = self._value(of)
                return lambda scope: found.get(name) if isinstance(found := owner(scope), Mapping) else None
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                inverse = self._value(inner)
                return lambda scope: not inverse(scope)
            case ast.BoolOp(op=op, values=values):
                parts, stop = [self._value(v) for v in values], isinstance(op, ast.Or)

                def chain(scope: Mapping) -> object:
                    value = None
                    for part in parts:
                        value = part(scope)
                        if bool(value) == stop:
                            break
                    return value

                return chain
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
                a, b, compare = self._value(left), self._value(right), _COMPARE[type(op)]
                return lambda scope: compare(a(scope), b(scope))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                a, b = self._value(left), self._value(right)
                return lambda scope: a(scope) + b(scope)
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                a, apply = self._value(left), self.filters[name]
                return lambda scope: apply(a(scope))
        raise TemplateError(f"not allowed: {ast.unparse(node)}")

    def _folded(self, node: ast.expr) -> ast.expr:
        """The expression's value, if it depends on no name."""
        value = self._value(node)
        return node if any(isinstance(part, ast.Name) and part.id not in self.filters for part in ast.walk(node)) else ast.Constant(value({}))

    def _fold(self, nodes: list) -> list:
        """Compute what is constant, drop branches that are never taken and join neighbouring texts."""
        out: list = []
        for node in nodes:
            match node:
                case Show(value=value):
                    value = self._folded(value)
                    new = [Text(_shown(value.value))] if isinstance(value, ast.Constant) else [Show(value)]
                case Choice(test=test, body=body, other=other):
                    test, body, other = self._folded(test), self._fold(body), self._fold(other)
                    new = (body if test.value else other) if isinstance(test, ast.Constant) else [Choice(test, body, other)]
                case Loop(name=name, items=items, body=body):
                    new = [Loop(name, self._folded(items), self._fold(body))]
                case Generation(body=body):
                    new = [Generation(self._fold(body))]
                case _:
                    new = [node]
            for part in new:
                if out and isinstance(part, Text) and isinstance(out[-1], Text):
                    out[-1] = Text(out[-1].text + part.text)
                else:
                    out.append(part)
        return out

    def _block(self, nodes: list) -> Callable[[Rendered, Mapping], None]:
        steps = [self._step(node) for node in nodes]

        def write(out: Rendered, scope: Mapping) -> None:
            for step in steps:
                step(out, scope)

        return write

    def _step(self, node) -> Callable[[Rendered, Mapping], None]:
        """A closure that renders one node."""
        match node:
            case Text(text=text):
                return lambda out, scope: out.write(text)
            case Show(value=value):
                shown = self._value(value)
                return lambda out, scope: out.write(_shown(shown(scope)))
            case Choice(test=test, body=body, other=other):
                holds, then, otherwise = self._value(test), self._block(body), self._block(other)
                return lambda out, scope: (then if holds(scope) else otherwise)(out, scope)
            case Generation(body=body):
                inner = self._block(body)

                def generated(out: Rendered, scope: Mapping) -> None:
                    start = out.length
                    inner(out, scope)
                    out.spans.append((start, out.length))

                return generated
            case Loop(name=name, items=items, body=body):
                listed, inner = self._value(items), self._block(body)

                def loop(out: Rendered, scope: Mapping) -> None:
                    rows = list(listed(scope) or ())
                    for k, row in enumerate(rows):
                        inner(out, {**scope, name: row, "loop": {"index": k + 1, "first": k == 0, "last": k == len(rows) - 1}})

                return loop
        raise TemplateError(f"unknown node {node}")


def _shown(value: object) -> str:
    return "" if value is None else str(value)
