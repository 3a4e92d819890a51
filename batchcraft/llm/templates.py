"""A small, sandboxed template language for chat formats, compiled to Python closures.

A template is text with three kinds of tags, in the form that chat templates commonly have:

    {{ expression }}                                   inserts a value
    {% for x in xs %} ... {% endfor %}                 repeats; `loop.first`, `loop.last`, `loop.index0`, `loop.index`
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}           marks what a model is to learn
    {# comment #}

A hyphen inside a tag's braces (`{%-`, `-%}`) removes the white space on that side. Expressions have
strings, whole numbers, true, false, none, names, `a.b`, `a['b']`, `+ - * ~ == != < <= > >= in`, `not in`,
`and`, `or`, `not`, `a if b else c`, parentheses, and filters: `a | trim`. Templates reach only the
values they are given: names and keys of mappings and items of lists, never attributes or calls.

The source becomes a syntax tree, constants are folded, and each node of what is left becomes a closure
that sends its output on piece by piece, so that rendering needs no more memory than the largest piece.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

Scope = dict[str, Any]


class TemplateError(ValueError):
    """The template breaks the language's rules, or reaches for what it may not have."""


# The syntax tree. Statements are Text, Insert, Loop, Choice, Assign and Learn; the others are expressions.
class Text(NamedTuple):
    text: str


class Insert(NamedTuple):
    value: Any


class Loop(NamedTuple):
    name: str
    items: Any
    body: list


class Choice(NamedTuple):
    branches: list[tuple[Any, list]]  # condition and body; the last condition may be a true constant


class Assign(NamedTuple):
    name: str
    value: Any


class Learn(NamedTuple):
    body: list


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    """An operator or filter that only depends on its operands."""

    function: Callable
    operands: list


class Select(NamedTuple):
    """`and`, `or` and the conditional expression: the operands are evaluated as far as needed."""

    kind: str
    operands: list


class Mark(NamedTuple):
    """Piece of output that starts or ends what is to be learned, or ends an item of an outermost loop."""

    kind: str


START, STOP, ITEM = Mark("start"), Mark("stop"), Mark("item")

TAG = re.compile(r"\{\{-?(.*?)-?\}\}|\{%-?(.*?)-?%\}|\{#.*?#\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[-+*~<>|().,\[\]=]))""")
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
WORDS = {"true": True, "True": True, "false": False, "False": False, "none": None, "None": None}
RESERVED = {"and", "or", "not", "in", "if", "else", "is"}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(value: Any, key: Any) -> Any:
    """A key of a mapping or an item of a list; a missing one is none."""
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, Sequence) and not isinstance(value, str) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    raise TemplateError(f"no item {key!r} in a value of type {type(value).__name__}")


def _times(a: Any, b: Any) -> int:
    if not (isinstance(a, int) and isinstance(b, int)):
        raise TemplateError("only numbers can be multiplied")
    return a * b


COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}
ADD = {"+": operator.add, "-": operator.sub, "~": lambda a, b: _text(a) + _text(b)}
FILTERS: dict[str, Callable] = {
    "trim": lambda v: _text(v).strip(), "upper": lambda v: _text(v).upper(), "lower": lambda v: _text(v).lower(), "length": len, "string": _text
}


class _Expression:
    """Reads one expression from a tag, weakest operators first."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:].strip()[:20]!r} in {source.strip()!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))
        self.tokens.reverse()

    def take(self, *values: str) -> str | None:
        """The next token if it is one of these signs or words."""
        kind, value = self.tokens[-1]
        return self.tokens.pop()[1] if kind in ("sign", "name") and value in values else None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"expected {value!r} before {self.tokens[-1][1]!r}")

    def name(self) -> str:
        kind, value = self.tokens.pop()
        if kind != "name" or value in WORDS or value in RESERVED:
            raise TemplateError(f"expected a name, not {value!r}")
        return value

    def whole(self) -> Any:
        value = self.conditional()
        if self.tokens[-1][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[-1][1]!r}")
        return value

    def conditional(self) -> Any:
        value = self.either()
        if self.take("if"):
            condition = self.either()
            other = self.conditional() if self.take("else") else Constant(None)
            return Select("if", [condition, value, other])
        return value

    def either(self) -> Any:
        value = self.both()
        while self.take("or"):
            value = Select("or", [value, self.both()])
        return value

    def both(self) -> Any:
        value = self.negated()
        while self.take("and"):
            value = Select("and", [value, self.negated()])
        return value

    def negated(self) -> Any:
        return Apply(operator.not_, [self.negated()]) if self.take("not") else self.compared()

    def compared(self) -> Any:
        value = self.sum()
        while True:
            if sign := self.take(*COMPARE):
                value = Apply(COMPARE[sign], [value, self.sum()])
            elif self.take("in"):
                value = Apply(lambda a, b: a in b, [value, self.sum()])
            elif self.take("not"):
                self.need("in")
                value = Apply(lambda a, b: a not in b, [value, self.sum()])
            else:
                return value

    def sum(self) -> Any:
        value = self.product()
        while sign := self.take(*ADD):
            value = Apply(ADD[sign], [value, self.product()])
        return value

    def product(self) -> Any:
        value = self.filtered()
        while self.take("*"):
            value = Apply(_times, [value, self.filtered()])
        return value

    def filtered(self) -> Any:
        value = self.item()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(self.filters[name], [value])
        return value

    def item(self) -> Any:
        value = self.single()
        while sign := self.take(".", "["):
            if sign == ".":
                value = Apply(_item, [value, Constant(self.name())])
            else:
                value = Apply(_item, [value, self.conditional()])
                self.need("]")
        return value

    def single(self) -> Any:
        if self.take("("):
            value = self.conditional()
            self.need(")")
            return value
        if self.take("-"):
            return Apply(operator.neg, [self.single()])
        kind, value = self.tokens[-1]
        if kind == "text":
            self.tokens.pop()
            return Constant(ESCAPE.sub(lambda m: ESCAPES.get(m[1], m[1]), value[1:-1]))
        if kind == "number":
            self.tokens.pop()
            return Constant(int(value))
        if value in WORDS:
            self.tokens.pop()
            return Constant(WORDS[value])
        return Name(self.name())


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> list:
    """The syntax tree of a template."""
    pieces: list[tuple[str, str]] = []
    at, strip = 0, False
    for tag in TAG.finditer(source):
        text = source[at : tag.start()]
        text = text.lstrip() if strip else text
        pieces.append(("text", text.rstrip() if tag[0][2] == "-" else text))
        strip, at = tag[0][-3] == "-", tag.end()
        if tag[1] is not None or tag[2] is not None:
            pieces.append(("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip()))
    pieces.append(("text", source[at:].lstrip() if strip else source[at:]))
    pieces.reverse()

    def body(*ends: str) -> tuple[list, str]:
        """Statements up to a tag that starts with one of `ends`, and that tag."""
        found: list = []
        while pieces:
            kind, content = pieces.pop()
            word, _, rest = content.partition(" ") if kind == "tag" else ("", "", "")
            read = _Expression(content if kind == "value" else rest, filters) if kind != "text" else None
            if kind == "text":
                found.append(Text(content))
            elif kind == "value":
                found.append(Insert(read.whole()))
            elif word in ends:
                return found, content
            elif word == "for":
                name = read.name()
                read.need("in")
                found.append(Loop(name, read.whole(), body("endfor")[0]))
            elif word == "if":
                branches, condition = [], read.whole()
                while True:
                    inside, end = body("elif", "else", "endif")
                    branches.append((condition, inside))
                    if end == "endif":
                        break
                    condition = _Expression(end[4:], filters).whole() if end.startswith("elif") else Constant(True)
                found.append(Choice(branches))
            elif word == "set":
                name = read.name()
                read.need("=")
                found.append(Assign(name, read.whole()))
            elif word == "generation":
                found.append(Learn(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown or misplaced tag {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return found, ""

    return body()[0]


def fold(node: Any) -> Any:
    """An expression with all parts that need no input computed."""
    if isinstance(node, Apply):
        operands = [fold(x) for x in node.operands]
        if all(isinstance(x, Constant) for x in operands):
            return Constant(node.function(*(x.value for x in operands)))
        return Apply(node.function, operands)
    if isinstance(node, Select):
        first, *rest = (fold(x) for x in node.operands)
        if not isinstance(first, Constant):
            return Select(node.kind, [first, *rest])
        if node.kind == "if":
            return rest[0] if first.value else rest[1]
        return rest[0] if bool(first.value) == (node.kind == "and") else first
    return node


def fold_body(statements: list) -> list:
    """Statements without branches that are never taken, and with all fixed text in as few pieces as can be."""
    found: list = []
    for node in statements:
        new = [node]
        if isinstance(node, Insert):
            value = fold(node.value)
            new = [Text(_text(value.value)) if isinstance(value, Constant) else Insert(value)]
        elif isinstance(node, Assign):
            new = [Assign(node.name, fold(node.value))]
        elif isinstance(node, Loop):
            new = [Loop(node.name, fold(node.items), fold_body(node.body))]
        elif isinstance(node, Learn):
            new = [Learn(fold_body(node.body))]
        elif isinstance(node, Choice):
            branches = []
            for condition, inside in node.branches:
                condition = fold(condition)
                if not isinstance(condition, Constant) or condition.value:
                    branches.append((condition, fold_body(inside)))
                if isinstance(condition, Constant) and condition.value:
                    break
            fixed = branches and isinstance(branches[0][0], Constant)
            new = branches[0][1] if fixed else [Choice(branches)] if branches else []
        for x in new:
            if isinstance(x, Text) and found and isinstance(found[-1], Text):
                found[-1] = Text(found[-1].text + x.text)
            elif x != Text(""):
                found.append(x)
    return found


def _value(node: Any) -> Callable[[Scope], Any]:
    """A closure that evaluates an expression."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    operands = [_value(x) for x in node.operands]
    if isinstance(node, Apply):
        function = node.function
        if len(operands) == 1:
            return lambda scope, a=operands[0]: function(a(scope))
        return lambda scope, a=operands[0], b=operands[1]: function(a(scope), b(scope))
    if node.kind == "if":
        condition, yes, no = operands
        return lambda scope: yes(scope) if condition(scope) else no(scope)
    first, second = operands
    if node.kind == "and":
        return lambda scope: first(scope) and second(scope)
    return lambda scope: first(scope) or second(scope)


def _ahead(items: Iterable) -> Iterator[tuple[int, Any, bool]]:
    """(number, item, whether it is the last), reading one item ahead."""
    number, waiting = -1, None
    for number, item in enumerate(items):
        if number:
            yield number - 1, waiting, False
        waiting = item
    if number >= 0:
        yield number, waiting, True


Render = Callable[[Scope], Iterator[str | Mark]]


def _statement(node: Any, outermost: bool) -> Render:
    """A closure that yields a statement's output."""
    if isinstance(node, Text):
        return lambda scope, pieces=(node.text,): iter(pieces)
    if isinstance(node, Insert):
        value = _value(node.value)
        return lambda scope: iter((_text(value(scope)),))
    if isinstance(node, Assign):
        name, value = node.name, _value(node.value)

        def assign(scope: Scope) -> Iterator[str | Mark]:
            scope[name] = value(scope)
            return iter(())

        return assign
    if isinstance(node, Learn):
        inside = _body(node.body, False)

        def learn(scope: Scope) -> Iterator[str | Mark]:
            yield START
            yield from inside(scope)
            yield STOP

        return learn
    if isinstance(node, Choice):
        branches = [(_value(condition), _body(inside, False)) for condition, inside in node.branches]

        def choose(scope: Scope) -> Iterator[str | Mark]:
            for condition, inside in branches:
                if condition(scope):
                    return inside(scope)
            return iter(())

        return choose
    items, name, each = _value(node.items), node.name, _body(node.body, False)

    def repeat(scope: Scope) -> Iterator[str | Mark]:
        for number, item, last in _ahead(items(scope) or ()):
            # What the body sets is gone after each item.
            yield from each({**scope, name: item, "loop": {"index0": number, "index": number + 1, "first": number == 0, "last": last}})
            if outermost:
                yield ITEM

    return repeat


def _body(statements: list, outermost: bool) -> Render:
    parts = [_statement(x, outermost) for x in statements]
    if len(parts) == 1:
        return parts[0]

    def render(scope: Scope) -> Iterator[str | Mark]:
        for part in parts:
            yield from part(scope)

    return render


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Render:
    """A function from names and values to the output, piece by piece, with marks between the pieces.

    Loops may run over iterators. `filters` are allowed besides the built-in ones.
    """
    render = _body(fold_body(parse(source, FILTERS | dict(filters or {}))), True)
    return lambda values: render(dict(values))
