"""Extraction of literal assignments from text, using syntax common to source code and configuration files.

The text need not be a valid program: the lexer skips to each assignment and reads only its right-hand side. It supports
``name = value`` with or without a declared type, ``name: value``, ``:=``, ``=>``, quoted and subscripted names,
``--flag value``, ``#define``, ``<name>value</name>`` and calls such as ``set("name", value)``. A value may start on the
next line, or span multiple lines in triple quotes, in backticks or as a YAML block.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?:(?<![\w.-])--|\#define[ \t]++|^ENV[ \t]++)({_NAME})(?:=|[ \t]++(?!-))
       | <({_NAME})>(?=[^<\n]++</)
       | \([ \t]*+["']({_NAME})["'][ \t]*+,
       | (?<![\w.-])({_NAME})(?:["']\]?)?[ \t]*+(?::[ \t]*+[\w.\[\]]++[ \t]++=|:=|=>|=|:(?!//))(?!=)""",
    re.VERBOSE | re.MULTILINE,
)
_UNQUOTED_VALUE = r"""[^\s"'`,;:=<>(){}\[\]&]++"""
# An unquoted value continues past & or ; unless the next URL or connection string parameter starts there.
_OPERAND = re.compile(
    rf"""[ \t]*+(?:
         [bru]?(?P<quote>"{{3}}|'{{3}}|["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
       | (?:\$\{{|\{{\{{[ ]*+|\$|%(?=\w++%))(?P<variable>[A-Za-z_][\w.]*+)(?:[ ]*+\}}++|%)?
       | (?P<bare>{_UNQUOTED_VALUE}(?:[&;]++(?![\w.-]++(?:[ ]\w++)?=){_UNQUOTED_VALUE})*+=*+)(?![(\[]))""",
    re.VERBOSE,
)
_MULTILINE_OPERAND = re.compile(
    r"""[ \t]*+(?:
         [bru]?(?P<quote>"{3}|'{3}|`)(?P<quoted>(?:\\.|(?!(?P=quote))[^\\])*+)(?P=quote)
       | [|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<block>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]++)*+))""",
    re.VERBOSE | re.DOTALL,
)
# Matches the line break before a value on the next line. The value must be quoted or alone on its line, and not a key.
_LINE_BREAK = re.compile(
    r"""[ \t]*+[\\(]?[ \t]*+\r?\n(?=[ \t]*+[bru]?["'`](?![\w.-]++["']:)|[ \t]++[^\s:=]++=*+[ \t\r]*+$)""",
    re.MULTILINE,
)
_CONCATENATION = re.compile(r"[ \t]*+(?:\+|\|\||\.(?=[ \t]*+[\"'$]))\s*+")


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment to ``name``, whose value ``parts`` are literals or indices of earlier assignments it references."""

    name: str
    parts: list[Literal | int]
    length: int


def _iter_operands(
    text: str, position: int, may_span_lines: bool
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each operand of the value at ``position``."""
    separator = _LINE_BREAK.match(text, position)
    while True:
        position = separator.end() if separator else position
        operand = (
            may_span_lines
            and _MULTILINE_OPERAND.match(text, position)
            or _OPERAND.match(text, position)
        )
        if not operand:
            return
        yield operand.lastgroup, *operand.span(operand.lastgroup)
        if not (separator := _CONCATENATION.match(text, operand.end())):
            return


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in ``text`` in order, resolving each variable reference to its latest assignment.

    Assignments nested in a value, such as a script in a YAML block, are included, but their values cannot span lines.
    """
    assignments: list[Assignment] = []
    latest_by_name: dict[str, int] = {}
    parsed_end = 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        parts: list[Literal | int] = []
        for kind, start, end in _iter_operands(
            text, target.end(), may_span_lines=target.start() >= parsed_end
        ):
            parsed_end = max(parsed_end, end)
            if kind in ("variable", "bare") and text[start:end] in latest_by_name:
                parts.append(latest_by_name[text[start:end]])
            elif kind != "variable":
                parts.append(Literal(start, end, quoted=kind != "bare"))
        length = sum(
            (
                part.end - part.start
                if isinstance(part, Literal)
                else assignments[part].length
            )
            for part in parts
        )
        latest_by_name[target[target.lastindex]] = len(assignments)
        assignments.append(
            Assignment(target[target.lastindex], parts, min(length, len(text)))
        )
    return assignments


def propagate_weights(
    assignments: list[Assignment], weights: list[float]
) -> Iterator[tuple[Literal, float]]:
    """Yield each literal with the maximum weight of any assignment that uses it, directly or transitively."""
    max_weights = list(weights)
    for index in reversed(range(len(assignments))):
        for part in assignments[index].parts:
            if isinstance(part, Literal):
                yield part, max_weights[index]
            else:
                max_weights[part] = max(max_weights[part], max_weights[index])
