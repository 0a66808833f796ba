"""Extraction of the literals assigned to names in source code and configuration.

A single lexer handles assignments in most languages and in env, INI, YAML, JSON and TOML files,
as well as ``#define``, XML elements, setter calls, name/value entries and connection strings.
Constants are propagated: after ``a = "x"`` and ``b = a + "y"``, both literals flow into ``b``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""  \#define [ \t]++ (?P<macro>\w++) [ \t]++
        | < (?P<element>{_NAME}) > (?=[^<>\s]++</)
        | (?<![\w.-]) [.-]*+ (?P<name>{_NAME})
          (?: (?P<call>\() \s*+
            | ["']?\]? [ \t]*+ (?: :[ \t]*+ &?[A-Za-z][\w.\[\]]*+ [ \t]++ (?==) )?
              (?: (?P<append>[+.]=) | := | => | =(?!=) | :(?![:/]) ) [ \t]*+
              (?P<bracket>\(\s*+)? ) """,
    re.ASCII | re.VERBOSE,
)
# Calls whose target is their first argument, like put("a", 1), or their name, like setA(1).
_KEYED_CALL = re.compile(r"(?:define|get|put|set)(?:default|env|[A-Z_]\w*)?")
_KEY_ARGUMENT = re.compile(rf"""["']({_NAME})["']\s*+,\s*+""")
_SETTER = re.compile(r"(?:set|with)[A-Z_]\w*")
_OPERAND = re.compile(
    r"""  [bfruL]{0,2} (?: "{3} (?P<block>(?:[^"]|"(?!""))*+) "{3}
                         | " (?P<double>(?:[^"\\\n]|\\.)*+) "
                         | ' (?P<single>(?:[^'\\\n]|\\.)*+) '
                         | ` (?P<backtick>[^`]*+) ` )
        | (?P<bare> \$\{\w++\} | [^\s"'`,;&<>(){}\[\]]++ ) (?P<call>[(\[])? """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+\s*+|(?:\.\.?|\|\|)[ \t]*+|\\\r?\n\s*+(?=["']))"""
)
_BRACKETED_CONCAT_OPERATOR = re.compile(r"\s*+(?:\+|\.\.?|\|\|)?\s*+")
_YAML_BLOCK = re.compile(r"[|>][+-]?[ \t]*+\r?\n( ++)([^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|^\$([A-Za-z_]\w*+)$")


@dataclass(eq=False)
class _ExpressionValue:
    """The literal spans of an expression and the previously assigned values it references."""

    spans: list[tuple[int, int, bool]] = field(default_factory=list)
    parts: list[_ExpressionValue] = field(default_factory=list)
    length: int = 0
    reported: float = 0.0

    def add_literal(self, start: int, end: int, quoted: bool) -> None:
        if end > start:
            self.spans.append((start, end, quoted))
            self.length += end - start

    def unreported(self, weight: float) -> Iterator[tuple[int, int, bool]]:
        """Yield direct and referenced spans not yet reported at this weight or higher."""
        stack = [self]
        while stack:
            part = stack.pop()
            if part.reported < weight:
                part.reported = weight
                stack += part.parts
                yield from part.spans


def find_sensitive_literals(
    text: str, sensitivity: Callable[[str], float]
) -> Iterator[tuple]:
    """Yield the literals that flow into a name with positive ``sensitivity``.

    Each result is a tuple of name, sensitivity, start, end, literal, whether it is quoted, and
    the length of the full value containing it. A literal is reported again only for a more
    sensitive name, so long reference chains are processed in linear time.
    """
    constants: dict[str, _ExpressionValue] = {}
    pos, entry_key = 0, None
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        name, pos = _parse_assignment_target(text, target, entry_key)
        if not name:
            continue
        weight = sensitivity(name)
        if weight and (block := _YAML_BLOCK.match(text, pos)):
            value = _ExpressionValue([(*block.span(2), True)], length=len(block[2]))
            pos = block.end()
        else:
            value, pos = _parse_expression(text, pos, constants, target)
        constants[name], entry_key = value, None
        if name.lower() in ("key", "name") and len(value.spans) == 1:
            entry_key = text[slice(*value.spans[0][:2])]
        for start, end, quoted in value.unreported(weight):
            yield name, weight, start, end, text[start:end], quoted, value.length
        if not weight:
            yield from _find_nested_assignments(text, value, sensitivity)


def _parse_assignment_target(
    text: str, target: re.Match, entry_key: str | None
) -> tuple[str | None, int]:
    """Return the name being assigned, if any, and the start offset of its value.

    ``entry_key`` comes from a preceding ``key`` or ``name`` assignment, and is used as the name
    when the target is ``value``.
    """
    name = target["macro"] or target["element"] or target["name"]
    if not target["call"]:
        return (
            entry_key if entry_key and name.lower() == "value" else name
        ), target.end()
    function_name = name.rpartition(".")[2]
    if _KEYED_CALL.fullmatch(function_name) and (
        key := _KEY_ARGUMENT.match(text, target.end())
    ):
        return key[1], key.end()
    return function_name if _SETTER.fullmatch(function_name) else None, target.end()


def _find_nested_assignments(
    text: str, value: _ExpressionValue, sensitivity: Callable[[str], float]
) -> Iterator[tuple]:
    """Find assignments inside string literals. The available quote marks bound the nesting depth."""
    for offset, end, quoted in value.spans:
        if quoted and "=" in (content := text[offset:end]):
            for name, weight, inner_start, inner_end, *rest in find_sensitive_literals(
                content, sensitivity
            ):
                yield name, weight, offset + inner_start, offset + inner_end, *rest


def _parse_expression(
    text: str, pos: int, constants: dict[str, _ExpressionValue], target: re.Match
) -> tuple[_ExpressionValue, int]:
    """Parse a string concatenation and return its value and end offset.

    Inside brackets, strings concatenate implicitly and across lines, and bare words are not
    treated as literals.
    """
    bracketed = target["call"] or target["bracket"]
    value = _ExpressionValue()
    allow_bare = not bracketed
    concat_pattern = _BRACKETED_CONCAT_OPERATOR if bracketed else _CONCAT_OPERATOR

    def add_reference(name: str) -> None:
        if constant := constants.get(name):
            value.parts.append(constant)
            value.length = min(value.length + constant.length, len(text))

    if target["append"]:
        add_reference(target["name"])
    while operand := _OPERAND.match(text, pos):
        if bracketed and _ASSIGNMENT_TARGET.match(text, pos):
            break
        if operand["call"]:
            # Rescan only the function name, since the call may itself be an assignment.
            return value, pos + max(map(operand["bare"].rfind, "=:")) + 1
        start, end = operand.span(operand.lastgroup)
        content, quoted = text[start:end], operand.lastgroup != "bare"
        if not quoted and all(name in constants for name in content.split("+")):
            for name in content.split("+"):
                add_reference(name)
        elif not (quoted or allow_bare or content.startswith("$")):
            break
        else:
            offset = start
            for placeholder in _INTERPOLATION.finditer(content):
                value.add_literal(start, offset + placeholder.start(), quoted)
                add_reference(placeholder[1] or placeholder[2])
                start = offset + placeholder.end()
            value.add_literal(start, end, quoted)
        if not (concat_match := concat_pattern.match(text, operand.end())):
            return value, operand.end()
        pos, allow_bare = concat_match.end(), False
    return value, pos
