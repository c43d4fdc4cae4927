"""Reading the license expressions of SPDX tags, such as ``(MIT OR Apache-2.0) AND GPL-2.0+``."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from taxiway.llm.license_templates import FAMILIES, FAMILY_BY_LICENSE, UNKNOWN

_TAG = re.compile(r"SPDX[- ]Licen[sc]e[- ]Identifier[ \t]*:", re.IGNORECASE)
_NAME = r"[A-Za-z0-9]++(?:[.:_-][A-Za-z0-9]++)*+\+?"
_OPERAND = re.compile(
    rf"""(?P<opens>[ \t("']*+)(?P<name>{_NAME})"""
    rf"(?:[ \t]++(?:WITH|with(?= \S*-))[ \t]++(?P<exception>{_NAME}))?(?P<closes>[ \t)]*+)"
)
# Non-standard operators match only before something that looks like an identifier, not a plain word.
_OPERATOR = re.compile(r"(?:AND|OR)\b|(?:and\b|or\b|[,/])(?=[ \t(]*+[a-z-]*+[A-Z\d])")
_VERSION_RANGE = re.compile(r"(?:-only|-or-later|\+)?\Z", re.IGNORECASE)
_CANONICAL_IDS = {identifier.lower(): identifier for identifier in FAMILY_BY_LICENSE}


class Operand(NamedTuple):
    """A license in an expression; ``optional`` if the most permissive alternative excludes it."""

    start: int
    end: int
    license: str
    family: str
    exception: str | None
    optional: bool = False


def parse_license_tags(text: str) -> Iterator[Operand]:
    """Yield every license in every SPDX tag of a text, with its full identifier.

    Operator precedence is ``WITH``, then ``AND``, then ``OR``. Ties between equally permissive
    alternatives go to the first. A comma or slash is treated as ``AND``, and unbalanced parentheses
    are tolerated. Unrecognised identifiers get the family ``unknown``.
    """
    for tag in _TAG.finditer(text):
        yield from _parse_expression(text, tag.end())


def _parse_expression(text: str, pos: int) -> list[Operand]:
    operands: list[Operand] = []
    # One entry per nesting level: its OR alternatives so far, each a list of AND-ed operands.
    stack: list[list[list[Operand]]] = [[[]]]

    def close_groups(count: int) -> None:
        for _ in range(min(count, len(stack) - 1)):
            selected = _pick_most_permissive(stack.pop())
            stack[-1][-1] += selected

    while match := _OPERAND.match(text, pos):
        stack += [[[]] for _ in range(match["opens"].count("("))]
        operands.append(_parse_operand(match))
        stack[-1][-1].append(operands[-1])
        close_groups(match["closes"].count(")"))
        if not (operator := _OPERATOR.match(text, match.end())):
            break
        if operator[0].upper() == "OR":
            stack[-1].append([])
        pos = operator.end()
    close_groups(len(stack))
    required = set(_pick_most_permissive(stack[0]))
    return [operand._replace(optional=operand not in required) for operand in operands]


def _parse_operand(match: re.Match) -> Operand:
    name = match["name"]
    version_suffix = _VERSION_RANGE.search(name)
    if canonical_id := _CANONICAL_IDS.get(name[: version_suffix.start()].lower()):
        name = canonical_id + version_suffix[0].lower()
    return Operand(
        *match.span("name"),
        name,
        FAMILY_BY_LICENSE.get(canonical_id, UNKNOWN),
        match["exception"],
    )


def _pick_most_permissive(alternatives: list[list[Operand]]) -> list[Operand]:
    def restrictiveness(alternative: list[Operand]) -> int:
        return max(FAMILIES.index(operand.family) for operand in alternative)

    return min(filter(None, alternatives), key=restrictiveness, default=[])
