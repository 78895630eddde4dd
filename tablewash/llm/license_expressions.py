"""Licence expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``.

The shunting-yard algorithm turns one into postfix order, which a stack then evaluates to its
*openness*: how freely the work may be reused, from 0 to 1. The figures rank licences for filtering a
corpus and are no legal advice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Permissiveness score by licence family.
PERMISSIVENESS = {
    "public-domain": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.7,
    "lgpl": 0.7,
    "cc-by-sa": 0.6,
    "gpl": 0.4,
    "agpl": 0.3,
    "other": 0.25,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "reserved": 0.0,
}
# Identifiers that do not begin with the name of their family.
ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
# Exceptions that permit linking raise a licence's score to at least that of a weak copyleft licence.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_FAMILY = re.compile(
    f"({'|'.join(sorted([*PERMISSIVENESS, *ALIASES], key=len, reverse=True))})(?:v?\\d|[-+]|$)"
)
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-]+[a-z0-9]+)*\+?)")


class MalformedExpression(ValueError):
    """Raised when the tokens do not form a valid licence expression."""


class LicenseTerms(NamedTuple):
    """An expression's permissiveness score and the licence families it references."""

    openness: float
    families: frozenset[str]


def family(identifier: str) -> str:
    """Return the family of a lowercase licence identifier, or 'other' if it is unknown."""
    match = _FAMILY.match(identifier)
    return ALIASES.get(match[1], match[1]) if match else "other"


def tokenize_from(text: str, position: int = 0) -> Iterator[str]:
    """Yield parentheses and names in lowercase text, from ``position`` to the first newline or invalid character."""
    while match := _TOKEN.match(text, position):
        yield match[1]
        position = match.end()


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert the leading expression in ``tokens`` to postfix notation, ignoring any trailing text.

    WITH binds tighter than AND, and AND tighter than OR. WITH takes a single licence and a single exception.
    """
    output, operator_stack = [], []
    depth = 0
    expects_operand = True
    allows_exception = False
    for token in tokens:
        is_exception = operator_stack[-1:] == ["with"]
        if expects_operand and token == "(" and not is_exception:
            operator_stack.append(token)
            depth += 1
        elif expects_operand:
            if token in PRECEDENCE or token in ("(", ")"):
                raise MalformedExpression(f"a name is missing before {token!r}")
            output.append(token)
            expects_operand = False
            allows_exception = not is_exception
        elif token in PRECEDENCE:
            if token == "with" and not allows_exception:
                raise MalformedExpression("an exception applies to a single licence")
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth, allows_exception = depth - 1, False
        else:
            break
    if expects_operand or depth:
        raise MalformedExpression("the expression is unfinished")
    return output + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> LicenseTerms:
    """Evaluate a postfix expression to its permissiveness score and licence families.

    OR offers a choice of licences, so it takes the higher score. AND requires both, so it takes the lower.
    """
    stack, families = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token in ("and", "or"):
            stack.append((min if token == "and" else max)(stack.pop(), stack.pop()))
        elif next_token == "with":
            stack[-1] = (
                max(stack[-1], PERMISSIVENESS["lgpl"])
                if token.startswith(LINKING_EXCEPTIONS)
                else stack[-1]
            )
        elif token != "with":
            families.add(family(token))
            stack.append(PERMISSIVENESS[family(token)])
    return LicenseTerms(stack.pop(), frozenset(families))
