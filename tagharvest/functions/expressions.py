"""Search expressions: words, "quoted phrases" and #hashtags joined by AND, OR, NOT and parentheses.

NOT binds before AND, and AND before OR.  The operators are written in capitals, and every two
terms need one between them.  Case doesn't matter in terms; accents and Unicode form do.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import regex

WORD = r"[\p{L}\p{M}\p{N}_]+"
_TOKEN = regex.compile(rf'\s*(?:"(?P<phrase>[^"]*)"|(?P<term>#?{WORD})|(?P<sign>[()]))')
_OPERATORS = ("AND", "OR", "NOT")


@dataclass(frozen=True)
class Term:
    """Words that follow one another; a hashtag is one word that starts with '#'."""

    words: tuple[str, ...]


@dataclass(frozen=True)
class Node:
    """``NOT`` with one part, or ``AND`` or ``OR`` with two or more."""

    name: str
    parts: tuple[Node | Term, ...]


def _tokens(expression: str) -> Iterator[str | Term]:
    """Operators and parentheses as strings, all else as terms."""
    at, end = 0, len(expression.rstrip())
    while at < end:
        found = _TOKEN.match(expression, at)
        if found is None:
            raise ValueError(f"cannot read {expression[at:].strip()!r} in the search expression {expression!r}")
        at = found.end()
        if found["phrase"] is not None:
            words = regex.findall(WORD, found["phrase"])
            if not words:
                raise ValueError(f"a phrase without words in the search expression {expression!r}")
            yield Term(tuple(word.upper() for word in words))
        elif found["sign"] or found["term"] in _OPERATORS:
            yield found["sign"] or found["term"]
        else:
            yield Term((found["term"].upper(),))


def parse(expression: str) -> Node | Term:
    """The expression as a tree; one that breaks the rules is a ValueError."""
    tokens = [*_tokens(expression), None]
    at = 0

    def take(*wanted: str) -> bool:
        nonlocal at
        found = isinstance(tokens[at], str) and tokens[at] in wanted
        at += found
        return found

    def joined(name: str, part: Callable[[], Node | Term]) -> Node | Term:
        parts = [part()]
        while take(name):
            parts.append(part())
        return parts[0] if len(parts) == 1 else Node(name, tuple(parts))

    def single() -> Node | Term:
        nonlocal at
        if take("NOT"):
            return Node("NOT", (single(),))
        if take("("):
            inner = either()
            if not take(")"):
                raise ValueError(f"a parenthesis is not closed in the search expression {expression!r}")
            return inner
        if not isinstance(tokens[at], Term):
            raise ValueError(f"a term is missing in the search expression {expression!r}")
        at += 1
        return tokens[at - 1]

    def either() -> Node | Term:
        return joined("OR", lambda: joined("AND", single))

    tree = either()
    if tokens[at] is not None:
        raise ValueError(f"an operator is missing or misplaced in the search expression {expression!r}")
    return tree


def terms(tree: Node | Term) -> set[Term]:
    """All terms of an expression."""
    return {tree} if isinstance(tree, Term) else set().union(*map(terms, tree.parts))


def evaluate(tree: Node | Term, holds: Callable[[Term], Any], negate: Callable[[Any], Any] = operator.not_) -> Any:
    """Value of the expression, given that of each term: truth values, or Spark columns with
    ``operator.invert`` to negate them."""
    if isinstance(tree, Term):
        return holds(tree)
    parts = [evaluate(part, holds, negate) for part in tree.parts]
    if tree.name == "NOT":
        return negate(parts[0])
    return reduce(operator.and_ if tree.name == "AND" else operator.or_, parts)
