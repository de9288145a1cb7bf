"""Parses SPDX licence expressions with the shunting-yard algorithm, and scores how much they restrict reuse."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

# Restriction scores by identifier prefix; the first match applies. Scores range from 0 for the public domain, through
# permissive and copyleft licences, up to 1 for terms that forbid commercial use, modification or any reuse.
RESTRICTION_SCORES = {
    ("cc0", "unlicense", "0bsd", "public-domain"): 0.0,
    ("mit", "bsd", "isc", "zlib", "apache", "bsl", "psf"): 0.1,
    ("lgpl", "mpl", "epl", "cddl"): 0.4,
    ("gpl", "gfdl", "eupl", "cc-by-sa"): 0.6,
    ("agpl", "sspl"): 0.7,
    ("cc-by-nc", "cc-by-nd", "busl"): 0.9,
    ("all-rights-reserved", "proprietary"): 1.0,
    ("cc-by",): 0.2,
}
UNKNOWN_RESTRICTION_SCORE = 0.8
# An exception waives part of a licence's conditions.
_EXCEPTION_RESTRICTION_FACTOR = 0.75
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


class LicenceExpression(NamedTuple):
    """An evaluated expression: its fully parenthesized ``text``, its ``licences`` and its ``restriction`` score."""

    text: str
    licences: frozenset[str]
    restriction: float


class _Operand(NamedTuple):
    """A subexpression: the indices of its first and last word, and its restriction score."""

    first: int
    last: int
    restriction: float


def restriction_of(licence: str) -> float:
    """Return the restriction score of a single licence, from 0 to 1."""
    for prefixes, restriction in RESTRICTION_SCORES.items():
        if any(
            licence == prefix or licence.startswith(f"{prefix}-") for prefix in prefixes
        ):
            return restriction
    return UNKNOWN_RESTRICTION_SCORE


def evaluate_expression(text: str) -> LicenceExpression | None:
    """Evaluate the longest valid expression at the start of a lowercase text, or return None. Runs in linear time.

    Operator precedence is ``with``, then ``and``, then ``or``. A licensee may choose either operand of ``or`` but must
    comply with both operands of ``and``, so they take the minimum and maximum restriction score respectively.
    """
    tokens = _tokenize_valid_prefix(text)
    words = [token for token in tokens if token not in "()"]
    open_parens = [0] * len(words)
    close_parens = [0] * len(words)
    operand_indices = count(step=2)
    operands: list[_Operand] = []
    licence_indices: list[int] = []
    for token in _to_postfix(tokens):
        if token not in _PRECEDENCE:
            licence_indices.append(index := next(operand_indices))
            operands.append(_Operand(index, index, restriction_of(token.rstrip("+"))))
            continue
        right, left = operands.pop(), operands.pop()
        if token == "with":
            restriction = left.restriction * _EXCEPTION_RESTRICTION_FACTOR
            del licence_indices[bisect_left(licence_indices, right.first) :]
        else:
            restriction = (min if token == "or" else max)(
                left.restriction, right.restriction
            )
        open_parens[left.first] += 1
        close_parens[right.last] += 1
        operands.append(_Operand(left.first, right.last, restriction))
    if not operands:
        return None
    parenthesized = " ".join(
        "(" * n_open + word + ")" * n_close
        for n_open, word, n_close in zip(open_parens, words, close_parens)
    )
    return LicenceExpression(
        parenthesized,
        frozenset(words[index] for index in licence_indices),
        operands[0].restriction,
    )


def _tokenize_valid_prefix(text: str) -> list[str]:
    """Tokenize the longest complete prefix in which operands and operators alternate and parentheses are balanced."""
    tokens = []
    position = 0
    valid_length = 0
    depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
        depth += (token == "(") - (token == ")")
        if depth < 0 or expects_operand == (token == ")" or token in _PRECEDENCE):
            break
        tokens.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
        if depth == 0 and not expects_operand:
            valid_length = len(tokens)
    return tokens[:valid_length]


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm. Operators are left-associative."""
    operator_stack: list[str] = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)
