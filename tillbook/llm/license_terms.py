"""License families, permissiveness scores and SPDX expression evaluation."""

import re
from collections.abc import Mapping
from typing import NamedTuple

UNKNOWN = "unknown"

# Permissiveness of each license family, from 0 (no reuse) to 1 (unconditional reuse).
PERMISSIVENESS = {
    "public-domain": 1.0,
    "apache": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "mit": 0.9,
    "cc-by": 0.8,
    "cc-by-sa": 0.6,
    "lgpl": 0.6,
    "mpl": 0.6,
    "gfdl": 0.4,
    "gpl": 0.4,
    "agpl": 0.3,
    UNKNOWN: 0.2,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "reserved": 0.0,
}

# SPDX identifiers that do not begin with the name of their family.
_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

# SPDX exceptions that allow linking, which makes a copyleft license as permissive as the LGPL.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall",
    "llvm-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(
    r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)", re.ASCII | re.IGNORECASE
)


class LicenseTerms(NamedTuple):
    """The license families in an expression and the score of its most permissive option."""

    families: frozenset[str]
    freedom: float


class MalformedExpression(ValueError):
    """Raised when an operand or parenthesis is missing, or ``WITH`` has a compound operand."""


def get_license_family(identifier: str) -> str:
    """Return the most specific family of a lower-case SPDX id, such as ``cc-by-nc-sa-4.0``."""
    parts = identifier.split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (prefix for prefix in prefixes if prefix in PERMISSIVENESS),
        _ALIASES.get(parts[0], UNKNOWN),
    )


def to_postfix(text: str, offset: int = 0) -> list[str]:
    """Convert the expression at ``offset`` to postfix using Dijkstra's shunting-yard algorithm.

    Parsing stops at the end of the line, or earlier if an operand is followed by a non-operator.
    """
    output = []
    operator_stack = []
    paren_depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, offset):
        token, offset = match[1].lower(), match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            paren_depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and paren_depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            paren_depth -= 1
        else:
            break
    if expects_operand or paren_depth:
        raise MalformedExpression("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(
    postfix: list[str], permissiveness: Mapping[str, float] = PERMISSIVENESS
) -> LicenseTerms:
    """Evaluate a postfix SPDX expression.

    ``OR`` takes the more permissive score, ``AND`` the stricter, and ``WITH`` may relax a license.
    """

    def to_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        family = get_license_family(operand.removesuffix("+"))
        return LicenseTerms(frozenset([family]), permissiveness[family])

    operands: list[str | LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token != "with":
            left = to_terms(left)
            right = to_terms(right)
            combine = max if token == "or" else min
            result = LicenseTerms(
                left.families | right.families, combine(left.freedom, right.freedom)
            )
        elif isinstance(left, str) and isinstance(right, str):
            result = to_terms(left)
            if right.startswith(_LINKING_EXCEPTIONS):
                result = result._replace(
                    freedom=max(result.freedom, permissiveness["lgpl"])
                )
        else:
            raise MalformedExpression("WITH joins one licence and one exception")
        operands.append(result)
    return to_terms(operands.pop())
