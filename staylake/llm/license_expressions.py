"""Parse and evaluate SPDX license expressions such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`."""

from __future__ import annotations

import re

# License restriction scores, from least to most restrictive.
FREE = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
NO_GRANT = 1.0

# License families as (label, SPDX identifier prefix pattern, restriction score).
FAMILIES = (
    ("cc0", "cc0", FREE),
    ("public-domain", "unlicense|pddl|cc-pddc", FREE),
    ("mit", "mit|x11", PERMISSIVE),
    ("apache", "apache", PERMISSIVE),
    ("bsd", "0?bsd", PERMISSIVE),
    ("isc", "isc", PERMISSIVE),
    ("zlib", "zlib", PERMISSIVE),
    ("boost", "bsl", PERMISSIVE),
    ("python", "python|psf", PERMISSIVE),
    ("lgpl", "lgpl", WEAK_COPYLEFT),
    ("mpl", "mpl", WEAK_COPYLEFT),
    ("epl", "epl", WEAK_COPYLEFT),
    ("cddl", "cddl", WEAK_COPYLEFT),
    ("gpl", "gpl", COPYLEFT),
    ("agpl", "agpl", COPYLEFT),
    ("gfdl", "gfdl", COPYLEFT),
    ("eupl", "eupl", COPYLEFT),
    ("odbl", "odbl", COPYLEFT),
    ("cc-by-nc", "cc-by-nc", LIMITED_USE),
    ("cc-by-nd", "cc-by-nd", LIMITED_USE),
    ("cc-by-sa", "cc-by-sa", COPYLEFT),
    ("cc-by", "cc-by", PERMISSIVE),
    ("reserved", "none|unlicensed", NO_GRANT),
)
UNKNOWN = "unknown"
RESTRICTIONS = {label: restriction for label, _, restriction in FAMILIES} | {
    UNKNOWN: NO_GRANT
}

_FAMILY = re.compile(
    f"(?:{'|'.join(f'({prefix})' for _, prefix, _ in FAMILIES)})(?![a-z])",
    re.IGNORECASE,
)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


class MalformedExpression(ValueError):
    pass


def get_license_label(identifier: str) -> str:
    """Return the label of the first entry in `FAMILIES` that matches the identifier, or `UNKNOWN`."""
    match = _FAMILY.match(identifier)
    return FAMILIES[match.lastindex - 1][0] if match else UNKNOWN


def to_postfix(text: str, pos: int = 0) -> tuple[list[str], int]:
    """Parse the expression at `pos` with the shunting-yard algorithm; return its postfix tokens and end offset.

    Operators are case-insensitive, with precedence WITH > AND > OR. Parsing stops at the end of the
    line, or when a complete expression is followed by other text.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, pos):
        token = match[1]
        precedence = _PRECEDENCE.get(token.upper())
        if expects_operand and (precedence or token == ")"):
            raise MalformedExpression(f"A license is missing before {token!r}.")
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand:
            output.append(token)
            expects_operand = False
        elif precedence:
            while (
                operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= precedence
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token.upper())
            expects_operand = True
        elif token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
        pos = match.end()
    if expects_operand or depth:
        raise MalformedExpression("The expression is not complete.")
    return output + operator_stack[::-1], pos


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """Return the license labels and restriction score of a postfix expression.

    OR takes the lower score, AND takes the higher, and a WITH exception downgrades copyleft to weak copyleft.
    """
    stack: list[tuple[set[str], float, bool]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = get_license_label(token)
            stack.append(({label}, RESTRICTIONS[label], True))
            continue
        (right_labels, right, right_is_identifier), (
            left_labels,
            left,
            left_is_identifier,
        ) = (stack.pop(), stack.pop())
        if token != "WITH":
            stack.append(
                (
                    left_labels | right_labels,
                    (min if token == "OR" else max)(left, right),
                    False,
                )
            )
        elif left_is_identifier and right_is_identifier:
            stack.append(
                (left_labels, WEAK_COPYLEFT if left == COPYLEFT else left, False)
            )
        else:
            raise MalformedExpression("WITH joins one license and one exception.")
    return stack[0][:2]
