"""Parse SPDX license expressions and classify them by how much they restrict reuse."""

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    PROPRIETARY = 5
    UNKNOWN = 6


# License families, identified by SPDX identifier prefix.
_FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    LicenseCategory.PERMISSIVE: ("apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"),
    LicenseCategory.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseCategory.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl"),
    LicenseCategory.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    LicenseCategory.PROPRIETARY: ("all-rights-reserved",),
}
_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families
}

# Prefixes of SPDX exceptions that allow linking, which downgrades copyleft to weak copyleft.
_LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_VERSION_SUFFIX = re.compile(r"(\.0)?(\+|-only|-or-later)?\.?$")


class ExpressionResult(NamedTuple):
    labels: list[str]
    terms: LicenseCategory


def classify_license(label: str) -> LicenseCategory:
    """Return the category of the longest family prefix that matches the label."""
    families = [
        family for family in _CATEGORY_BY_FAMILY if f"{label}-".startswith(f"{family}-")
    ]
    return (
        _CATEGORY_BY_FAMILY[max(families, key=len)]
        if families
        else LicenseCategory.UNKNOWN
    )


def evaluate(expression: str) -> ExpressionResult | None:
    """Return the license labels and category of a lowercase expression, or None if it is malformed.

    `or` takes the less restrictive operand, `and` the more restrictive, and `with` applies an
    exception. Labels are identifiers without a trailing `.0`, `+`, `-only` or `-or-later`.
    """
    postfix = _to_postfix(_TOKEN.findall(expression))
    if postfix is None:
        return None
    labels: set[str] = set()

    def resolve_operand(operand: str | LicenseCategory) -> LicenseCategory:
        if isinstance(operand, LicenseCategory):
            return operand
        label = _VERSION_SUFFIX.sub("", operand, count=1)
        labels.add(label)
        return classify_license(label)

    stack: list[str | LicenseCategory] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_operand(left), resolve_operand(right)
                )
            )
        elif isinstance(left, LicenseCategory) or isinstance(right, LicenseCategory):
            return None
        elif resolve_operand(left) == LicenseCategory.COPYLEFT and right.startswith(
            _LINKING_EXCEPTIONS
        ):
            stack.append(LicenseCategory.WEAK_COPYLEFT)
        else:
            stack.append(resolve_operand(left))
    category = resolve_operand(stack.pop())
    return ExpressionResult(sorted(labels), category)


def _to_postfix(tokens: list[str]) -> list[str] | None:
    """Convert to postfix with Dijkstra's shunting-yard algorithm, ignoring text after a complete expression."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True

    def pop_operators(min_precedence: int) -> None:
        while (
            operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            output.append(operator_stack.pop())

    for token in tokens:
        must_follow_operand = token == ")" or token in _PRECEDENCE
        if must_follow_operand == expects_operand:
            break
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            pop_operators(1)
            if not operator_stack:
                break
            operator_stack.pop()
        elif token in _PRECEDENCE:
            pop_operators(_PRECEDENCE[token])
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    pop_operators(1)
    return None if expects_operand or operator_stack else output
