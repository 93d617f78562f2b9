"""Helpers for boolean and numeric Column expressions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_among(value: Column, allowed: Collection | None) -> Column:
    """Return whether ``value`` is in ``allowed`` (which may contain None); true if it is unset."""
    if allowed is None:
        return F.lit(True)
    matches = value.isin([item for item in allowed if item is not None])
    return matches | value.isNull() if None in allowed else matches


def first_label(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def round_for_comparison(value: Column) -> Column:
    """Round a mean or ratio so that floating-point summation order does not affect comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def rounding_lower_bound(threshold: float) -> float:
    """Return the smallest value that ``round_for_comparison`` rounds up to ``threshold``.

    Use it to test against the threshold without rounding.
    """
    return threshold - 0.5 * 10**-COMPARISON_DECIMALS


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))
