"""Helpers for building ``CASE WHEN`` expressions from ordered rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Outcome = Column | str | int | None


def first_match(
    rules: Iterable[tuple[Column, Outcome]], default: Outcome = None
) -> Column:
    """Return the outcome of the first matching rule, or ``default``. Null conditions are treated as false."""
    case_expr = None
    for condition, outcome in rules:
        case_expr = (
            F.when(condition, outcome)
            if case_expr is None
            else case_expr.when(condition, outcome)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, i.e. for the rows that filtering on it would drop."""
    return ~condition.eqNullSafe(True)
