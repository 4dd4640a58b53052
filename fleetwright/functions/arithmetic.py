"""Integer arithmetic on columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide a non-negative integer column without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer column by ``divisor``, rounding up."""
    return dividend if divisor == 1 else floor_div(dividend + (divisor - 1), divisor)


def excess(value: Column, threshold: Column) -> Column:
    """Return ``max(value - threshold, 0)``."""
    return F.greatest(value - threshold, F.lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    columns = list(columns)
    return reduce(operator.add, columns) if columns else F.lit(0).cast("long")


def weighted_sum(weights: Iterable[int], columns: Iterable[Column]) -> Column:
    """Return the row-wise weighted sum of the columns."""
    return sum_columns(
        column if weight == 1 else column * int(weight)
        for weight, column in zip(weights, columns, strict=True)
        if weight
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Other rows contribute 0."""
    return F.sum(F.when(condition, value).otherwise(0))
