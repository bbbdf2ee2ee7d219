"""General-purpose column expression helpers."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_from_unix_date,
    explode,
    floor,
    lit,
    transform,
    try_divide,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters read ``value`` instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    clean every text twice. It does not inline generator output, and this generator yields exactly
    one row per input row.
    """
    return explode(array(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
