"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_rule(func: Callable[[Column], Column]) -> Callable[[Column | str], Column]:
    """Decorate a column function to accept a name or a ``Column``, caching expressions by name."""
    cached_by_name = cache(lambda name: func(F.col(name)))

    @wraps(func)
    def wrapper(column: Column | str) -> Column:
        return cached_by_name(column) if isinstance(column, str) else func(column)

    return wrapper


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that downstream filters and joins reuse their computed values.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    re-evaluates every regular expression. The output of a single-row generator is not inlined,
    while filters on other columns are still pushed down to the scan.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
