"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.settings import COMPLETED

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_all(**expressions: ColumnOrName) -> list[Column]:
    """Alias each expression by its keyword, for use in ``select`` and ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def all_not_null(*col_names: str) -> Column:
    """Return true where all of the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def is_completed() -> Column:
    """Return true for completed orders or order lines, which count toward revenue."""
    return F.col("order_status") == COMPLETED
