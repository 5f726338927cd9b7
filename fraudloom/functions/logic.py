"""Column helpers for rule flags, rates and null handling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions in input order, or an empty array if none match."""
    names = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    return F.array_except(F.array(*names), F.array(F.lit(None).cast("string")))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision; return null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def band_status(rate: Column, bounds: tuple[float, float]) -> Column:
    """Classify a rate as 'low', 'high' or 'ok' (within the inclusive bounds)."""
    low, high = bounds
    return F.when(rate < low, "low").when(rate > high, "high").otherwise("ok")


def sum_where(count: ColumnOrName, condition: Column) -> Column:
    """Sum `count` over the rows matching `condition`; return 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(count))), F.lit(0))
