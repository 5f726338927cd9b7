"""Exact monetary arithmetic. Running sums use integer cents, which sum faster than decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.domain import MAX_AMOUNT
from fraudloom.functions.logic import ColumnOrName, as_column, is_true

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

_PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_plain_number(text: ColumnOrName) -> Column:
    """Return whether a string consists of digits with an optional sign and decimal point.

    Currency symbols, commas and exponents are rejected.
    """
    return is_true(as_column(text).rlike(_PLAIN_NUMBER))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain number, rounding half up to cents; return null on invalid input or overflow."""
    return F.when(is_plain_number(text), as_column(text).try_cast(MONEY))


def is_plausible(amount: ColumnOrName) -> Column:
    """Return whether an amount is positive and at most `MAX_AMOUNT`, or false if it is null."""
    amount = as_column(amount)
    return is_true((amount > 0) & (amount <= MAX_AMOUNT))


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 and cast to `MONEY_TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum the non-null amounts, optionally filtered by `where`; return 0 if there are none."""
    filtered_amount = (
        amount if where is None else F.when(as_column(where), as_column(amount))
    )
    return coalesce_zero(F.sum(filtered_amount))


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(
        MONEY_TOTAL
    )


def square_cents(cents: ColumnOrName) -> Column:
    """Square an amount in cents using exact decimal arithmetic."""
    decimal_cents = as_column(cents).cast("decimal(13,0)")
    return decimal_cents * decimal_cents


def stddev_from_sums(count: Column, sum_cents: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation in cents from a count, sum and sum of `square_cents`.

    For numerical stability, the sum of squares is centered on the integer part of the mean before
    casting to double. Identical amounts therefore give exactly 0, and large amounts do not lose
    precision. Returns null for fewer than two values.
    """
    count = F.when(count > 1, count)
    int_mean = F.call_function("div", sum_cents, count)
    remainder = sum_cents % count
    centered_squares = sum_squares - int_mean.cast("decimal(13,0)") * (
        sum_cents + remainder
    ).cast("decimal(19,0)")
    return F.sqrt(
        (centered_squares.cast("double") - remainder * (remainder / count))
        / (count - 1)
    )
