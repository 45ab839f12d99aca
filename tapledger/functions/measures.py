"""Expressions for monetary amounts (exact to the cent) and ratios of counts and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# A cast alone would also accept surrounding whitespace and non-ASCII digits.
_NUMBER_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d{1,4})?\z"


def parse_money(text: Column) -> Column:
    """Parse a decimal string as money, rounding half away from zero; return null on invalid input or overflow."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def as_money(amount: Column | str) -> Column:
    """Cast an amount to the money type, treating null as 0.

    Overflow returns null so that a single outlier payment cannot fail the job. Stored statistics
    also retain the exact sum, so the value recovers once a refund brings it back within range.
    """
    return F.coalesce(amount, F.lit(0)).try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount`` as money, returning 0 if there are no non-null values."""
    return as_money(F.sum(amount))


def total(count: Column | str) -> Column:
    """Sum ``count``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two columns in double precision, returning null where the divisor is 0."""
    return F.try_divide(F.col(dividend).cast("double"), F.col(divisor).cast("double"))
