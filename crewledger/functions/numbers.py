"""Exact integer arithmetic and numeric string parsing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, trim, try_divide, when

from crewledger.functions.columns import ColumnOrName, as_column

MAX_INT = 2**31 - 1

_EXPONENT = "(?:[eE][+-]?[0-9]++)?"
_DECIMAL_NUMBER = rf"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT}\z"
_POWER_OF_TEN = rf"^\+?[0.]*+1[0.]*+{_EXPONENT}\z"


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding down. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero; return null if the divisor is 0."""
    magnitude = call_function(
        "div", 2 * F.abs(dividend) + F.abs(divisor), 2 * F.abs(divisor)
    )
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return when(divisor != 0, sign * magnitude)


def row_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return an int as a percentage of a total, rounded once to ``decimal(14,2)``."""
    return _percentage(as_column(part).cast("long"), as_column(whole), precision=14)


def total_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return one bigint total as a percentage of another, rounded once to ``decimal(24,2)``."""
    part, whole = (as_column(total).cast("decimal(19,0)") for total in (part, whole))
    return _percentage(part, whole, precision=24)


def _percentage(part: Column, whole: Column, precision: int) -> Column:
    basis_points = divide_rounded(part * 10_000, whole)
    return (basis_points * lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def exact_mean(column: ColumnOrName) -> Column:
    """Compute the mean of an int column without the rounding error that ``avg`` accumulates."""
    return try_divide(F.sum(column), F.count(column))


def mean_floor(column: ColumnOrName) -> Column:
    """Compute the floored mean of an int column. An int exceeds the mean iff it exceeds this."""
    count = F.count(column)
    return when(count > 0, floor_divide(F.sum(column), count))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; return null if invalid."""
    text = trim(text)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def reads_as_one(text: ColumnOrName) -> Column:
    """Check whether the string represents exactly 1, such as '1', '1.00' or '10e-1'.

    Only powers of ten are compared, because 0.99999999999999999 would round to 1 as a double.
    """
    text = trim(text)
    return when(
        text.rlike(_POWER_OF_TEN), text.try_cast("double").eqNullSafe(1)
    ).otherwise(False)
