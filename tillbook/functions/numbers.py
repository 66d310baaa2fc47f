"""Exact arithmetic on quantities and money. Decimals keep sums independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when
from pyspark.sql.types import DataType

from tillbook.schemas import FEED_NUMBER, TOTAL

_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
# Matches zero with any exponent, or a number that underflows to zero. Casting would expand the power of ten first.
_EFFECTIVE_ZERO_PATTERN = (
    rf"[+-]?(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+|{_DECIMAL_PATTERN}[eE]-0*[1-9]\d{{4,}}"
)


def parse_number(text: Column) -> Column:
    """Parse trimmed text such as '+4', '6.0' or '1e2' to six decimal places; null on invalid input or overflow."""
    number = text.try_cast(FEED_NUMBER)
    return (
        when(text.rlike(rf"^{_DECIMAL_PATTERN}\z"), number)
        .when(
            text.rlike(rf"^(?:{_EFFECTIVE_ZERO_PATTERN})\z"), lit(0).cast(FEED_NUMBER)
        )
        .when(text.rlike(rf"^{_DECIMAL_PATTERN}[eE][+-]?0*\d{{1,4}}\z"), number)
    )


def total(amount: Column | str, data_type: DataType | str = TOTAL) -> Column:
    """Return the exact sum of a group's amounts, treating nulls and empty groups as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return `dividend / divisor` rounded once, half away from zero, or null if the divisor is 0.

    Spark rounds the quotient of high-precision decimals to six places, so double rounding can be off by
    one in the last digit. Rounding based on the remainder is exact.
    """
    scaled_dividend = F.abs(dividend) * 10**scale
    abs_divisor = F.abs(divisor)
    remainder = try_mod(scaled_dividend, abs_divisor)
    quotient = try_divide(scaled_dividend - remainder, abs_divisor).cast(
        "decimal(30,0)"
    )
    rounded = quotient + (remainder * 2 >= abs_divisor).cast("int")
    sign = when((dividend < 0) != (divisor < 0), -1).otherwise(1)
    return (rounded * sign * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(24,{scale})"
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
