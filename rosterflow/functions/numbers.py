"""Exact integer arithmetic and numeric string parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\s*+\z"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient rounded down, including for negative dividends."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an ASCII integer string, returning null if it is invalid or overflows ``data_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))
