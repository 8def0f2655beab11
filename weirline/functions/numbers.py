"""Numeric parsing for messages and 32-bit integer arithmetic for balances.

The results are the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftleft, shiftright, when

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
INT64_MIN = -(2**63)

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def decimal_value(text: Column) -> Column:
    """Parse a decimal string to the nearest double, or return null if it is invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def fits_int32(value: Column) -> Column:
    """Check whether a double fits in an int32 after truncation toward zero."""
    return (value > float(INT32_MIN - 1)) & (value < float(INT32_MAX + 1))


def try_truncate_int32(value: Column) -> Column:
    """Truncate a double toward zero, returning null on int32 overflow."""
    return when(fits_int32(value), value.cast("int"))


def truncate_and_clamp_int32(value: Column) -> Column:
    """Truncate a double toward zero and clamp it to the int32 range, preserving nulls."""
    return (
        when(value > float(INT32_MAX), INT32_MAX)
        .when(value < float(INT32_MIN), INT32_MIN)
        .otherwise(value.cast("int"))
    )


def wrap_int32(total: Column) -> Column:
    """Wrap a bigint to a signed int32, modulo 2**32.

    Wrapping once at the end is equivalent to wrapping after every addition, so sums can be
    partially aggregated in any order.
    """
    return shiftright(shiftleft(total.cast("bigint"), 32), 32).cast("int")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
