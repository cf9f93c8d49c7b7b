"""Rounding and exact sums of sensor measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, rint, when


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def _rounded_hundredths_sql(value: str) -> str:
    lower_bound = f"rint(abs({value}) * 100 - 0.5D)"
    return f"signum({value}) * ({lower_bound} + int(abs({value}) >= (2 * {lower_bound} + 1) / 200))"


def round_measure(expression: str) -> Column:
    """Round a SQL expression to two decimals, with ties away from zero. Non-finite values become null.

    Ties are based on the decimal representation, so 21.005 rounds to 21.01. Spark's `round` does this
    by converting every value to a string. Comparing against the double nearest the midpoint gives the
    same result several times faster, as long as the double has enough precision.
    """
    value = f"double({expression})"
    return expr(
        f"CASE WHEN abs({value}) < 0.005D THEN 0D"
        f" WHEN abs({value}) < 1E12 THEN {_rounded_hundredths_sql(value)} / 100"
        f" WHEN abs({value}) < double('Infinity') THEN round({value}, 2) END"
    )


def to_kilowatts(watts: str = "power_consumption") -> Column:
    return round_measure(f"{watts} / 1000")


def to_hundredths(value: Column | str) -> Column:
    """Scale a two-decimal value to a whole number of hundredths, stored as a double.

    Integer-valued doubles sum exactly in any order up to 2^53. Unlike integers or decimals, they cannot
    fail a job with an overflow error when a faulty sensor sends an extreme value.
    """
    value = col(value) if isinstance(value, str) else value
    return rint(value * 100)


def to_decimal(expression: str, decimal_type: str) -> Column:
    """Round like `round_measure` and convert to `decimal_type`. The value must be finite and fit that type.

    Avoids a direct cast, which would convert every value to a string.
    """
    return expr(
        f"CAST(bigint({_rounded_hundredths_sql(f'double({expression})')}) * 0.01BD AS {decimal_type})"
    )


def exact_sum(value: Column | str) -> Column:
    """Sum two-decimal values independently of row order. Returns null if there are no values."""
    return F.sum(to_hundredths(value)) / 100


def exact_mean(value: Column | str) -> Column:
    """Average two-decimal values independently of row order. Returns null if there are no values."""
    return avg(to_hundredths(value)) / 100


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))
