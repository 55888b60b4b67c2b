"""Sums and ratios that are reproducible across machines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, when


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0.

    Rounding uses integer arithmetic because floating point cannot represent ties such as
    57 / 200 exactly. The denominator must not be negative.
    """
    scale = 10**decimals
    dividend = F.abs(numerator).cast("decimal(28,0)")
    divisor = nullif(denominator, lit(0)).cast("decimal(28,0)")
    scaled_ratio = call_function("div", dividend * (2 * scale) + divisor, divisor * 2)
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale
