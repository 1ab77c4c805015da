"""Numeric expressions that safely handle null, NaN and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    rint,
    try_divide,
    when,
)

# IEEE 754 half precision: stored fraction bits, smallest normal exponent and largest finite value.
_HALF_FRACTION_BITS = 10
_HALF_MIN_EXPONENT = -14
_HALF_MAX = 65504.0


def is_number(column: str) -> Column:
    """Check that a value is neither null nor NaN."""
    return col(column).isNotNull() & ~isnan(column)


def is_positive(column: str) -> Column:
    """Check that a value is positive. NaN is excluded explicitly because Spark orders it above every number."""
    return (col(column) > 0) & ~isnan(column)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, handling zero and null like ``safe_divide``."""
    return safe_divide(part * 100, total)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places. Avoids ``round``, which allocates a decimal for every row."""
    return rint(amount * 100) / 100


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))


def to_half_precision(value: Column) -> Column:
    """Round to the nearest half-precision value (ties to even) and return it as a double."""
    exponent = greatest(floor(log2(F.abs(value))), lit(_HALF_MIN_EXPONENT))
    step = F.pow(lit(2.0), exponent - _HALF_FRACTION_BITS)
    rounded = rint(value / step) * step
    return when(F.abs(rounded) <= _HALF_MAX, rounded).otherwise(value * float("inf"))
