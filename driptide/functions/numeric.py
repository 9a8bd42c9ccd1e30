"""Guards for floating-point measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log1p, when

from driptide.functions.columns import as_column

# Sums of rates and volumes that differ by less than this are treated as equal.
TOLERANCE = 1e-6


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero."""
    return is_finite(value) & (as_column(value) > 0)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return when(is_positive(value), as_column(value))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is negative or near zero."""
    denominator = as_column(denominator)
    return when(denominator >= TOLERANCE, as_column(numerator) / denominator)


def log_volume(ml: Column | str) -> Column:
    """Return ln(1 + ml) to compress the long tail. Null and negative volumes map to 0."""
    return log1p(greatest(ml, lit(0.0)))
