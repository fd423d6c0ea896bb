"""Numeric helpers for null or non-finite readings, and for bit operations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, log1p, signum, when


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, so a missing reading still counts in the denominator of a mean."""
    return coalesce(value, lit(0))


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < math.inf


def bit_length(number: Column) -> Column:
    """Return the number of bits needed to represent a non-negative integer (0 for zero)."""
    return when(number == 0, 0).otherwise(length(F.bin(number)))


def signed_log(value: Column | str) -> Column:
    """Log-scale a value that spans orders of magnitude, preserving its sign and mapping 0 to 0."""
    return signum(value) * log1p(F.abs(value))
