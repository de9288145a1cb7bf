"""Strict numeric parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN and +inf above every price."""
    return F.when(F.abs(value) < math.inf, value)


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent as a double. ``nan``, ``0x1p3`` and ``1.5d`` return null."""
    is_decimal = text.rlike(r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z")
    return F.when(is_decimal, finite(text.try_cast("double")))


def plain_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. ``1.2K`` and ``1,234`` return null."""
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("long"))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing the ``.0`` suffix found on counts that were stored as floats."""
    return F.when(
        text.rlike(r"\A[+-]?\d++(?:\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast("long"),
    )


def percent_change(new: Column, old: Column) -> Column:
    """Compute the percent change from ``old`` to ``new``, or return null when ``old`` is 0."""
    return finite(100 * (F.try_divide(new, old) - 1))
