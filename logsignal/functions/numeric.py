"""Numeric column expressions with explicit handling of zero and non-finite values.

Spark returns NULL (or raises, under ANSI mode) where Java and numpy give NaN
or Infinity, so every division in the library goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def ratio_nan_inf(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NaN for 0/0 and +/-Infinity for n/0."""
    num_d = num.cast("double")
    den_d = den.cast("double")
    return (
        F.when(den_d != 0, num_d / den_d)
        .when(num_d == 0, F.lit(float("nan")))
        .when(num_d > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def range_deviation(hi: Column, lo: Column, total: Column) -> Column:
    """``(hi - lo) / total``, or 0 when the total is 0 (not a standard deviation)."""
    return F.when(total == 0, F.lit(0.0)).otherwise((hi - lo).cast("double") / total.cast("double"))


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite double, else NULL (NaN and infinities dropped)."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def is_finite(c: Column) -> Column:
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def java_double_text(c: Column) -> Column:
    """A number as Java prints a double: ``44.0``, ``1.0E7``, ``5.0E-4``, ``NaN``, ``Infinity``.

    Spark's double-to-string cast follows Java's shortest round-trip format.
    """
    return c.cast("double").cast("string")


def parse_double(c: Column) -> Column:
    """Parse text written as Java doubles (``NaN`` and ``Infinity`` included); NULL if not a number."""
    return c.try_cast("double")
