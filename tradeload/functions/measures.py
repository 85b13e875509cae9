"""Column functions for measures given as decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeload.schema import MEASURE_TYPE

# A measure is an optional minus sign, digits, and optionally a point and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def parse_measure(c: Column) -> Column:
    """Decimal text as ``decimal(18,4)``, rounded half away from zero.

    Null when the text is null, is not plain decimal text, or does not fit
    (absolute value of 10**14 or more after rounding).
    """
    return F.when(is_decimal_text(c), c.try_cast(MEASURE_TYPE))


def measure_conforms(c: Column) -> Column:
    """True when the text is null or parses as a measure that fits."""
    return c.isNull() | (is_decimal_text(c) & c.try_cast(MEASURE_TYPE).isNotNull())
