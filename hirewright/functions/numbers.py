"""Lenient numeric reading of id texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, then optionally a point and more digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def is_decimal_text(col: Column) -> Column:
    return col.rlike(DECIMAL_TEXT)


def truncate_to_long(col: Column) -> Column:
    """The number written in ``col`` truncated toward zero, as bigint.

    ``12.0`` and ``12.7`` give 12, ``-3.5`` gives -3. Text that is not a decimal number,
    and numbers beyond the 64-bit range, give null.
    """
    integer_part = F.regexp_extract(col, r"^([+-]?[0-9]+)", 1)
    return F.when(is_decimal_text(col), integer_part.try_cast("bigint"))


def fits_int32(col: Column) -> Column:
    """True when a bigint value fits a 32-bit signed integer (null stays null)."""
    return col.between(INT32_MIN, INT32_MAX)
