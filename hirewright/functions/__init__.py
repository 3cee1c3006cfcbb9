"""Column functions used by validation and reports; all are native Spark expressions."""

from hirewright.functions.nulls import NULL_TOKENS, normalize_null
from hirewright.functions.numbers import fits_int32, is_decimal_text, truncate_to_long
from hirewright.functions.text import unquote_field
from hirewright.functions.timestamps import parse_utc_timestamp, year_bounds, year_quarter

__all__ = [
    "NULL_TOKENS",
    "normalize_null",
    "fits_int32",
    "is_decimal_text",
    "truncate_to_long",
    "unquote_field",
    "parse_utc_timestamp",
    "year_bounds",
    "year_quarter",
]
