"""ISO 8601 timestamps read as UTC instants, and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally a time (minutes, seconds, up to six fraction digits) after T or one
# space, and optionally a zone (Z or +hh:mm / -hh:mm) after the time.
ISO_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)
HAS_ZONE = r"(?:Z|[+-]\d{2}:\d{2})$"
# Layout handed to the parser once the text has passed ISO_TIMESTAMP and carries a zone.
PARSE_PATTERN = "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSSSSS]]]XXX"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant_to_utc_ntz(instant: Column) -> Column:
    """A timestamp with zone as its UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_NTZ))


def parse_utc_timestamp(text: Column) -> Column:
    """The instant written in ``text``, as a UTC timestamp without zone; null when invalid.

    Without a zone the time is taken as UTC and a date alone is midnight. An offset is
    converted: ``2021-12-31T23:30:00-05:00`` gives 2022-01-01 04:30. Impossible dates or
    times (30 February, 24:00, second 60) and any other layout give null.
    """
    zoned = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    instant = F.try_to_timestamp(zoned, F.lit(PARSE_PATTERN))
    return F.when(text.rlike(ISO_TIMESTAMP), instant_to_utc_ntz(instant))


def year_bounds(year: int) -> tuple[Column, Column]:
    """Literal bounds [1 January ``year``, 1 January ``year + 1``) as timestamps without zone.

    A half-open range on the raw column is pushed down to the Parquet scan, where
    ``year(col) = y`` would not be.
    """
    lo = F.expr(f"TIMESTAMP_NTZ'{int(year):04d}-01-01 00:00:00'")
    hi = F.expr(f"TIMESTAMP_NTZ'{int(year) + 1:04d}-01-01 00:00:00'")
    return lo, hi


def year_quarter(col: Column) -> tuple[Column, Column]:
    return F.year(col), F.quarter(col)
