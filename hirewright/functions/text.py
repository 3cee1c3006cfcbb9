"""CSV field text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unquote_field(raw: Column) -> Column:
    """The value of one raw CSV field: outer quotes removed and doubled quotes undone.

    An unquoted field is kept exactly as written, spaces included. An empty field is null.
    """
    quoted = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value != "", value)
