"""Null tokens: field texts that stand for a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard CSV null tokens (the pandas default list), matched exactly and case-sensitively.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def normalize_null(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text is null or exactly one of the tokens; the text unchanged otherwise."""
    return F.when(~col.isin(*tokens), col)
