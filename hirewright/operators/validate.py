"""Record validation: null tokens, required fields, timestamps, numbers and column limits.

Statuses that need no stored table are decided here, in this order: blank, invalid,
uncoercible. The checks are computed in layers (texts, then typed values, then checks),
each referring to the previous layer's columns, so every expression is evaluated once and
the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import TableContract
from hirewright.functions.nulls import normalize_null
from hirewright.functions.numbers import fits_int32, truncate_to_long
from hirewright.functions.text import unquote_field
from hirewright.functions.timestamps import parse_utc_timestamp

# Invalid-row reasons, in the order they are given.
NULL_FIELD = "null_field"
BAD_TIMESTAMP = "bad_timestamp"

CHECK_COLUMNS = ["blank", "first_missing", "error", "bad_number", "limit_column", "pre_status"]


def first_of(pairs: list[tuple[Column, str]]) -> Column:
    """Name of the first column whose condition holds, else null."""
    expr = None
    for cond, name in pairs:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def text_columns(df: DataFrame, contract: TableContract, fields: str = "fields") -> DataFrame:
    """Replace the raw ``fields`` array by the contract's texts ``t_<column>``.

    Texts are unquoted, empty fields and null tokens become null, short records are
    padded with nulls.
    """
    keep = [c for c in df.columns if c != fields]
    raw = df.select(*keep, *[unquote_field(F.get(F.col(fields), i)).alias(f"t_{c}") for i, c in enumerate(contract.columns)])
    return raw.select(*keep, *[normalize_null(F.col(f"t_{c}")).alias(f"t_{c}") for c in contract.columns])


def typed_columns(df: DataFrame, contract: TableContract) -> DataFrame:
    """Add the typed value of each text: integers truncated toward zero, times in UTC."""
    out = []
    for c in contract.columns:
        t = F.col(f"t_{c}")
        if c in contract.integer_columns:
            out.append(truncate_to_long(t).alias(c))
        elif c in contract.timestamp_columns:
            out.append(parse_utc_timestamp(t).alias(c))
        else:
            out.append(t.alias(c))
    return df.select("*", *out)


def limit_column(contract: TableContract) -> Column:
    """First column, in contract order, breaking a stored limit: text too long or an
    integer outside 32 bits. Null when the row fits."""
    limits = dict(contract.text_limits)
    pairs = []
    for c in contract.columns:
        if c in contract.integer_columns:
            pairs.append((~fits_int32(F.col(c)), c))
        elif c in limits:
            pairs.append((F.length(F.col(c)) > limits[c], c))
    return first_of(pairs)


def check_columns(df: DataFrame, contract: TableContract) -> DataFrame:
    """Add the checks of typed records (see ``CHECK_COLUMNS``)."""
    text = {c: F.col(f"t_{c}") for c in contract.columns}
    blank = F.lit(True)
    for c in contract.columns:
        blank = blank & text[c].isNull()
    first_missing = first_of([(text[c].isNull(), c) for c in contract.required_columns])
    bad_ts = F.lit(False)
    for c in contract.timestamp_columns:
        bad_ts = bad_ts | (text[c].isNotNull() & F.col(c).isNull())
    ints = [c for c in contract.columns if c in contract.integer_columns]
    checked = df.select(
        "*",
        blank.alias("blank"),
        first_missing.alias("first_missing"),
        bad_ts.alias("_bad_ts"),
        first_of([(F.col(c).isNull(), c) for c in ints]).alias("bad_number"),
        limit_column(contract).alias("limit_column"),
    )
    error = F.when(F.col("first_missing").isNotNull(), F.lit(NULL_FIELD)).when(F.col("_bad_ts"), F.lit(BAD_TIMESTAMP))
    checked = checked.withColumn("error", error).drop("_bad_ts")
    pre_status = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("error").isNotNull(), F.lit("invalid"))
        .when(F.col("bad_number").isNotNull(), F.lit("uncoercible"))
    )
    return checked.withColumn("pre_status", pre_status)


def check_records(df: DataFrame, contract: TableContract, fields: str = "fields") -> DataFrame:
    """Texts, typed values and checks of records held as raw field arrays."""
    return check_columns(typed_columns(text_columns(df, contract, fields), contract), contract)
