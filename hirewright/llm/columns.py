"""Column expressions that several text operators share; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of ``text`` without white space (space, tab, line ends); none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    split = F.split(trimmed, r"[ \x09-\x0D]+")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(split)


def text_mark(text: Column) -> Column:
    """A 128-bit fingerprint of a text; null counts as empty."""
    content = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(content).alias("a"), F.xxhash64(F.lit("second"), content).alias("b"))


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Each row of ``df`` as one struct, ``row``, beside new columns.

    Whatever its own columns are called, they cannot clash with the new ones;
    ``select("row.*")`` brings them back.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(name) for name, c in columns.items()])
