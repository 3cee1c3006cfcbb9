"""CSV uploads held as bytes in a table: file checks and record parsing.

Each upload row carries one whole file in ``content``. A file is decoded and split into
records with one quote-aware regular expression, and the records are exploded with their
position, which keeps file order exactly. Fields are split and checked on the exploded
rows, as plain projections that run in generated code. Per-file facts that need every
record (field counts, usable rows) are aggregates over those rows, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import CONTRACTS, TableContract
from hirewright.functions.text import unquote_field

# One CSV record: unquoted runs without line ends, or quoted sections that may hold commas,
# doubled quotes and line breaks. Lines end with LF or CRLF; a CR alone is text. Empty
# lines produce no match and are skipped.
RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+")++'
# One field of a record prefixed with a comma: the comma, then quoted sections or
# unquoted text up to the next comma.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'

BOM = "﻿"

FILE_COLUMNS = ["file_id", "file_name", "target_table", "received_at"]


def csv_name_accepted(file_name: Column) -> Column:
    """A file name is accepted when it ends with ``.csv`` in any letter case."""
    return F.lower(file_name).endswith(".csv")


def split_fields(record: Column) -> Column:
    """Raw field texts of one record, quotes respected (quoted fields keep their quotes)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def spread_files(uploads: DataFrame) -> DataFrame:
    """Spread upload rows over the session's task slots when the scan gives fewer splits.

    A table of many small files can sit in one Parquet row group, which would parse every
    file in one task; hashing rows by ``file_id`` keeps each file whole in one task. A scan
    that already has enough splits is left as it is, so large inputs are not shuffled.
    """
    slots = uploads.sparkSession.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() < slots:
        return uploads.repartition(slots, "file_id")
    return uploads


def parse_upload_files(uploads: DataFrame) -> DataFrame:
    """One row per upload with its file-level facts and its records as raw text.

    Columns: ``file_id``, ``file_name``, ``target_table``, ``received_at``, ``name_ok``
    (csv_file_filter), ``body_reason`` (empty_file, bad_encoding or unclosed_quote, else
    null), ``header`` (first line without BOM or line end) and ``records`` (the records,
    header record first).
    """
    text = F.col("content").cast("string")
    body = F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    reason = (
        F.when(F.coalesce(F.length(F.col("content")), F.lit(0)) == 0, F.lit("empty_file"))
        .when(text.rlike(r"^\s*$"), F.lit("empty_file"))
        .when(~F.is_valid_utf8(text), F.lit("bad_encoding"))
        .when((quotes % 2) == 1, F.lit("unclosed_quote"))
    )
    staged = spread_files(uploads).select(
        *FILE_COLUMNS,
        csv_name_accepted(F.col("file_name")).alias("name_ok"),
        reason.alias("body_reason"),
        body.alias("_body"),
    )
    # Skipped like all empty lines, but as the first line it sets the field count.
    blank_start = F.when(F.col("_body").rlike(r"^\r?\n"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    records = F.concat(blank_start, F.regexp_extract_all(F.col("_body"), F.lit(RECORD_PATTERN), 0))
    first_line = F.regexp_extract(F.col("_body"), r"^([^\n]*)", 1)
    return staged.select(
        *FILE_COLUMNS, "name_ok", "body_reason",
        F.regexp_replace(first_line, r"\r$", "").alias("header"),
        F.when(F.col("body_reason").isNull(), records).alias("records"),
    )


def as_utf8(content: Column) -> Column:
    """File bytes in UTF-8: bytes that are not, after an optional byte-order mark, are read as ISO-8859-1."""
    bom = F.lit(BOM.encode())
    body = F.when(F.substring(content, 1, len(BOM.encode())) == bom, F.substring(content, len(BOM.encode()) + 1, 2**31 - 1)).otherwise(content)
    return F.when(F.is_valid_utf8(content.cast("string")), content).otherwise(F.encode(F.decode(body, "ISO-8859-1"), "UTF-8"))


def header_places(parsed: DataFrame, contract: TableContract) -> DataFrame:
    """Add ``width``, the header's field count, and ``places``, where it has each of the contract's columns.

    Names match in any letter case and with spaces around them. ``places`` counts from 0 and is
    null unless each column stands in the header exactly once.
    """
    names = F.transform(split_fields(F.get("records", F.lit(0))), lambda f: F.lower(F.trim(F.coalesce(unquote_field(f), F.lit("")))))
    named = parsed.withColumn("_names", names)
    once, places = F.lit(True), []
    for c in contract.columns:
        once = once & (F.size("_names") - F.size(F.array_remove("_names", c)) == 1)
        places.append(F.array_position("_names", c).cast("int") - 1)
    return named.select("*", F.size("_names").alias("width"), F.when(once, F.array(*places)).alias("places")).drop("_names")


def records_by_name(located: DataFrame, contract: TableContract) -> DataFrame:
    """One row per data record of files whose ``places`` are known: ``record``, ``fields`` in the contract's order.

    ``surplus`` marks records that have a value beyond the header's last column.
    """
    files = located.where(F.col("places").isNotNull())
    rows = files.select("file_id", "received_at", "width", "places", F.posexplode("records").alias("record", "_rec"))
    rows = rows.where(F.col("record") > 0).withColumn("_all", split_fields(F.col("_rec")))
    beyond = F.slice("_all", F.col("width") + 1, F.greatest(F.size("_all") - F.col("width"), F.lit(0)))
    return rows.select(
        "file_id", "received_at", "record",
        F.exists(beyond, lambda f: unquote_field(f).isNotNull()).alias("surplus"),
        F.array(*[F.get("_all", F.get("places", F.lit(i))) for i in range(len(contract.columns))]).alias("fields"),
    )


def raw_records(parsed: DataFrame) -> DataFrame:
    """One row per record of each parseable file: ``pos`` (0 for the header record), ``fields``."""
    exploded = parsed.select("file_id", F.posexplode("records").alias("pos", "_rec"))
    return exploded.select("file_id", "pos", split_fields(F.col("_rec")).alias("fields"))


def records_with_files(parsed: DataFrame) -> DataFrame:
    """The rows of ``raw_records`` with received_at, and each file's facts once, in ``file``.

    The facts stand on the file's first row. A file without records has a row too, with a
    null ``pos``, so one written copy serves for records and files.
    """
    facts = F.struct("file_name", "target_table", "name_ok", "body_reason", "header")
    exploded = parsed.select("file_id", "received_at", facts.alias("file"), F.posexplode_outer("records").alias("pos", "_rec"))
    first = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("file"))
    return exploded.select("file_id", "received_at", first.alias("file"), "pos", split_fields(F.col("_rec")).alias("fields"))


def expected_header(target_table: Column) -> Column:
    """The header a file must carry for its target table; null for an unknown table."""
    expr = None
    for name, contract in CONTRACTS.items():
        cond = target_table == F.lit(name)
        expr = F.when(cond, F.lit(contract.header)) if expr is None else expr.when(cond, F.lit(contract.header))
    return expr


def header_matches(header: Column, target_table: Column) -> Column:
    return F.coalesce(header == expected_header(target_table), F.lit(False))


def field_counts(records: DataFrame, pos: str = "pos", n_fields: Column | None = None, *more: Column) -> DataFrame:
    """Per file: field counts of the first line, of the first data record and of the longest
    data record, and any ``more`` aggregates."""
    size = F.size("fields") if n_fields is None else n_fields
    return records.groupBy("file_id").agg(
        F.max(F.when(F.col(pos) == 0, size)).alias("header_fields"),
        F.max(F.when(F.col(pos) == 1, size)).alias("first_fields"),
        F.max(F.when(F.col(pos) > 0, size)).alias("max_fields"),
        *more,
    )


def integrity_reason() -> Column:
    """First of empty_file, bad_encoding, unclosed_quote, too_many_fields; null when sound.

    Needs the columns of ``parse_upload_files`` and ``field_counts``. Records longer than the
    first line are surplus fields if that line is the right header. Any other first line may
    just be too short, so there a record must also be longer than the first data record.
    """
    right = header_matches(F.col("header"), F.col("target_table"))
    surplus = (F.col("max_fields") > F.col("header_fields")) & (right | (F.col("max_fields") > F.col("first_fields")))
    return F.coalesce(F.col("body_reason"), F.when(surplus, F.lit("too_many_fields")))


def pre_count_verdict(checked: DataFrame, contract: TableContract | None = None) -> Column:
    """First refusal reason decided before rows are counted, else null.

    Needs ``name_ok``, ``target_table``, ``integrity_reason`` and ``header``. Without a
    contract, a target outside the hiring tables is ``unknown_table``.
    """
    verdict = F.when(~F.col("name_ok"), F.lit("bad_extension"))
    if contract is None:
        verdict = verdict.when(~F.coalesce(F.col("target_table").isin(*CONTRACTS.keys()), F.lit(False)), F.lit("unknown_table"))
    return (
        verdict.when(F.col("integrity_reason") == "empty_file", F.lit("empty_file"))
        .when(F.col("integrity_reason").isNotNull(), F.lit("unparseable"))
        .when(~header_matches(F.col("header"), F.col("target_table")), F.lit("bad_header"))
    )


def text_record(fields: Column, contract: TableContract) -> list[Column]:
    """The contract's columns as unquoted texts (empty is null, short records padded)."""
    return [unquote_field(F.get(fields, i)).alias(c) for i, c in enumerate(contract.columns)]
