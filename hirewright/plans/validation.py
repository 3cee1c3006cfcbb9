"""Checks of hire uploads that need no stored table: the steps a load runs before keys.

All of them read one staged, checked copy of the uploads (``plans.load.stage_uploads``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import HIRES, TableContract
from hirewright.plans.load import StagedUploads, fk_error
from hirewright.sources.uploads import (
    csv_name_accepted,
    field_counts,
    header_matches,
    integrity_reason,
    parse_upload_files,
    raw_records,
    text_record,
)


def csv_file_filter(uploads: DataFrame) -> DataFrame:
    return uploads.select("file_id", "file_name", csv_name_accepted(F.col("file_name")).alias("accepted"))


def file_integrity(uploads: DataFrame) -> DataFrame:
    """Per upload, the first problem that makes it unreadable, else null (and ``ok``)."""
    parsed = parse_upload_files(uploads)
    counts = field_counts(raw_records(parsed))
    files = parsed.drop("records").join(counts, "file_id", "left")
    reason = integrity_reason()
    return files.select("file_id", "target_table", "header", reason.alias("reason"), reason.isNull().alias("ok"))


def file_integrity_check(uploads: DataFrame) -> DataFrame:
    return file_integrity(uploads).select("file_id", "reason", "ok")


def header_check(uploads: DataFrame) -> DataFrame:
    """Header received and whether it is exactly the target table's, for sound files."""
    files = file_integrity(uploads).where(F.col("ok"))
    return files.select("file_id", "header", header_matches(F.col("header"), F.col("target_table")).alias("ok"))


def readable_files(staged: StagedUploads) -> DataFrame:
    """Files of the staged table that have a CSV name, are sound and carry the right header."""
    return staged.files.where(F.col("pre_verdict").isNull()).select("file_id", "verdict")


def scanned_records(staged: StagedUploads) -> DataFrame:
    """Data records of readable files, with their checks."""
    files = readable_files(staged)
    return staged.records.where(F.col("record") > 0).join(files, "file_id")


def upload_csv_scan(uploads: DataFrame, contract: TableContract = HIRES) -> DataFrame:
    """One all-text row per data record of readable uploads; null tokens stay text."""
    parsed = parse_upload_files(uploads.where(F.col("target_table") == contract.name))
    counts = field_counts(raw_records(parsed))
    files = parsed.drop("records").join(counts, "file_id", "left").where(
        F.col("name_ok") & integrity_reason().isNull() & header_matches(F.col("header"), F.col("target_table"))
    ).select("file_id")
    recs = raw_records(parsed).where(F.col("pos") > 0).join(files, "file_id")
    return recs.select("file_id", F.col("pos").cast("int").alias("record"), *text_record(F.col("fields"), contract))


def texts(df: DataFrame, contract: TableContract = HIRES) -> list:
    return [F.col(f"t_{c}").alias(c) for c in contract.columns]


def null_token_normalize(staged: StagedUploads) -> DataFrame:
    return scanned_records(staged).select("file_id", "record", *texts(staged.records))


def parse_hire_timestamps(staged: StagedUploads) -> DataFrame:
    return scanned_records(staged).where(F.col("t_datetime").isNotNull()).select("file_id", "record", "datetime")


def coerce_numeric_ids(staged: StagedUploads) -> DataFrame:
    return scanned_records(staged).select("file_id", "record", "id", "department_id", "job_id")


def non_blank(staged: StagedUploads) -> DataFrame:
    return scanned_records(staged).where(~F.col("blank"))


def drop_blank_rows(staged: StagedUploads) -> DataFrame:
    return non_blank(staged).select("file_id", "record")


def required_field_check(staged: StagedUploads) -> DataFrame:
    return non_blank(staged).select(
        "file_id", "record", F.col("first_missing").isNotNull().alias("missing"), "first_missing"
    )


def timestamp_check(staged: StagedUploads) -> DataFrame:
    return non_blank(staged).where(F.col("t_datetime").isNotNull()).select(
        "file_id", "record", F.col("datetime").isNotNull().alias("ok")
    )


def invalid_row_reasons(staged: StagedUploads) -> DataFrame:
    return non_blank(staged).where(F.col("error").isNotNull()).select("file_id", "record", "error")


def uncoercible_rows(staged: StagedUploads) -> DataFrame:
    return non_blank(staged).where(F.col("error").isNull() & F.col("bad_number").isNotNull()).select(
        "file_id", "record", F.col("bad_number").alias("column")
    )


def validated_rows(staged: StagedUploads) -> DataFrame:
    """Clean typed rows: records of accepted files that are neither blank, invalid nor
    uncoercible, whatever the file's row count. Repeated ids stay."""
    return scanned_records(staged).where(F.col("pre_status").isNull())


def validate_hire_files(staged: StagedUploads) -> DataFrame:
    return validated_rows(staged).select("file_id", "record", *HIRES.columns)


def rejected_records(staged: StagedUploads, contract: TableContract = HIRES) -> DataFrame:
    """The second output of validation: rejected records with their reason and fields as read."""
    rejected = scanned_records(staged).where(F.col("pre_status").isin("invalid", "uncoercible"))
    return rejected.select(
        "file_id", "record", F.lit(contract.name).alias("table_name"),
        F.coalesce("error", "pre_status").alias("reason"), F.array(*[F.col(f"t_{c}") for c in contract.columns]).alias("fields"),
    )


def foreign_key_check(staged: StagedUploads, parents: dict[str, DataFrame], contract: TableContract = HIRES) -> DataFrame:
    """Clean rows whose parent does not exist, each with the first missing parent's column."""
    rows = validated_rows(staged).select("file_id", "record", "id", *[fk for fk, _ in contract.foreign_keys])
    failed = F.lit(None).cast("string")
    for fk, parent in reversed(contract.foreign_keys):
        known = parents[parent].select(F.col("id").alias(fk), F.lit(True).alias(f"_has_{fk}")).distinct()
        rows = rows.join(known, fk, "left")
        failed = F.when(F.col(f"_has_{fk}").isNull(), F.lit(fk)).otherwise(failed)
    rows = rows.withColumn("failed_key", failed).where(F.col("failed_key").isNotNull())
    return rows.select("file_id", "record", "id", "failed_key", fk_error(contract).alias("error"))


def column_limit_check(staged: StagedUploads) -> DataFrame:
    return validated_rows(staged).where(F.col("limit_column").isNotNull()).select(
        "file_id", "record", F.col("limit_column").alias("column")
    )


def typed_projection(staged: StagedUploads) -> DataFrame:
    """Rows within the stored limits, shaped to the stored columns with 32-bit ids."""
    rows = validated_rows(staged).where(F.col("limit_column").isNull())
    return rows.select(
        "file_id", "record",
        F.col("id").cast("int").alias("id"), "name", "datetime",
        F.col("department_id").cast("int").alias("department_id"), F.col("job_id").cast("int").alias("job_id"),
    )


def batch_size_gate(staged: StagedUploads, max_rows: int | None = 2000) -> DataFrame:
    """Usable rows per accepted file and the size verdict: empty, too_large or ok."""
    files = staged.files.where(F.col("pre_verdict").isNull())
    verdict = F.when(F.col("usable") == 0, F.lit("empty"))
    if max_rows is not None:
        verdict = verdict.when(F.col("usable") > max_rows, F.lit("too_large"))
    return files.select("file_id", F.col("usable").alias("rows"), F.coalesce(verdict, F.lit("ok")).alias("verdict"))
