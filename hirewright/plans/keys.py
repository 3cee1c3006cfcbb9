"""Key checks of a hire batch against the stored hires, as a load runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.operators.keys import flag_stored
from hirewright.plans.load import StagedUploads
from hirewright.plans.validation import validated_rows


def gated_rows(staged: StagedUploads) -> DataFrame:
    """Clean rows of files whose size verdict is ok: the input of the key checks."""
    ok_files = staged.files.where(F.col("verdict").isNull()).select("file_id")
    return validated_rows(staged).join(ok_files, "file_id", "left_semi")


def rows_by_stored_key(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    return flag_stored(gated_rows(staged), stored_hires.select("id"), "id")


def rows_with_stored_keys(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    return rows_by_stored_key(staged, stored_hires).where(F.col("is_stored")).select("file_id", "record", "id")


def new_key_rows(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    return rows_by_stored_key(staged, stored_hires).where(~F.col("is_stored"))


def rows_with_new_keys(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    return new_key_rows(staged, stored_hires).select("file_id", "record", "id")


def repeated_key_rows(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    """Rows whose id occurs in two or more new-key rows of the batch, with the count."""
    rows = new_key_rows(staged, stored_hires)
    copies = rows.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return rows.join(copies, "id").select("file_id", "record", "id", "copies")


def first_copy_per_key(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    """Per id, the first new-key row in upload order (received_at, file_id, record)."""
    rows = new_key_rows(staged, stored_hires)
    first = rows.groupBy("id").agg(F.min(F.struct("received_at", "file_id", "record")).alias("f"))
    return first.select("id", F.col("f.file_id").alias("file_id"), F.col("f.record").alias("record"))


def duplicate_counts(staged: StagedUploads, stored_hires: DataFrame) -> DataFrame:
    """Distinct stored keys met plus every row of keys repeated in the batch, in one row."""
    rows = rows_by_stored_key(staged, stored_hires)
    copies = rows.groupBy("id").agg(F.count_if(~F.col("is_stored")).alias("copies"))
    counted = rows.join(copies, "id").agg(
        F.count_distinct(F.when(F.col("is_stored"), F.col("id"))).alias("stored_keys"),
        F.count_if(~F.col("is_stored") & (F.col("copies") > 1)).alias("repeated_rows"),
    )
    return counted.withColumn("duplicates", F.col("stored_keys") + F.col("repeated_rows"))
