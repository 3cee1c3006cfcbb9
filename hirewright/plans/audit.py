"""Audits of stored hires and of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.contracts import HIRES


def stored_key_scan(hires: DataFrame) -> DataFrame:
    """Only the key column of the stored hires: each id with the number of rows holding it."""
    return hires.select("id").groupBy("id").agg(F.count(F.lit(1)).alias("copies"))


def stored_integrity_audit(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row of counts of the constraints storage does not enforce.

    Parents are checked by joins to the dimension keys and all
    row counts come from one global aggregate that combines map-side; only the id column
    is shuffled, to count ids held by more than one row (a scalar subquery).
    """
    dept = departments.select(F.col("id").alias("department_id")).distinct().withColumn("_d", F.lit(True))
    job = jobs.select(F.col("id").alias("job_id")).distinct().withColumn("_j", F.lit(True))
    limit = dict(HIRES.text_limits)["name"]
    flagged = hires.select("name", "department_id", "job_id").join(dept, "department_id", "left").join(job, "job_id", "left")
    duplicate_ids = hires.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(F.count(F.lit(1)))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("department_id").isNull()).alias("null_department"),
        F.count_if(F.col("job_id").isNull()).alias("null_job"),
        F.count_if(F.col("department_id").isNotNull() & F.col("_d").isNull()).alias("orphan_department"),
        F.count_if(F.col("job_id").isNotNull() & F.col("_j").isNull()).alias("orphan_job"),
        F.count_if(F.length("name") > limit).alias("long_names"),
    )
    return counts.select(
        "rows", duplicate_ids.scalar().cast("long").alias("duplicate_ids"),
        "null_department", "null_job", "orphan_department", "orphan_job", "long_names",
    )


def cross_file_key_conflicts(valid_rows: DataFrame) -> DataFrame:
    """Hire ids sent in two or more files, with files, records and distinct versions.

    Both counts are two-level aggregates (per id and file, per id and version, then per
    id), so no group's members are ever collected together.
    """
    per_id = valid_rows.groupBy("id", "file_id").agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("records")
    ).where(F.col("files") >= 2)
    versions = valid_rows.select("id", "name", "datetime", "department_id", "job_id").distinct().groupBy("id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    return per_id.join(versions, "id").select("id", "files", "records", "versions")
