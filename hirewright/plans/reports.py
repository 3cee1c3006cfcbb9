"""The hiring reports and their building blocks, over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.operators import reports as R

DEFAULT_YEAR = 2021


def hired_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` per department name and job title, in four quarter columns.

    Hires with a null or unmatched department or job are left out; ids sharing a name
    merge. Rows are ordered by department, then job, in binary order.
    """
    h = R.hires_in_year(hires.select("datetime", "department_id", "job_id"), year)
    return R.hired_by_quarter_of(h, departments, jobs).orderBy("department", "job")


def hired_by_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarter report for every year present, one row per (year, department, job)."""
    h = hires.select(F.year("datetime").alias("year"), "datetime", "department_id", "job_id")
    return R.hired_by_quarter_of(h, departments, jobs, ["year"]).orderBy("year", "department", "job")


def hired_by_quarter_collated(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                              year: int = DEFAULT_YEAR, collation: str = "UNICODE") -> DataFrame:
    """The quarter report ordered by department and job in dictionary order.

    Names still merge only when equal byte for byte; the collation only orders the rows.
    Departments that it treats as equal keep apart in binary order, so the jobs of one
    never mix with those of another.
    """
    rows = hired_by_quarter(hires, departments, jobs, year)
    return rows.orderBy(
        F.collate("department", collation), "department", F.collate("job", collation), "job"
    )


def hires_per_department(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` per department_id, without any join; null is one group."""
    return R.department_counts(R.hires_in_year(hires.select("id", "datetime", "department_id"), year))


def mean_hires_per_department(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: number of hiring groups (null included) and their mean count."""
    return hires_per_department(hires, year).agg(
        F.count(F.lit(1)).alias("groups"), F.avg("hired").cast("double").alias("mean")
    )


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments that hired more than the mean per hiring department in ``year``.

    Counts are taken per department_id before any join, so the null group enters the
    mean; the names are attached after the filter, which also drops the null group and
    ids absent from departments. Ordered by hired descending, then id.
    """
    counts = hires_per_department(hires, year)
    above = R.above_mean(counts)
    names = departments.select(F.col("id").alias("department_id"), "department")
    return (
        above.join(names, "department_id")
        .select(F.col("department_id").alias("id"), "department", "hired")
        .orderBy(F.desc("hired"), "id")
    )


def quarter_counts_by_ids(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` per (department_id, job_id) by quarter, without any join."""
    h = R.hires_in_year(hires.select("datetime", "department_id", "job_id"), year)
    return R.quarter_counts(h, ["department_id", "job_id"])


def report_totals(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of result rows of each report, as returned beside the rows."""
    q = hired_by_quarter(hires, departments, jobs, year).agg(F.count(F.lit(1)).alias("total"))
    m = departments_above_mean(hires, departments, year).agg(F.count(F.lit(1)).alias("total"))
    return q.select(F.lit("hired_by_quarter").alias("report"), "total").unionByName(
        m.select(F.lit("departments_above_mean").alias("report"), "total")
    )


def hire_star_join(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return R.star_join(hires.select("id", "datetime", "department_id", "job_id"), departments, jobs).select(
        "id", "datetime", "department", "job"
    )


def hire_department_join(hires: DataFrame, departments: DataFrame) -> DataFrame:
    return R.dimension_join(hires.select("id", "department_id", "job_id"), departments).select(
        "id", "department_id", "department", "job_id"
    )


def hires_dropped_from_reports(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per year: hires, those the quarter report keeps, and those dropped for a missing
    department or (with a department) a missing job."""
    by_ids = hires.groupBy(F.year("datetime").alias("year"), "department_id", "job_id").agg(F.count(F.lit(1)).alias("n"))
    dept = departments.select(F.col("id").alias("department_id")).distinct().withColumn("has_dept", F.lit(True))
    job = jobs.select(F.col("id").alias("job_id")).distinct().withColumn("has_job", F.lit(True))
    flagged = by_ids.join(dept, "department_id", "left").join(job, "job_id", "left")
    has_dept = F.coalesce(F.col("has_dept"), F.lit(False))
    has_job = F.coalesce(F.col("has_job"), F.lit(False))
    return flagged.groupBy("year").agg(
        F.sum("n").cast("long").alias("hires"),
        F.sum(F.when(has_dept & has_job, F.col("n")).otherwise(0)).cast("long").alias("kept"),
        F.sum(F.when(~has_dept, F.col("n")).otherwise(0)).cast("long").alias("no_department"),
        F.sum(F.when(has_dept & ~has_job, F.col("n")).otherwise(0)).cast("long").alias("no_job"),
    ).orderBy("year")


def restated_quarters(hires: DataFrame, uploaded: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Figures of the quarter report that uploads changed after their quarter had ended.

    ``uploaded`` has the stored hires that uploads brought, with the upload's received_at. A
    hire is late when its upload arrived in a later quarter than its own. Per year, quarter,
    department and job with late hires: how many, and the count without them. Both sides are
    counted by id before names are joined, so hires are never joined to each other.
    """
    keys = ["year", "quarter", "department_id", "job_id"]
    period = [F.year("datetime").alias("year"), F.quarter("datetime").alias("quarter"), "department_id", "job_id"]
    next_quarter = F.date_trunc("quarter", "datetime") + F.expr("INTERVAL 3 MONTHS")
    late = uploaded.where(F.col("received_at") >= next_quarter).select(*period).groupBy(*keys).agg(F.count(F.lit(1)).alias("late"))
    counts = hires.select(*period).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    named = R.star_join(counts.unionByName(late, allowMissingColumns=True), departments, jobs)
    summed = named.groupBy("year", "quarter", "department", "job").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    return summed.where("late > 0").select("year", "quarter", "department", "job", (F.col("n") - F.col("late")).alias("reported"), "late")
