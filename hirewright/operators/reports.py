"""Report operators over the stored star schema: year filter, joins, quarter counts, mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.functions.timestamps import year_bounds

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def hires_in_year(hires: DataFrame, year: int, ts: str = "datetime") -> DataFrame:
    """Hires whose UTC time falls in ``year``; the range reaches the Parquet scan."""
    lo, hi = year_bounds(year)
    return hires.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def quarter_count_columns(ts: str = "datetime") -> list[Column]:
    """Four counts of rows per calendar quarter; an empty quarter counts 0."""
    return [F.count_if(F.quarter(F.col(ts)) == q).alias(name) for q, name in enumerate(QUARTERS, start=1)]


def quarter_counts(hires: DataFrame, keys: list[str], ts: str = "datetime") -> DataFrame:
    """Per group of ``keys`` (null keys form their own group), counts by quarter."""
    return hires.groupBy(*keys).agg(*quarter_count_columns(ts))


def department_names(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("department_id"), "department")


def job_titles(jobs: DataFrame) -> DataFrame:
    return jobs.select(F.col("id").alias("job_id"), "job")


def star_join(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Inner join of hires to both dimensions; a null or unmatched key drops the hire."""
    return hires.join(department_names(departments), "department_id").join(job_titles(jobs), "job_id")


def dimension_join(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join of hires to departments only; the job plays no part."""
    return hires.join(department_names(departments), "department_id")


def sum_quarters() -> list[Column]:
    return [F.sum(q).cast("long").alias(q) for q in QUARTERS]


def hired_by_quarter_of(hires: DataFrame, departments: DataFrame, jobs: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Quarter counts per (extra keys, department name, job title).

    Hires are first counted per (extra keys, department_id, job_id), a map-side combined
    aggregate, so the joins to the names touch one row per id pair instead of one per hire;
    ids that share a name then merge in the final sum.
    """
    by_ids = quarter_counts(hires, [*extra_keys, "department_id", "job_id"])
    named = star_join(by_ids, departments, jobs)
    return named.groupBy(*extra_keys, "department", "job").agg(*sum_quarters())


def department_counts(hires: DataFrame) -> DataFrame:
    """Hires per department_id, the null department forming one group."""
    return hires.groupBy("department_id").agg(F.count("id").alias("hired"))


def above_mean(counts: DataFrame) -> DataFrame:
    """Groups whose count is strictly above the mean count (an uncorrelated scalar subquery)."""
    mean = counts.agg(F.avg("hired"))
    return counts.where(F.col("hired") > mean.scalar())
