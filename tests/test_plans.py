"""Physical plan checks: pushdown, pruning and no Python in the hot path."""

from hirewright import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_range_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(jobs.hired_by_quarter(spark, sf001))
    assert "GreaterThanOrEqual(datetime,2021-01-01T00:00)" in plan
    assert "LessThan(datetime,2022-01-01" in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hired_by_quarter(spark, sf001))
    assert "ReadSchema: struct<datetime:timestamp_ntz,department_id:bigint,job_id:bigint>" in plan


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.hired_by_quarter(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_python_functions_in_plans(spark, sf001):
    for job in (jobs.hired_by_quarter, jobs.departments_above_mean, jobs.validate_hire_files, jobs.stored_integrity_audit):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
