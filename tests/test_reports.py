import math

import duckdb
import pytest

from hirewright import jobs
from hirewright.plans import feed_sql, reports_sql, validation_sql

TABLES = ("departments", "jobs", "hired_employees", "hire_feed", "upload_files")

CASES = {
    "hired_by_quarter": (jobs.hired_by_quarter, reports_sql.HIRED_BY_QUARTER_SQL, True),
    "hired_by_quarter_all_years": (jobs.hired_by_quarter_all_years, reports_sql.HIRED_BY_QUARTER_ALL_YEARS_SQL, True),
    "departments_above_mean": (jobs.departments_above_mean, reports_sql.DEPARTMENTS_ABOVE_MEAN_SQL, True),
    "hires_in_year": (jobs.hires_in_year, reports_sql.HIRES_IN_YEAR_SQL, False),
    "hires_per_department": (jobs.hires_per_department, reports_sql.HIRES_PER_DEPARTMENT_SQL, False),
    "mean_hires_per_department": (jobs.mean_hires_per_department, reports_sql.MEAN_HIRES_PER_DEPARTMENT_SQL, False),
    "quarter_counts": (jobs.quarter_counts, reports_sql.QUARTER_COUNTS_SQL, False),
    "report_totals": (jobs.report_totals, reports_sql.REPORT_TOTALS_SQL, False),
    "hire_star_join": (jobs.hire_star_join, reports_sql.HIRE_STAR_JOIN_SQL, False),
    "hire_department_join": (jobs.hire_department_join, reports_sql.HIRE_DEPARTMENT_JOIN_SQL, False),
    "hires_dropped_from_reports": (jobs.hires_dropped_from_reports, reports_sql.HIRES_DROPPED_FROM_REPORTS_SQL, True),
    "stored_integrity_audit": (jobs.stored_integrity_audit, reports_sql.STORED_INTEGRITY_AUDIT_SQL, False),
    "stored_key_scan": (jobs.stored_key_scan, reports_sql.STORED_KEY_SCAN_SQL, False),
    "feed_replays": (jobs.feed_replays, feed_sql.FEED_REPLAYS_SQL, False),
    "feed_batch_source": (jobs.feed_batch_source, feed_sql.FEED_BATCH_SOURCE_SQL, False),
    "csv_file_filter": (jobs.csv_file_filter, validation_sql.CSV_FILE_FILTER_SQL, False),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql_statement(spark, data_root, name, sf):
    fn, sql, ordered = CASES[name]
    data_dir = f"{data_root}/{sf}"
    df = fn(spark, data_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = _duck(data_dir, sql)
    assert df.columns == cols
    if ordered:
        assert got == want
    else:
        def key(r):
            return tuple((x is None, str(x)) for x in r)

        assert sorted(got, key=key) == sorted(want, key=key)
