"""Independent SQL statements of the reports over tables registered under their names (DuckDB dialect).

Each constant states a report's result for year 2021 and serves as an independent check
of the DataFrame plans in ``reports``.
"""

HIRED_BY_QUARTER_SQL = """
SELECT d.department, j.job,
       count(*) FILTER (WHERE quarter(h.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(h.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(h.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(h.datetime) = 4) AS "Q4"
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
GROUP BY d.department, j.job
ORDER BY d.department, j.job
"""

HIRED_BY_QUARTER_ALL_YEARS_SQL = """
SELECT CAST(year(h.datetime) AS INTEGER) AS year, d.department, j.job,
       count(*) FILTER (WHERE quarter(h.datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(h.datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(h.datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(h.datetime) = 4) AS "Q4"
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""

DEPARTMENTS_ABOVE_MEAN_SQL = """
WITH counts AS (
  SELECT department_id, count(id) AS hired
  FROM hired_employees
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  GROUP BY department_id
)
SELECT d.id, d.department, c.hired
FROM counts c JOIN departments d ON c.department_id = d.id
WHERE c.hired > (SELECT avg(hired) FROM counts)
ORDER BY c.hired DESC, d.id
"""

HIRES_IN_YEAR_SQL = """
SELECT id, name, datetime, department_id, job_id FROM hired_employees
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
"""

HIRES_PER_DEPARTMENT_SQL = """
SELECT department_id, count(id) AS hired FROM hired_employees
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
GROUP BY department_id
"""

MEAN_HIRES_PER_DEPARTMENT_SQL = """
SELECT count(*) AS groups, avg(hired) AS mean FROM (
  SELECT department_id, count(id) AS hired FROM hired_employees
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  GROUP BY department_id
)
"""

QUARTER_COUNTS_SQL = """
SELECT department_id, job_id,
       count(*) FILTER (WHERE quarter(datetime) = 1) AS "Q1",
       count(*) FILTER (WHERE quarter(datetime) = 2) AS "Q2",
       count(*) FILTER (WHERE quarter(datetime) = 3) AS "Q3",
       count(*) FILTER (WHERE quarter(datetime) = 4) AS "Q4"
FROM hired_employees
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
GROUP BY department_id, job_id
"""

REPORT_TOTALS_SQL = f"""
SELECT 'hired_by_quarter' AS report, count(*) AS total FROM ({HIRED_BY_QUARTER_SQL})
UNION ALL
SELECT 'departments_above_mean' AS report, count(*) AS total FROM ({DEPARTMENTS_ABOVE_MEAN_SQL})
"""

HIRE_STAR_JOIN_SQL = """
SELECT h.id, h.datetime, d.department, j.job
FROM hired_employees h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
"""

HIRE_DEPARTMENT_JOIN_SQL = """
SELECT h.id, h.department_id, d.department, h.job_id
FROM hired_employees h JOIN departments d ON h.department_id = d.id
"""

HIRES_DROPPED_FROM_REPORTS_SQL = """
SELECT CAST(year(h.datetime) AS INTEGER) AS year,
       count(*) AS hires,
       count(*) FILTER (WHERE d.id IS NOT NULL AND j.id IS NOT NULL) AS kept,
       count(*) FILTER (WHERE d.id IS NULL) AS no_department,
       count(*) FILTER (WHERE d.id IS NOT NULL AND j.id IS NULL) AS no_job
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
GROUP BY 1
ORDER BY 1
"""

STORED_INTEGRITY_AUDIT_SQL = """
SELECT (SELECT count(*) FROM hired_employees) AS rows,
       (SELECT count(*) FROM (SELECT id FROM hired_employees GROUP BY id HAVING count(*) > 1)) AS duplicate_ids,
       (SELECT count(*) FROM hired_employees WHERE department_id IS NULL) AS null_department,
       (SELECT count(*) FROM hired_employees WHERE job_id IS NULL) AS null_job,
       (SELECT count(*) FROM hired_employees WHERE department_id IS NOT NULL
          AND department_id NOT IN (SELECT id FROM departments)) AS orphan_department,
       (SELECT count(*) FROM hired_employees WHERE job_id IS NOT NULL
          AND job_id NOT IN (SELECT id FROM jobs)) AS orphan_job,
       (SELECT count(*) FROM hired_employees WHERE length(name) > 150) AS long_names
"""

STORED_KEY_SCAN_SQL = "SELECT id, count(*) AS copies FROM hired_employees GROUP BY id"
