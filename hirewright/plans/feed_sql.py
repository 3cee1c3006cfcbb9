"""Independent SQL statements of the feed jobs over tables registered under their names (DuckDB dialect)."""

FEED_REPLAYS_SQL = """
SELECT batch_id, count(*) AS rows, max(n) AS deliveries
FROM (SELECT batch_id, seq, count(*) AS n FROM hire_feed GROUP BY batch_id, seq)
GROUP BY batch_id
HAVING max(n) > 1
"""

FEED_BATCH_SOURCE_SQL = """
SELECT batch_id, seq,
       row_number() OVER (ORDER BY sent_at, batch_id, seq) AS ord,
       id, name, datetime, department_id, job_id
FROM (SELECT DISTINCT ON (batch_id, seq) * FROM hire_feed ORDER BY batch_id, seq)
"""
