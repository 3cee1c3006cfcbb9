"""Independent SQL statements of the upload file checks that SQL can state (DuckDB dialect)."""

CSV_FILE_FILTER_SQL = """
SELECT file_id, file_name, lower(file_name) LIKE '%.csv' AS accepted FROM upload_files
"""
