"""DataFrame operators: validation, key resolution, foreign keys, reports and helpers."""
