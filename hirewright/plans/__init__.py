"""End-to-end jobs: file validation, loads, replays, reports and audits."""
