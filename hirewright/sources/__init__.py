"""Sources and sinks: CSV uploads, the typed feed, stored tables and JDBC."""
