"""Sources and sinks: Parquet tables, the JSON feed, catalog tables and JDBC."""
