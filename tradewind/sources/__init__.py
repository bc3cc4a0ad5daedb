"""Scans and sinks: Parquet tables, landed feed replies and JDBC tables."""
