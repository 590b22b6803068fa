"""Readers: Parquet tables and folders, JDBC tables and message streams."""
