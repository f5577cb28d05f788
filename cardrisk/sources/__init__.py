"""Readers and writers: Parquet tables, CSV files, JDBC tables and run folders."""
