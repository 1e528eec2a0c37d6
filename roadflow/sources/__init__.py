"""Readers and writers: Parquet tables, CSV files, JDBC, the message bus and saved models."""
