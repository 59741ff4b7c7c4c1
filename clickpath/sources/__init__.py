"""Readers and writers: Parquet tables, header CSV, landed CSV lines."""
