"""Queries and jobs over named tables: each public query takes (spark, data_dir)."""
