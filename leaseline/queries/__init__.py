"""Queries over a folder of Parquet tables, each with a DuckDB statement of its result where one exists."""
