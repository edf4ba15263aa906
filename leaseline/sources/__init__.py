"""Sources and sinks: feed tables and CSV files, Parquet folders, catalog tables and views."""
