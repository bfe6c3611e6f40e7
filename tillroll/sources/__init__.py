"""Reading and publishing tables: scans, incremental scans, Parquet sinks and catalog tables."""
