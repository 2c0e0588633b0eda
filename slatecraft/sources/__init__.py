"""Data I/O: table schemas, Parquet, CSV, reports and scratch storage."""
