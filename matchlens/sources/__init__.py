"""I/O for Parquet tables, directory trees, season CSV files and scratch storage."""
