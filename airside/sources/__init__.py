"""I/O for Parquet datasets, delivered CSV files, stored tables and scratch directories."""
