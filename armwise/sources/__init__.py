"""Data sources and sinks: Parquet tables, CSV export folders and the result store."""
