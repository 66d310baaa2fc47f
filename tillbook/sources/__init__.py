"""Data sources and sinks: CSV deliveries, Parquet tables, databases and file systems."""
