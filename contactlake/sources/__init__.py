"""Readers and writers for CSV deliveries, Parquet tables, databases and the warehouse."""
