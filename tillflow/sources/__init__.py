"""Data sources and sinks: Parquet tables, CSV files, topics and relational databases."""
