"""Readers and writers: Parquet tables, databases, JSON logs, CSV reports and images."""
