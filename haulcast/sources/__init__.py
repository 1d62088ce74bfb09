"""Readers and writers: Parquet, CSV, JDBC, keyed tables and feature tables."""
