"""Readers and writers: files (JSON, CSV, Parquet, text), JDBC databases and the session catalog."""
