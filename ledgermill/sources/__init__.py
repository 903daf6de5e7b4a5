"""Readers and writers: Parquet tables, stored HTML, statement CSV files and text logs."""
