"""Spark jobs that turn crawled financial statements into fact tables, data marts, audits and analytics."""

__version__ = "0.1.0"
