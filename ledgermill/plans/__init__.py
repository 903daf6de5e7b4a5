"""Batch jobs that read the crawler's tables and write outputs and run reports."""
