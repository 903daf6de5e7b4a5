"""Data quality checks for invalid, missing and inconsistent values in the fact store."""
