"""Models trained on the financial statements and the crawler logs."""
