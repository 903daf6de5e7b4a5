"""Operators that turn crawled text into training data for language models.

Unless documented otherwise, each operator takes a DataFrame of documents and returns it with result
columns added. An input column with the same name as a result column is overwritten; all others pass
through. Null text is treated as an empty string, and empty input produces an empty result.
"""
