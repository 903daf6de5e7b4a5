"""String cleaning helpers for whitespace, missing-value markers and Unicode normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lower, pandas_udf, regexp_replace, trim, when

from ledgermill.vocabulary import MISSING_MARKERS


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept both."""
    return col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and full-width spaces."""
    return regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s++", " "))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all Unicode whitespace."""
    return regexp_replace(text, r"(?U)\s++", "")


def null_if_missing(text: Column | str) -> Column:
    """Replace the empty string, ``N/A``, ``null`` and other missing-value markers with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_MARKERS), text)


def normalize_nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization, which converts full-width digits and brackets to ASCII.

    Spark has no built-in for this, so it runs as a pandas UDF. Limit it to distinct or unusual values.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFKC")

    return pandas_udf(normalize, "string").asNondeterministic()(text)


def fold_label(label: Column | str) -> Column:
    """Normalize a label to NFKC, lowercase it and remove all whitespace."""
    return remove_whitespace(lower(normalize_nfkc(label)))
