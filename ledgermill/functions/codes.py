"""Column expressions for stock codes, and for the failure log lines and page URLs that contain them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lpad,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from ledgermill.functions.text import as_column, strip

CODE_WIDTH = 5


def normalize_code(code: Column | str, width: int = CODE_WIDTH) -> Column:
    """Trim a stock code and zero-pad it if it is all digits. Longer codes are never truncated."""
    code = as_column(code)
    stripped = strip(code)
    return (
        when(code.rlike(rf"^[0-9]{{{width},}}\z"), code)
        .when(stripped.rlike(rf"^[0-9]{{1,{width}}}\z"), lpad(stripped, width, "0"))
        .otherwise(stripped)
    )


def parse_failure_line(line: Column | str) -> Column:
    """Parse ``code: reason`` into a struct, splitting on the first colon. Return null if there is none."""
    line = as_column(line)
    parts = split(line, ":", 2)
    entry = struct(
        strip(get(parts, 0)).alias("stock_code"), strip(get(parts, 1)).alias("reason")
    )
    return when(line.contains(":"), entry)


def format_failure_line(code: Column | str, reason: Column | str) -> Column:
    """Format a log line that `parse_failure_line` can parse. A null code is written as an empty string."""
    sanitized_code = regexp_replace(coalesce(code, lit("")), r"[\r\n]", " ")
    return concat(sanitized_code, lit(": "), reason)


def page_url(code: Column | str, template: str) -> Column:
    """Substitute the stock code for ``{code}`` in the URL template. Return null for a null code."""
    return replace(lit(template), lit("{code}"), as_column(code))
