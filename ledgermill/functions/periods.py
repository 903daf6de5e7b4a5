"""Reporting period, fiscal year and UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    substr,
    substring_index,
    unix_micros,
    when,
    year,
)

from ledgermill.functions.text import as_column

# Source periods have two-digit years, which are always interpreted as 20YY.
CENTURY = "20"

# Difference between the `date_to_int` values of a date and the same date one year later.
ONE_YEAR = 10_000

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def parse_period_end(period_raw: Column | str) -> Column:
    """Parse a ``YY-M-D`` string as a date, returning null for other formats and invalid dates."""
    period_raw = as_column(period_raw)
    # Fast path: nearly all periods are quarter ends, which can skip the regex.
    is_quarter_end = substr(period_raw, lit(3)).isin(
        "-03-31", "-06-30", "-09-30", "-12-31"
    )
    is_well_formed = is_quarter_end | period_raw.rlike(
        r"^[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"
    )
    return when(is_well_formed, concat(lit(CENTURY), period_raw).try_cast("date"))


def period_month(period_end: Column | str) -> Column:
    """Return the calendar month in which a period ends."""
    return month(period_end)


def fiscal_month(fiscal_year_end: Column | str) -> Column:
    """Return the month of an ``MM-DD`` fiscal year end, or null if the month is not an integer."""
    return substring_index(fiscal_year_end, "-", 1).try_cast("int")


def date_to_int(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer, so that window range frames can look back exactly ONE_YEAR."""
    return year(date) * ONE_YEAR + month(date) * 100 + dayofmonth(date)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))


def utc_midnight(date: dt.date) -> Column:
    """Return a timestamp literal for midnight UTC at the start of the given date."""
    return lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc))
