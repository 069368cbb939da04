"""Lenient date parsing and display formats, all without time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollview.functions.text import strip

# Accepted shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and yyyy-MM-dd'T'HH:mm:ss,
# the last two with optional fractional seconds. Year 0000 does not exist and
# is rejected separately (RE2 has no look-ahead).
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"

MONTH_LABEL = "MMM yyyy"  # Mar 2024
MONTH_LONG_LABEL = "MMMM yyyy"  # March 2024
DAY_ISO = "yyyy-MM-dd"  # 2024-03-05
DAY_DISPLAY = "MMM dd, yyyy"  # Mar 05, 2024
DAY_SHORT = "MMM d"  # Mar 5


def parse_timestamp(col: Column | str) -> Column:
    """Parse an export date text into ``timestamp_ntz``, null when invalid.

    The text is trimmed and must have one of the accepted shapes; impossible
    calendar dates such as ``2024-02-31`` give null. The wall-clock value is
    kept as written, no zone is applied.
    """
    return parse_trimmed_timestamp(strip(F.col(col) if isinstance(col, str) else col))


def parse_trimmed_timestamp(c: Column) -> Column:
    """:func:`parse_timestamp` for a text that is already trimmed.

    Pass a column reference: the text is used three times.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN) & ~c.startswith("0000"), c.try_cast("timestamp_ntz"))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a Python datetime or date.

    Built from text: a Python datetime literal would be read as an instant
    in the session time zone and shift when cast to a zone-less value.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
