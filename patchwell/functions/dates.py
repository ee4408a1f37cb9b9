"""Date parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A supplied birthdate: four-digit year, then month and day of one or two digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` text (spaces trimmed) to a date; NULL unless it names a real day."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def format_day(c: Column) -> Column:
    """A date or timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")
