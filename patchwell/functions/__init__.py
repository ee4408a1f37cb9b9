"""Column expressions shared by the operators. All are built-in Spark functions (JVM side)."""

from patchwell.functions.dates import strict_date, format_day
from patchwell.functions.text import (
    address_text,
    is_blank,
    not_blank,
    text_key,
    trim_spaces,
)

__all__ = [
    "address_text",
    "format_day",
    "is_blank",
    "not_blank",
    "strict_date",
    "text_key",
    "trim_spaces",
]
