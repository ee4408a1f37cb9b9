"""Text comparison rules.

Stored and supplied text is compared the way a case-insensitive, trailing-space-padded collation
compares it: case is ignored, trailing spaces are ignored, leading spaces count and accents are
not folded. ``text_key`` is that comparison key; keeping it in one place makes the rule cheap to
change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only U+0020; tabs and other white space stay)."""
    return F.trim(_col(c))


def text_key(c: Column | str) -> Column:
    """Comparison key: lower-cased with trailing spaces cut."""
    return F.lower(F.rtrim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces: the field was not supplied."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_blank(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def address_text(address1: Column | str = "address1", address2: Column | str = "address2") -> Column:
    """The single address line that is compared and reported: ``address2`` unless NULL."""
    return F.coalesce(_col(address2), _col(address1))
