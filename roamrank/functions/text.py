"""Column expressions for cleaning manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that spreadsheets and editors leave around a field: spaces, quotes, CR and BOM.
FIELD_PADDING = ' "\r\N{BYTE ORDER MARK}'


def clean_category(name: Column | str) -> Column:
    """Trim and lowercase a category name, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def clean_field(field: Column) -> Column:
    """Strip leading and trailing padding characters from an uploaded field."""
    return F.btrim(field, F.lit(FIELD_PADDING))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
