"""Column expressions that render rows as delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"


def as_text(col: Column | str, null_text: str = NULL_TEXT) -> Column:
    """A value as text; integers print in plain decimal, doubles in their shortest form
    with at least one digit after the point (``4.0``, ``3.5``), nulls as ``null_text``."""
    column = F.col(col) if isinstance(col, str) else col
    return F.coalesce(column.cast("string"), F.lit(null_text))


def delimited_line(cols: list[str], sep: str = ",", null_text: str = NULL_TEXT) -> Column:
    """Columns joined by ``sep`` with no quoting or padding.

    ``concat_ws`` skips nulls, so every value is rendered (nulls as ``null_text``) first
    and the field count stays fixed.
    """
    return F.concat_ws(sep, *[as_text(c, null_text) for c in cols])
