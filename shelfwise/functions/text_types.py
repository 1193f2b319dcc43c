"""Strict conversion of landed text fields to the declared sales types.

Quantities are an optional minus and digits; prices an optional minus, digits
and optional decimals, or ``NaN``. Outer spaces are ignored. Anything else,
such as ``1e1``, ``3.0`` for a quantity, ``$4.99``, ``4,99`` or ``free``, does
not convert. Spark's own casts are more lenient (they accept exponents and
other whitespace), so the shape is checked with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes for the numeric sales fields.
INT_TEXT = r"^ *-?[0-9]+ *\z"
FLOAT_TEXT = r"^ *(-?[0-9]+(\.[0-9]+)?|NaN) *\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(text: Column | str) -> Column:
    """INT from text of an optional minus and digits; null otherwise or on overflow."""
    text = _as_column(text)
    return F.when(text.rlike(INT_TEXT), F.trim(text).try_cast("int"))


def float_from_text(text: Column | str) -> Column:
    """FLOAT from text of an optional minus, digits and optional decimals, or NaN."""
    text = _as_column(text)
    return F.when(text.rlike(FLOAT_TEXT), F.trim(text).try_cast("float"))
