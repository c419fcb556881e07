"""Lenient numeric reads: numeric text and fractions become integers, anything else NULL.

Spark 4 runs with ANSI casts, which throw on bad input. These helpers use ``try_cast`` and an explicit
numeric pattern so a dirty value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with optional fraction, optional exponent.
NUMERIC_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_INT_BOUND = 2147483648.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _double_to_int(d: Column) -> Column:
    """Truncate toward zero; NULL outside the 32-bit range."""
    return F.when((d > -_INT_BOUND - 1.0) & (d < _INT_BOUND), d.try_cast("int"))


def _text_to_double(t: Column) -> Column:
    return F.when(t.rlike(NUMERIC_TEXT_PATTERN), t.try_cast("double"))


def lenient_int(col: Column | str, source_type: str = "any") -> Column:
    """Any scalar column -> int: '12' and '12.7' and 12.7 give 12, 'n/a' and out-of-range give NULL.

    ``source_type`` may be 'integral' (bigint input, only a range check), 'fractional' (double input)
    or 'any' (text or numbers; goes through the numeric-text check).
    """
    c = _c(col)
    if source_type == "integral":
        return c.try_cast("int")
    if source_type == "fractional":
        return _double_to_int(c.try_cast("double"))
    return _double_to_int(_text_to_double(c.cast("string")))


def lenient_double(col: Column | str, source_type: str = "any") -> Column:
    """Any scalar column -> double; numeric text is read, other text gives NULL."""
    c = _c(col)
    if source_type in ("integral", "fractional"):
        return c.try_cast("double")
    return _text_to_double(c.cast("string"))


def _variant_number(v: Column) -> Column:
    """JSON numbers, and strings holding a decimal number, as double; every other value NULL."""
    s = F.schema_of_variant(v)
    is_number = s.startswith("DECIMAL") | s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    is_numeric_text = (s == "STRING") & F.try_variant_get(v, "$", "string").rlike(NUMERIC_TEXT_PATTERN)
    return F.when(is_number | is_numeric_text, F.try_variant_get(v, "$", "double"))


def variant_to_int(v: Column | str) -> Column:
    """A Variant JSON value -> int: numbers and numeric strings truncated toward zero, else NULL."""
    return _double_to_int(_variant_number(_c(v)))


def variant_to_double(v: Column | str) -> Column:
    """A Variant JSON value -> double: numbers and numeric strings, else NULL."""
    return _variant_number(_c(v))
