"""Helpers over Variant values parsed from JSON text (``try_parse_json``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_type(v: Column | str) -> Column:
    """JSON type of a Variant value: integer, decimal, string, boolean, object, array or null.

    SQL NULL (an absent key) stays NULL so callers can tell absent from JSON null.
    A number is 'integer' when it has neither fraction nor exponent. A Variant keeps such a number as a
    long, or as a decimal of 19 digits or more if it is too large; ``5.0`` becomes a shorter decimal.
    """
    s = F.schema_of_variant(_c(v))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lower(s))
    )


def as_array(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as ``array<variant>``; NULL when absent, JSON null or not an array."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def as_object_members(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as ``struct<members: variant>``; NULL unless it is an object.

    Casting to a one-field struct checks the object type without copying its other keys.
    """
    return F.try_variant_get(_c(v), path, "struct<members: variant>")


def is_object(v: Column | str, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (false for absent, null or other types)."""
    return as_object_members(v, path).isNotNull()


def variant_integer(v: Column | str, path: str) -> Column:
    """A JSON integer at ``path`` as bigint; NULL for any other type or an absent key."""
    val = F.variant_get(_c(v), path, "variant")
    return F.when(json_type(val) == "integer", F.try_variant_get(val, "$", "bigint"))


def parse_json_text(text: Column | str) -> Column:
    """JSON text -> Variant, NULL unless the text is exactly one JSON value.

    ``try_parse_json`` rejects cut-short text, a repeated key in one object and a leading byte-order mark,
    but it ignores what follows the first complete value. The text is therefore parsed as the first of
    two elements of an array. The second is the text's own digest, so more text after the value shifts it
    out of place.
    """
    t = _c(text)
    digest = F.md5(t)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]')))
    last = F.try_variant_get(pair, "$[1]", "string")
    whole = (last == digest) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that later filters and projections read instead of repeating it.

    Spark copies a plain column's expression into every place that uses it, which repeats the parse of a
    document many times; it doesn't move expressions across ``explode``.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
