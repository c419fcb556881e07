"""Column -> Column helpers; every one stays inside Spark's built-in expressions."""

from squadlake.functions.casts import lenient_double, lenient_int, variant_to_double, variant_to_int
from squadlake.functions.json import json_type, as_array, as_object_members, is_object
from squadlake.functions.metrics import market_tier, per_game, performance_score, MARKET_BANDS
from squadlake.functions.times import format_iso_utc, parse_iso_utc

__all__ = [
    "lenient_double",
    "lenient_int",
    "variant_to_double",
    "variant_to_int",
    "json_type",
    "as_array",
    "as_object_members",
    "is_object",
    "market_tier",
    "per_game",
    "performance_score",
    "MARKET_BANDS",
    "format_iso_utc",
    "parse_iso_utc",
]
