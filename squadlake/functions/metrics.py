"""Player metrics used by the Gold layer: score, per-game rates and market tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market value bands in euros, highest first; bounds are inclusive and the first match wins.
MARKET_BANDS: tuple[tuple[float, str], ...] = (
    (100_000_000.0, "Classe Mondiale"),
    (50_000_000.0, "Haut Niveau"),
    (10_000_000.0, "Standard"),
)
# Label for values below every band, including a defaulted 0.0.
MARKET_DEFAULT = "Rotation"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def performance_score(*cols: Column | str) -> Column:
    """Sum of the given int columns; NULL if any is NULL or the sum overflows."""
    out = _c(cols[0])
    for c in cols[1:]:
        out = F.try_add(out, _c(c))
    return out


def per_game(num: Column | str, games: Column | str, scale: int = 2) -> Column:
    """``num / games`` with zero games counted as one, rounded half away from zero to ``scale`` places."""
    g = _c(games)
    return F.round(_c(num) / F.when(g == 0, F.lit(1)).otherwise(g), scale)


def market_tier(
    value: Column | str,
    bands: Sequence[tuple[float, str]] = MARKET_BANDS,
    default: str = MARKET_DEFAULT,
) -> Column:
    """Ordered threshold bands: the first band whose lower bound the value reaches."""
    v = _c(value)
    expr = None
    for bound, label in bands:
        expr = F.when(v >= bound, F.lit(label)) if expr is None else expr.when(v >= bound, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
