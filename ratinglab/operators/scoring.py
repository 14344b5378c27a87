"""Normalisation and weighted scores over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_max_normalize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``(x - min) / (max - min)`` columns, bounds taken over the whole table.

    ``columns`` maps a source column to the name of its normalised column. All bounds come
    from one aggregate whose single row is broadcast, so the table is scanned once for
    them and never shuffled. A constant or all-NULL column gives 0.0 on every row; other
    NULLs stay NULL.
    """
    bounds = df.agg(
        *[F.min(c).alias(f"_min_{c}") for c in columns],
        *[F.max(c).alias(f"_max_{c}") for c in columns],
    )
    with_bounds = df.crossJoin(F.broadcast(bounds))
    normalised = {}
    for c, name in columns.items():
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        degenerate = lo.isNull() | (hi == lo)
        normalised[name] = F.when(degenerate, F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - lo.cast("double")) / (hi.cast("double") - lo.cast("double"))
        )
    return with_bounds.withColumns(normalised).drop(
        *[f"_min_{c}" for c in columns], *[f"_max_{c}" for c in columns]
    )


def weighted_score(weights: dict[str, float], scale: int = 4, divisor: float | None = None) -> Column:
    """``round(sum(weight * column) [/ divisor], scale)``, rounding half up."""
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(c)
        total = term if total is None else total + term
    if divisor is not None:
        total = total / F.lit(divisor)
    return F.round(total, scale)
