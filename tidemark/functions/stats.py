"""Aggregate helpers: exact or approximate percentiles and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentiles(col: Column | str, probs: list[float], approx: bool = False) -> Column:
    """Array of percentiles: exact with linear interpolation, or approximate.

    Exact percentiles keep a per-group value histogram; ``approx=True``
    switches to the bounded-memory ``percentile_approx`` for very large groups.
    """
    c = F.col(col) if isinstance(col, str) else col
    if approx:
        return F.percentile_approx(c, probs, 10000).cast("array<double>")
    return F.percentile(c, F.array(*[F.lit(p) for p in probs]))


def percentile(col: Column | str, p: float, approx: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if approx:
        return F.percentile_approx(c, p, 10000).cast("double")
    return F.percentile(c, F.lit(p))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is zero or null."""
    return F.when(den != 0, num.cast("double") / den)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
