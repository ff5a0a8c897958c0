"""Numeric expressions: rounding like ``Math.round``, truncation, and vector distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves going up, as ``Math.round(x * 10) / 10.0``.

    ``F.round`` rounds negative halves away from zero and ``F.bround`` rounds halves to even, so
    both differ on some inputs.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("int")


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two equal-length double arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))
