"""Band ladders and rate helpers used by reports and segment monitors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[object],
    closed: str = "left",
    default: object = None,
) -> Column:
    """First-match ladder over ascending cut points.

    With ``closed='left'`` the arms are ``value < edges[i]`` (bins ``[lo, hi)``);
    with ``closed='right'`` they are ``value <= edges[i]`` (bins ``(lo, hi]``).
    ``labels`` has one entry per edge; ``default`` labels what no arm matches,
    NULL included.
    """
    if len(edges) != len(labels):
        raise ValueError("one label per edge")
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    expr = None
    for edge, label in zip(edges, labels):
        cond = value < F.lit(edge) if closed == "left" else value <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def rate_pct(numerator: Column, denominator: Column, decimals: int) -> Column:
    """``round(100 * numerator / denominator, decimals)`` half-up; NULL on a zero denominator."""
    return F.round(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")), decimals)


def default_rate_pct(label: str, decimals: int = 1) -> Column:
    """Default rate of a group in percent: label sum over all rows (NULL labels count as rows)."""
    return rate_pct(F.sum(label), F.count(F.lit(1)), decimals)
