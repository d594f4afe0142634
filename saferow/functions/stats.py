"""Aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null, never an error, when there are fewer than two complete pairs or either
    side is constant. Built from the `regr_*` aggregates, which skip incomplete
    pairs and merge as partial aggregates, so it runs map-side before the shuffle.
    """
    yc, xc = _col(y), _col(x)
    sxy = F.regr_sxy(yc, xc)
    denom = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    # Merged partial sums of a constant aren't exactly zero, so constants are told by their range.
    complete = yc.isNotNull() & xc.isNotNull()
    varies = [F.min(F.when(complete, c)) < F.max(F.when(complete, c)) for c in (yc, xc)]
    return F.when(varies[0] & varies[1], F.try_divide(sxy, denom)).otherwise(F.lit(None).cast("double"))


def share(numerator: Column, denominator: Column) -> Column:
    """A ratio that is null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
