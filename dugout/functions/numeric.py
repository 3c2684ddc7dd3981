"""Numeric building blocks shared by every metric.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sdiv(numerator, denominator) -> Column:
    """True division as a double; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def rnd(x, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    The value is scaled, rounded to a whole number and scaled back, so a double
    that sits just under a tie (23/40 is stored as 0.57499999...) rounds down,
    exactly as a C ``round(x * 10^n) / 10^n`` would. Rounding the decimal text of
    the double instead, as ``round(x, n)`` does, would give 0.58.
    """
    scale = float(10**places)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def pop_corr(x, y) -> Column:
    """Aggregate: Pearson correlation in population form over rows where both values are non-null.

    NULL with fewer than two such rows or when either standard deviation is zero,
    instead of raising or returning NaN.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    return F.when(
        (F.count(xs) >= 2) & (sx > 0) & (sy > 0),
        F.try_divide(F.covar_pop(xs, ys), sx * sy),
    )


def pop_slope(y, x) -> Column:
    """Aggregate: least-squares slope of ``y`` on ``x`` (population covariance over population variance).

    Uses rows where both values are non-null; NULL with fewer than two rows or a zero variance.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    var_x = F.var_pop(xs)
    return F.when((F.count(xs) >= 2) & (var_x > 0), F.try_divide(F.covar_pop(xs, ys), var_x))


def exact_mean(x, scale: int) -> Column:
    """Aggregate: mean of a metric already rounded to ``scale`` decimals, summed exactly.

    Summing doubles depends on row order; summing the same values as decimals does
    not, so the mean is identical however the input is partitioned.
    """
    x = _col(x)
    total = F.sum(x.cast(f"decimal(38,{scale})"))
    return F.try_divide(total.cast("double"), F.count(x))


def exact_sum(x, scale: int) -> Column:
    """Aggregate: sum of a metric rounded to ``scale`` decimals, exact and order independent, as a double."""
    return F.sum(_col(x).cast(f"decimal(38,{scale})")).cast("double")
