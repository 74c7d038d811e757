"""Numeric column expressions that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Binds ``value`` to a lambda variable so that ``body`` can use it many times
    without copying its expression tree."""
    return F.element_at(F.transform(F.array(value), body), 1)


def finite(c: str | Column) -> Column:
    """The value if it is a finite number, else NULL (NaN and infinities become NULL)."""
    x = col_of(c)
    return F.when(F.isnan(x) | (x == INF) | (x == -INF), F.lit(None).cast("double")).otherwise(x.cast("double"))


def is_present(c: str | Column) -> Column:
    """True when the value is a finite number."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (x != INF) & (x != -INF)


def is_nan_or_null(c: str | Column) -> Column:
    x = col_of(c)
    return x.isNull() | F.isnan(x)


def is_infinite(c: str | Column) -> Column:
    x = col_of(c)
    return (x == INF) | (x == -INF)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(a, b)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when undefined.

    Built from the regression moments so that constant inputs give NULL instead
    of an error under ANSI arithmetic.
    """
    xx, yy = col_of(x), col_of(y)
    den = F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx))
    return F.when(den > 0, F.regr_sxy(yy, xx) / den)


def clip_lower(c: str | Column, lower: float = 0.0) -> Column:
    """Floors a value; NULL stays NULL (unlike ``greatest``, which would turn it into the bound)."""
    x = col_of(c)
    return F.when(x < lower, F.lit(float(lower))).otherwise(x)


def sample_std_or_null(c: str | Column) -> Column:
    """Sample standard deviation, NULL below two values."""
    x = col_of(c)
    return F.when(F.count(x) >= 2, F.stddev_samp(x))
