"""Aggregate expressions whose Spark built-ins differ from the usual statistical definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def safe_corr(a: Column | str, b: Column | str) -> Column:
    """Pearson r on pairwise-complete rows; null (not an error) for a constant column or n < 2."""
    a, b = _c(a), _c(b)
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def biased_skew(x: Column | str) -> Column:
    """g1 = m3 / m2^1.5 with population moments (Spark's ``skewness``); null when m2 = 0."""
    x = _c(x)
    return F.when(F.var_pop(x) > 0, F.skewness(x))


def adjusted_skew(x: Column | str) -> Column:
    """Sample-adjusted skew g1·√(n(n-1))/(n-2), as pandas reports it; null when n < 3 or m2 = 0."""
    x = _c(x)
    n = F.count(x).cast("double")
    return F.when((n >= 3) & (F.var_pop(x) > 0), F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))
