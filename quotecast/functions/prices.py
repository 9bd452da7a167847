"""Price expressions: NaN handling and guarded changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(c: Column | str) -> Column:
    """True when the price is neither null nor NaN."""
    x = _c(c)
    return x.isNotNull() & ~F.isnan(x)


def clean_price(c: Column | str) -> Column:
    """The price with NaN turned into null, so aggregates skip it."""
    x = _c(c)
    return F.when(is_usable(x), x)


def guarded_change(x: Column | str, p: Column | str) -> Column:
    """``(x - p) / p``; null when either side is null or NaN, or ``p`` is zero."""
    xc, pc = _c(x), _c(p)
    ok = is_usable(xc) & is_usable(pc) & (pc != 0)
    return F.when(ok, (xc - pc) / pc)


def pct_change(x: Column | str, p: Column | str) -> Column:
    """``(x - p) / p * 100`` with the guards of :func:`guarded_change`."""
    return guarded_change(x, p) * F.lit(100.0)


EXACT_PRICE = "decimal(18,6)"


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean of the non-null values as an exact decimal sum divided in double.

    The result does not depend on the order in which partial sums are merged,
    so a mean that lands on a rounding tie rounds the same way on every run.
    When a value does not fit six decimals exactly, the plain average is used.
    """
    x = _c(c)
    dec = x.try_cast(EXACT_PRICE)
    lossless = F.count_if(dec.cast("double") == x) == F.count(x)
    return F.when(lossless, F.sum(dec).cast("double") / F.count(x)).otherwise(F.avg(x))
