"""Exact half-up rounding of ratios of counts.

Rates are computed in integer arithmetic so that ties (6.25 -> 6.3) round up the
same way on every engine, instead of depending on binary floating point:

    frac(n, d, k) = floor((2 * n * 10^k + d) / (2 * d)) / 10^k
    pct(n, d, k)  = frac(100 * n, d, k)

Counts must stay below about 4e14 for ``pct`` at 2 decimals to fit in a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def frac(n, d, k: int) -> Column:
    """``n / d`` rounded half up to ``k`` decimals, as a double; null if ``d`` is 0 or null."""
    n = _as_col(n).cast("long")
    d = _as_col(d).cast("long")
    scale = 10**k
    num = F.lit(2) * n * F.lit(scale) + d
    den = F.lit(2) * d
    # num - num % den is an exact multiple of den, so the division is exact.
    q = ((num - num % den) / den).cast("long")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        q.cast("double") / F.lit(float(scale))
    )


def pct(n, d, k: int) -> Column:
    """``100 * n / d`` rounded half up to ``k`` decimals; null if ``d`` is 0 or null."""
    return frac(_as_col(n).cast("long") * F.lit(100), d, k)


def round_half_up(x, k: int) -> Column:
    """Round a double half up at its shortest decimal spelling (removes float noise)."""
    return F.round(_as_col(x).cast("double"), k)


def to_cents(x) -> Column:
    """A money amount as ``decimal(18,2)``, rounded half up to the cent."""
    return _as_col(x).cast("decimal(18,2)")


def pct_units(n, d, k: int) -> Column:
    """``100 * n / d`` rounded half up, in units of 10^-k, as a long (null if ``d`` is 0 or null)."""
    n = _as_col(n).cast("long") * F.lit(100)
    d = _as_col(d).cast("long")
    num = F.lit(2) * n * F.lit(10**k) + d
    den = F.lit(2) * d
    q = ((num - num % den) / den).cast("long")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("long")).otherwise(q)
