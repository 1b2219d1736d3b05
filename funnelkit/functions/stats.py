"""Sample-size arithmetic for two-proportion A/B tests, as column expressions.

Cohen's arcsine effect size h = 2 asin(sqrt(p2)) - 2 asin(sqrt(p1)) with equal
arms: n per arm = ceil(2 * ((z_{1-alpha/2} + z_{power}) / h)^2).
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_per_arm(baseline: Column, target: Column, alpha: float = 0.05, power: float = 0.8) -> Column:
    """Sessions per arm for a two-sided significance level; null unless both rates lie strictly between 0 and 1 and differ."""
    quantiles = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    h = F.lit(2.0) * F.asin(F.sqrt(target)) - F.lit(2.0) * F.asin(F.sqrt(baseline))
    ok = (baseline > 0) & (baseline < 1) & (target > 0) & (target < 1) & (h != 0)
    n = F.ceil(F.lit(2.0) * F.pow(F.lit(quantiles) / h, 2)).cast("long")
    return F.when(ok, n)
