"""Column functions for test statistics, evaluated inside the JVM.

Spark has no ``erf``; the p-values below are built from higher-order array
functions so they stay in Catalyst expressions (no Python worker), and are
accurate to about 1e-13 relative.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% standard normal quantile and the 80% power quantile.
Z_975 = 1.959963984540054
Z_80 = 0.8416212335729143

SQRT_PI = math.sqrt(math.pi)


def finite(c: Column) -> Column:
    """The value when it is a finite number, else NULL (drops NULL, NaN, +/-Infinity)."""
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0 (never raises under ANSI mode)."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0.

    Below 1.5 the all-positive series erf(x) = 2/sqrt(pi) e^{-x^2} sum 2^n x^{2n+1}/(2n+1)!!
    is used; above it the Laplace continued fraction, evaluated from its tail,
    which keeps full relative precision for tiny tail probabilities.
    """
    x = x.cast("double")
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(80)),
        F.struct(x.alias("t"), x.alias("s")),
        lambda acc, n: F.struct(
            (acc["t"] * 2 * x * x / (2 * n + 1)).alias("t"),
            (acc["s"] + acc["t"] * 2 * x * x / (2 * n + 1)).alias("s"),
        ),
    )
    erf_small = F.lit(2.0 / SQRT_PI) * F.exp(-x * x) * series["s"]
    frac = F.aggregate(F.sequence(F.lit(120), F.lit(1), F.lit(-1)), x,
                       lambda acc, k: x + (k / F.lit(2.0)) / acc)
    tail = F.exp(-x * x) / F.lit(SQRT_PI) / frac
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x < 1.5, F.lit(1.0) - erf_small).otherwise(tail)


def chi2_sf_1dof(chi2: Column) -> Column:
    """Survival function of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(chi2 / 2.0))


def two_sided_normal_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    return erfc(F.abs(z) / math.sqrt(2.0))


def kolmogorov_sf(lam: Column) -> Column:
    """Asymptotic Kolmogorov survival function Q(lam) = 2 sum_{j>=1} (-1)^{j-1} exp(-2 j^2 lam^2).

    For lam > 1 the alternating series is summed directly (20 terms reach
    machine precision).  For small lam the series converges too slowly, so its
    Jacobi-theta form 1 - sqrt(2 pi)/lam sum exp(-(2j-1)^2 pi^2 / (8 lam^2)) is
    used, which is the same function.  The result is clipped to [0, 1].
    """
    lam = lam.cast("double")
    direct = F.aggregate(
        F.sequence(F.lit(1), F.lit(20)), F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * j * j * lam * lam),
    ) * 2.0
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * F.aggregate(
        F.sequence(F.lit(1), F.lit(8)), F.lit(0.0),
        lambda acc, j: acc + F.exp(-((2 * j - 1) * (2 * j - 1)) * F.lit(math.pi ** 2) / (8.0 * lam * lam)),
    )
    raw = F.when(lam.isNull(), F.lit(None).cast("double")) \
        .when(lam <= 0, F.lit(1.0)) \
        .when(lam <= 1.0, theta).otherwise(direct)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def cohens_h(p: Column) -> Column:
    """Arcsine transform 2 asin(sqrt p) used by the power analysis."""
    return F.asin(F.sqrt(p)) * 2.0
