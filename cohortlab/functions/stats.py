"""Distribution functions for test statistics.

Normal CDF and quantile are Spark column expressions, so they stay inside
whole-stage code generation:

* ``normal_cdf`` uses the Chebyshev fit of the complementary error function
  from Press et al., *Numerical Recipes* (fractional error below 1.2e-7).
* ``normal_quantile`` uses P. J. Acklam's rational approximation (relative
  error below 1.15e-9).

The Student t tail, the hypergeometric tails and the exact rank-sum
distribution are plain Python helpers for the few rows that need them (one row
per variable or per small stratum).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Chebyshev coefficients of erfc(z) = t * exp(-z^2 + P(t)), t = 1 / (1 + z/2), lowest order first.
ERFC_COEFFICIENTS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                     0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]

# Acklam's inverse normal coefficients: central numerator a, denominator b; tail numerator c,
# denominator d (highest order first).
ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
            1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
            6.680131188771972e+01, -1.328068155288572e+01]
ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
            -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
            3.754408661907416e+00]
ACKLAM_P_LOW = 0.02425


def _horner(x: Column, coeffs_high_first: Sequence[float]) -> Column:
    acc = F.lit(float(coeffs_high_first[0]))
    for c in coeffs_high_first[1:]:
        acc = acc * x + F.lit(float(c))
    return acc


def erfc(x: Column) -> Column:
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = _horner(t, list(reversed(ERFC_COEFFICIENTS)))
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * erfc(-x / F.lit(math.sqrt(2.0)))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for standard normal Z."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def chi2_1_sf(x: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return F.when(x.isNull(), None).otherwise(erfc(F.sqrt(F.greatest(x, F.lit(0.0)) / 2.0)))


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal distribution function; null outside (0, 1)."""
    q_low = F.sqrt(-2.0 * F.log(p))
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    tail_low = _horner(q_low, ACKLAM_C) / (_horner(q_low, ACKLAM_D) * q_low + 1.0)
    tail_high = -_horner(q_high, ACKLAM_C) / (_horner(q_high, ACKLAM_D) * q_high + 1.0)
    q = p - 0.5
    r = q * q
    central = _horner(r, ACKLAM_A) * q / (_horner(r, ACKLAM_B) * r + 1.0)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
             .when(p < ACKLAM_P_LOW, tail_low)
             .when(p <= 1 - ACKLAM_P_LOW, central)
             .otherwise(tail_high))


# --------------------------------------------------------------------------- Python helpers

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
           + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def hypergeometric_tails(a: int, b: int, c: int, d: int, rel_tol: float = 1e-7
                         ) -> tuple[float, float, float]:
    """Fisher's exact test of a 2x2 table [[a, b], [c, d]] with fixed margins.

    Returns (P(X <= a), P(X >= a), two-sided), X the top-left cell; the two-sided
    value sums the tables no more likely than the observed one. Terms more than
    40 standard deviations from the mean are below double precision and skipped,
    so the work is bounded for any table size.
    """
    r1, c1, n = a + b, a + c, a + b + c + d
    lo, hi = max(0, r1 + c1 - n), min(r1, c1)
    if n == 0 or lo == hi:
        return 1.0, 1.0, 1.0
    mean = r1 * c1 / n
    var = r1 * c1 * (n - r1) * (n - c1) / (n * n * max(n - 1, 1))
    reach = int(40 * math.sqrt(var) + 20)
    wlo, whi = max(lo, int(mean) - reach), min(hi, int(mean) + reach)
    wlo, whi = min(wlo, a), max(whi, a)
    x = np.arange(wlo, whi + 1, dtype=np.float64)

    def lchoose(nn, kk):
        return (np.vectorize(math.lgamma)(nn + 1.0) - np.vectorize(math.lgamma)(kk + 1.0)
                - np.vectorize(math.lgamma)(nn - kk + 1.0))

    logp = lchoose(float(r1), x) + lchoose(float(n - r1), c1 - x) - lchoose(float(n), np.float64(c1))
    p = np.exp(logp)
    obs = p[a - wlo]
    left = float(min(1.0, p[: a - wlo + 1].sum()))
    right = float(min(1.0, p[a - wlo:].sum()))
    two = float(min(1.0, p[p <= obs * (1.0 + rel_tol)].sum()))
    return left, right, two


def exact_rank_sum(ranks: Sequence[float], in_small: Sequence[bool]) -> tuple[float, float, float]:
    """Exact p-values of the rank sum W of the flagged group.

    All choices of which ranks form the flagged group are equally likely.
    Mid-ranks are multiples of 1/2, so sums are counted on doubled ranks by a
    subset-sum recurrence. Returns (p_one, p_two, W): p_one is the smaller of
    P(S <= W) and P(S >= W); p_two is P(|S - E| >= |W - E|).
    """
    r2 = [int(round(2 * r)) for r in ranks]
    k = sum(1 for f in in_small if f)
    N = len(r2)
    w2 = sum(r for r, f in zip(r2, in_small) if f)
    total = sum(r2)
    ways = np.zeros((k + 1, total + 1), dtype=np.float64)
    ways[0, 0] = 1.0
    for r in r2:
        for j in range(min(k, N), 0, -1):
            ways[j, r:] += ways[j - 1, : total + 1 - r]
    dist = ways[k]
    count = dist.sum()
    sums = np.arange(total + 1)
    e2 = k * (N + 1)
    left = dist[sums <= w2].sum() / count
    right = dist[sums >= w2].sum() / count
    two = dist[np.abs(sums - e2) >= abs(w2 - e2)].sum() / count
    return float(min(left, right)), float(two), w2 / 2.0
