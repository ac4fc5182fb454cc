"""Tail probabilities of the normal, t and chi-square laws and the exact rank-sum, on final statistics.

These run on the driver on a handful of numbers (a z, a t, a U and two sample sizes); no data
passes through them. SciPy is not assumed to be available.
"""

from __future__ import annotations

import math

import numpy as np


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_one_dof_sf(x: float) -> float:
    """P(X >= x) for a chi-square variable with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def chi2_sf(x: float, dof: int) -> float:
    """P(X >= x) for a chi-square variable: the upper regularized incomplete gamma Q(dof / 2, x / 2)."""
    a, z = dof / 2.0, x / 2.0
    if z <= 0.0:
        return 1.0
    front = math.exp(a * math.log(z) - z - math.lgamma(a))
    if z < a + 1.0:
        # Power series of the lower tail.
        term = total = 1.0 / a
        k = a
        while term > total * 1e-17:
            k += 1.0
            term *= z / k
            total += term
        return max(0.0, 1.0 - front * total)
    # Continued fraction of the upper tail (modified Lentz).
    b = z + 1.0 - a
    c, d = 1e300, 1.0 / b
    h, i, step = d, 0, 0.0
    while abs(step - 1.0) > 1e-15:
        i += 1
        part = i * (a - i)
        b += 2.0
        d = 1.0 / (part * d + b)
        c = b + part / c
        step = c * d
        h *= step
    return front * h


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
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
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def mann_whitney_exact_sf(u: float, n1: int, n2: int) -> float:
    """P(U >= u) under the null for samples of sizes n1 and n2 without ties.

    The counts of arrangements are the coefficients of the Gaussian binomial
    [n1 + n2 choose m] in q, built as a product of m polynomial ratios with m = min(n1, n2), so
    the cost is O(m * n1 * n2) whatever the larger sample's size.
    """
    m, n = (n1, n2) if n1 <= n2 else (n2, n1)
    size = m * n + 1
    poly = np.zeros(size, dtype=float)
    poly[0] = 1.0
    for i in range(1, m + 1):
        # Multiply by (1 - q^(n + i)), then divide by (1 - q^i) (a running sum with stride i).
        shift = n + i
        if shift < size:
            poly[shift:] -= poly[:-shift].copy()
        for r in range(i):
            poly[r::i] = np.cumsum(poly[r::i])
        poly /= poly.sum()
    k = int(math.ceil(u - 1e-9))
    if k <= 0:
        return 1.0
    if k >= size:
        return 0.0
    return float(poly[k:].sum())


def significance(p: float | None) -> str | None:
    """'***' below 0.001, '**' below 0.01, '*' below 0.05, otherwise 'ns'."""
    if p is None or math.isnan(p):
        return None
    if p < 0.001:
        return "***"
    if p < 0.01:
        return "**"
    if p < 0.05:
        return "*"
    return "ns"
