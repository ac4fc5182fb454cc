"""Log-gamma, digamma and trigamma for NumPy arrays of positive reals.

Used on the distinct outcome values of a count model (a short array on the driver). Digamma and
trigamma shift the argument above 6 with the recurrence and then use their asymptotic series.
"""

from __future__ import annotations

import math

import numpy as np

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def lgamma(x) -> np.ndarray:
    return _lgamma(np.asarray(x, dtype=float))


def digamma(x) -> np.ndarray:
    x = np.array(x, dtype=float, ndmin=1)
    out = np.zeros_like(x)
    while np.any(x < 6.0):
        small = x < 6.0
        out[small] -= 1.0 / x[small]
        x = np.where(small, x + 1.0, x)
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return out + np.log(x) - 0.5 * inv - series


def trigamma(x) -> np.ndarray:
    x = np.array(x, dtype=float, ndmin=1)
    out = np.zeros_like(x)
    while np.any(x < 6.0):
        small = x < 6.0
        out[small] += 1.0 / (x[small] * x[small])
        x = np.where(small, x + 1.0, x)
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv * (1.0 + inv * (0.5 + inv * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (1.0 / 42 - inv2 / 30)))))
    return out + series
