"""Two-sided Student-t tail probability, in NumPy.

Spark has no beta or gamma function, so the p-value of the pooled two-sample
t-test is computed here and applied as an Arrow-batched pandas UDF over the
small per-pair table.

For ``t`` with ``df`` degrees of freedom the two-sided probability is the
regularised incomplete beta function ``I_x(df/2, 1/2)`` at
``x = df / (df + t^2)``.  ``I_x(a, b)`` is evaluated with its continued
fraction (DLMF 8.17.22) by the modified Lentz method, using the symmetry
``I_x(a, b) = 1 - I_{1-x}(b, a)`` on the side where the fraction converges
fast.  Tiny tails such as 4.9e-29 keep full relative precision, because the
small side is never obtained by subtraction from one.
"""

from __future__ import annotations

import math

import numpy as np

_TINY = 1e-300
_EPS = 1e-16
_MAX_TERMS = 400

def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q) for p, q in zip(a, b)], dtype=np.float64)


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    def guard(v):
        return np.where(np.abs(v) < _TINY, _TINY, v)

    c = np.ones_like(x)
    d = 1.0 / guard(1.0 - (a + b) * x / (a + 1.0))
    h = d.copy()
    done = np.zeros(x.shape, dtype=bool)
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2.0 * m
        even = m * (b - m) * x / ((a - 1.0 + m2) * (a + m2))
        d = 1.0 / guard(1.0 + even * d)
        c = guard(1.0 + even / c)
        h = np.where(done, h, h * d * c)
        odd = -(a + m) * (a + b + m) * x / ((a + m2) * (a + 1.0 + m2))
        d = 1.0 / guard(1.0 + odd * d)
        c = guard(1.0 + odd / c)
        step = d * c
        h = np.where(done, h, h * step)
        done |= np.abs(step - 1.0) < _EPS
        if done.all():
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta ``I_x(a, b)``, elementwise; NaN where undefined."""
    a, b, x = np.broadcast_arrays(
        np.asarray(a, dtype=np.float64), np.asarray(b, dtype=np.float64), np.asarray(x, dtype=np.float64)
    )
    out = np.full(x.shape, np.nan)
    valid = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[valid & (x == 0)] = 0.0
    out[valid & (x == 1)] = 1.0
    inner = valid & (x > 0) & (x < 1)
    if not inner.any():
        return out
    a_, b_, x_ = a[inner], b[inner], x[inner]
    direct = x_ < (a_ + 1.0) / (a_ + b_ + 2.0)
    # Evaluate the fraction at (a, b, x) or at the mirrored (b, a, 1 - x).
    pa = np.where(direct, a_, b_)
    pb = np.where(direct, b_, a_)
    px = np.where(direct, x_, 1.0 - x_)
    log_front = pa * np.log(px) + pb * np.log1p(-px) - _log_beta(pa, pb)
    part = np.exp(log_front) * _continued_fraction(pa, pb, px) / pa
    out[inner] = np.where(direct, part, 1.0 - part)
    return out


def two_sided_p(t, df) -> np.ndarray:
    """Two-sided tail probability of Student's t; NaN for missing input or ``df < 1``."""
    t = np.asarray(t, dtype=np.float64)
    df = np.asarray(df, dtype=np.float64)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        x = np.where(np.isinf(t), 0.0, df / (df + t * t))
        p = betainc(df / 2.0, 0.5, x)
    return np.where(np.isnan(t) | np.isnan(df) | (df < 1), np.nan, p)
