"""NumPy version of Student's t tails: incomplete beta by Lentz's continued fraction."""

import math

import numpy as np

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def _beta_cf(a: np.ndarray, b: np.ndarray, x: np.ndarray, iterations: int = 300) -> np.ndarray:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b), element-wise."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        front = np.exp(
            _lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
        )
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _beta_cf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - front[nd] * _beta_cf(bi[nd], ai[nd], 1.0 - xi[nd]) / bi[nd]
        out[inner] = res
    return out


def t_two_sided_p_values(t, df) -> np.ndarray:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantiles(q, df, iterations: int = 64) -> np.ndarray:
    """The ``q`` quantile (q > 0.5) of Student's t, by bisection on the tail."""
    q, df = np.broadcast_arrays(np.asarray(q, dtype=float), np.asarray(df, dtype=float))
    target = 2.0 * (1.0 - q)
    lo, hi = np.zeros(q.shape), np.full(q.shape, 1e3)
    for _ in range(iterations):
        mid = (lo + hi) / 2.0
        p = t_two_sided_p_values(mid, df)
        too_small = p > target
        lo = np.where(too_small, mid, lo)
        hi = np.where(too_small, hi, mid)
    out = (lo + hi) / 2.0
    return np.where(np.isfinite(df) & (df > 0), out, np.nan)


