"""Student's t tails and quantiles, and a 3x3 condition number, as native Spark expressions.

Spark has no t distribution.  The two-sided tail of a t statistic is the
regularized incomplete beta function I_x(df/2, 1/2) with x = df/(df + t^2),
evaluated here with Lentz's continued fraction unrolled into an ``aggregate``
over a fixed number of half-steps; log-gamma uses the Lanczos
approximation.  Quantiles invert the tail with Newton steps.  Everything stays
in the JVM, so regression jobs need no Python workers; the expressions are
evaluated on the small per-term results only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation of the gamma function, g = 7, nine coefficients.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = [
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7,
]
# Half-steps of the continued fraction and Newton steps of the quantile search.
FRACTION_HALF_STEPS = 200
NEWTON_STEPS = 8
_TINY = 1e-300


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z >= 0.5."""
    zz = z - 1.0
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(c) / (zz + float(i))
    t = zz + LANCZOS_G + 0.5
    return F.lit(0.5 * math.log(2 * math.pi)) + (zz + 0.5) * F.log(t) - t + F.log(series)


def _guard(v: Column) -> Column:
    return F.when(F.abs(v) < _TINY, F.lit(_TINY)).otherwise(v)


def _beta_fraction(a: Column, b: Column, x: Column) -> Column:
    """Lentz's continued fraction for the incomplete beta function."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    d0 = F.lit(1.0) / _guard(1.0 - qab * x / qap)
    start = F.struct(F.lit(1.0).alias("c"), d0.alias("d"), d0.alias("h"))

    def step(acc, k):
        m = F.ceil(k / 2.0).cast("double")
        m2 = 2.0 * m
        even = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        odd = m * (b - m) * x / ((qam + m2) * (a + m2))
        aa = F.when(k % 2 == 1, odd).otherwise(even)
        d = F.lit(1.0) / _guard(1.0 + aa * acc["d"])
        c = _guard(1.0 + aa / acc["c"])
        return F.struct(c.alias("c"), d.alias("d"), (acc["h"] * d * c).alias("h"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(FRACTION_HALF_STEPS)), start, step)["h"]


def incomplete_beta(a: Column, b: Column, x: Column) -> Column:
    """Regularized incomplete beta I_x(a, b) for a, b >= 0.5 and 0 <= x <= 1."""
    front = F.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * F.log(x) + b * F.log1p(-x))
    direct = x < (a + 1.0) / (a + b + 2.0)
    return (
        F.when(x <= 0, F.lit(0.0))
        .when(x >= 1, F.lit(1.0))
        .when(direct, front * _beta_fraction(a, b, x) / a)
        .otherwise(1.0 - front * _beta_fraction(b, a, 1.0 - x) / b)
    )


def _two_sided(t: Column, df: Column) -> Column:
    return incomplete_beta(df / 2.0, F.lit(0.5), df / (df + t * t))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom; NULL on NULL input."""
    t, df = t.cast("double"), df.cast("double")
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t), _two_sided(t, df))


def t_density(t: Column, df: Column) -> Column:
    """Density of Student's t with ``df`` degrees of freedom."""
    log_norm = log_gamma((df + 1.0) / 2.0) - log_gamma(df / 2.0) - 0.5 * F.log(df * math.pi)
    return F.exp(log_norm - (df + 1.0) / 2.0 * F.log1p(t * t / df))


def _normal_quantile(q: float) -> float:
    lo, hi = 0.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * math.erfc(mid / math.sqrt(2.0)) > 1.0 - q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def t_quantile(q: float, df: Column) -> Column:
    """Quantile ``q`` (above 0.5) of Student's t with ``df`` degrees of freedom.

    Starts from the Cornish-Fisher expansion around the normal quantile (exact
    closed forms for one and two degrees of freedom) and refines with Newton
    steps on the two-sided tail, whose derivative is minus twice the density.
    """
    df = df.cast("double")
    z = _normal_quantile(q)
    target = 2.0 * (1.0 - q)
    g1 = (z ** 3 + z) / 4.0
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96.0
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384.0
    expansion = z + g1 / df + g2 / (df * df) + g3 / (df * df * df)
    one = F.lit(math.tan(math.pi * (q - 0.5)))
    two = F.lit((2 * q - 1) * math.sqrt(2.0 / (4 * q * (1 - q))))
    start = F.when(df == 1.0, one).when(df == 2.0, two).otherwise(expansion)

    def step(t, _):
        moved = t + (_two_sided(t, df) - target) / (2.0 * t_density(t, df))
        return F.greatest(moved, t / 2.0)

    found = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)
    return F.when(df.isNotNull() & (df > 0), found)


def condition_number_3x3(a11, a12, a13, a22, a23, a33) -> Column:
    """sqrt(largest / smallest eigenvalue) of a symmetric positive definite 3x3 matrix.

    Eigenvalues by the trigonometric closed form (Smith 1961); the smallest
    is taken as det / (largest * middle) to avoid cancellation.
    """
    q = (a11 + a22 + a33) / 3.0
    p1 = a12 * a12 + a13 * a13 + a23 * a23
    b11, b22, b33 = a11 - q, a22 - q, a33 - q
    p2 = b11 * b11 + b22 * b22 + b33 * b33 + 2.0 * p1
    p = F.sqrt(p2 / 6.0)
    det_b = (b11 * (b22 * b33 - a23 * a23) - a12 * (a12 * b33 - a23 * a13) + a13 * (a12 * a23 - b22 * a13))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), det_b / (p * p * p) / 2.0))
    phi = F.acos(r) / 3.0
    e1 = q + 2.0 * p * F.cos(phi)
    e3 = q + 2.0 * p * F.cos(phi + 2.0 * math.pi / 3.0)
    e2 = 3.0 * q - e1 - e3
    det = (a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13))
    smallest = det / (e1 * e2)
    return F.when(p1 > 0, F.sqrt(e1 / smallest))
