"""Per-series ARMA estimation helpers used inside Spark's grouped pandas tasks.

These run on short series, one or a batch of them at a time:

* the exact Gaussian log-likelihood of a zero-mean ARMA(p, q) series comes
  from a Kalman filter on the companion state-space form, started from the
  stationary state covariance (Harvey 1989; Gardner, Harvey and Phillips
  1980), with the innovation variance concentrated out;
* stationarity and invertibility are enforced by mapping unconstrained
  values through partial autocorrelations (Monahan 1984; Jones 1980);
* the likelihood is maximised with a Nelder-Mead simplex from several starting
  points. All starts of many series move at once, so that one array operation
  serves them all.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np

# Relative change of the state covariance below which the filter is taken as steady.
STEADY_TOLERANCE = 1e-13


def constrain(u: np.ndarray) -> np.ndarray:
    """Unconstrained values -> coefficients of a stationary AR polynomial, for one row or many."""
    r = np.tanh(np.asarray(u, dtype=float))
    phi = r[..., :0]
    for k in range(r.shape[-1]):
        rk = r[..., k:k + 1]
        phi = np.concatenate([phi - rk * phi[..., ::-1], rk], axis=-1)
    return phi


def _stationary_cov(phi, theta, r):
    T = np.zeros((r, r))
    T[: len(phi), 0] = phi
    T[np.arange(r - 1), np.arange(1, r)] = 1.0
    R = np.zeros(r)
    R[0] = 1.0
    R[1: 1 + len(theta)] = theta
    A = np.eye(r * r) - np.kron(T, T)
    P = np.linalg.solve(A, np.outer(R, R).ravel()).reshape(r, r)
    return P, R


def filter_series(w, phi, theta):
    """Kalman filter of w under ARMA(phi, theta), unit innovation variance.

    Returns (sum of v^2/F, sum of log F, predicted state after the last value).
    Models with at most three states (p <= 3, q <= 2) use an unrolled
    recursion on plain floats; larger ones the general loop.
    """
    p, q = len(phi), len(theta)
    if p <= 3 and q <= 2:
        return _filter_three(w, phi, theta)
    return _filter_general(w, phi, theta)


def _filter_three(w, phi, theta):
    """The Kalman recursion written out for a three-state companion form."""
    f = [float(phi[i]) if i < len(phi) else 0.0 for i in range(3)]
    t = [float(theta[i]) if i < len(theta) else 0.0 for i in range(2)]
    P0, _ = _stationary_cov(np.array(f), np.array(t), 3)
    f0, f1, f2 = f
    r1, r2 = t
    p00, p01, p02 = float(P0[0, 0]), float(P0[0, 1]), float(P0[0, 2])
    p11, p12, p22 = float(P0[1, 1]), float(P0[1, 2]), float(P0[2, 2])
    a0 = a1 = a2 = 0.0
    ssum = 0.0
    logsum = 0.0
    steady = False
    F = logF = k0 = k1 = k2 = 0.0
    log = math.log
    for y in w:
        if not steady:
            F = p00
            if not F > 0:
                return math.inf, math.inf, [a0, a1, a2]
            logF = log(F)
            c0 = f0 * p00 + p01
            c1 = f1 * p00 + p02
            c2 = f2 * p00
            k0, k1, k2 = c0 / F, c1 / F, c2 / F
        v = y - a0
        ssum += v * v / F
        logsum += logF
        a0, a1, a2 = f0 * a0 + a1 + k0 * v, f1 * a0 + a2 + k1 * v, f2 * a0 + k2 * v
        if steady:
            continue
        n00 = f0 * f0 * p00 + 2.0 * f0 * p01 + p11 + 1.0 - c0 * c0 / F
        n01 = f0 * f1 * p00 + f0 * p02 + f1 * p01 + p12 + r1 - c0 * c1 / F
        n02 = f0 * f2 * p00 + f2 * p01 + r2 - c0 * c2 / F
        n11 = f1 * f1 * p00 + 2.0 * f1 * p02 + p22 + r1 * r1 - c1 * c1 / F
        n12 = f1 * f2 * p00 + f2 * p02 + r1 * r2 - c1 * c2 / F
        n22 = f2 * f2 * p00 + r2 * r2 - c2 * c2 / F
        change = max(abs(n00 - p00), abs(n01 - p01), abs(n02 - p02), abs(n11 - p11), abs(n12 - p12), abs(n22 - p22))
        p00, p01, p02, p11, p12, p22 = n00, n01, n02, n11, n12, n22
        if change <= STEADY_TOLERANCE * p00:
            steady = True
            F = p00
            logF = log(F)
            c0 = f0 * p00 + p01
            c1 = f1 * p00 + p02
            c2 = f2 * p00
            k0, k1, k2 = c0 / F, c1 / F, c2 / F
    return ssum, logsum, [a0, a1, a2]


def innovations(w, phi, theta):
    """One-step prediction errors of w and their variances, for unit innovation variance, with gradients.

    Returns (errors, variances, their gradients by phi and theta as arrays of
    coefficients by time, predicted state after the last value). The gradients
    run through the same recursion as the filter, beside it.
    """
    p, q = len(phi), len(theta)
    r, k = max(p, q + 1), p + q
    P, R = _stationary_cov(np.asarray(phi, float), np.asarray(theta, float), r)
    T = np.zeros((r, r))
    T[:p, 0] = phi
    T[np.arange(r - 1), np.arange(1, r)] = 1.0
    dT, dR = np.zeros((k, r, r)), np.zeros((k, r))
    dT[np.arange(p), np.arange(p), 0] = 1.0
    dR[p + np.arange(q), 1 + np.arange(q)] = 1.0
    flip = lambda m: np.swapaxes(m, -1, -2)
    noise, d_noise = np.outer(R, R), dR[:, :, None] * R + R[:, None] * dR[:, None, :]
    moved = lambda P, dP: (T @ P @ T.T + noise, dT @ P @ T.T + T @ dP @ T.T + T @ P @ flip(dT) + d_noise)
    steady = np.eye(r * r) - np.kron(T, T)
    _, d_source = moved(P, np.zeros((k, r, r)))
    dP = np.linalg.solve(steady, d_source.reshape(k, -1).T).T.reshape(k, r, r)
    a, da = np.zeros(r), np.zeros((k, r))
    errors, variances = np.zeros(len(w)), np.zeros(len(w))
    d_errors, d_variances = np.zeros((k, len(w))), np.zeros((k, len(w)))
    for t, y in enumerate(w):
        F, dF = P[0, 0], dP[:, 0, 0]
        v, dv = y - a[0], -da[:, 0]
        errors[t], variances[t], d_errors[:, t], d_variances[:, t] = v, F, dv, dF
        gain = T @ P[:, 0] / F
        d_gain = (dT @ P[:, 0] + dP[:, :, 0] @ T.T - dF[:, None] * gain) / F
        a, da = T @ a + gain * v, dT @ a + da @ T.T + d_gain * v + dv[:, None] * gain
        lost = np.outer(gain, gain)
        d_lost = d_gain[:, :, None] * gain + gain[:, None] * d_gain[:, None, :]
        P, dP = moved(P, dP)
        P, dP = P - lost * F, dP - d_lost * F - dF[:, None, None] * lost
    return errors, variances, d_errors, d_variances, a


def _filter_general(w, phi, theta):
    errors, variances, _, _, state = innovations(w, phi, theta)
    if not (variances > 0).all():
        return math.inf, math.inf, list(state)
    return float((errors ** 2 / variances).sum()), float(np.log(variances).sum()), list(state)


# Unconstrained values of each coefficient whose combinations a fit starts from.
STARTS = (-1.0, 1.0)


def loglike(w, phi, theta):
    """Exact log-likelihood with sigma2 at its maximum; returns (llf, sigma2)."""
    n = len(w)
    try:
        ssum, logsum, _ = filter_series(w, phi, theta)
    except np.linalg.LinAlgError:  # a root on the unit circle: no stationary state
        return -math.inf, math.nan
    if not math.isfinite(ssum) or ssum <= 0:
        return -math.inf, math.nan
    sigma2 = ssum / n
    llf = -0.5 * n * (math.log(2 * math.pi) + math.log(sigma2) + 1.0) - 0.5 * logsum
    return llf, sigma2


def log_likelihoods(w, lengths, phi, theta):
    """``loglike`` of many series, the columns of w, each under the model in the same row of phi and theta.

    Series shorter than w are filled up; ``lengths`` tells where they end. The
    shocks follow from a series and what came before it, which adds an unknown
    to each of its first max(p, q) values. Given their covariance, the unknowns
    are integrated out. This equals the Kalman filter's likelihood.
    """
    (n, size), p, q = w.shape, phi.shape[1], theta.shape[1]
    m = max(p, q, 1)
    x = np.zeros((n, m + 1, size))
    x[:, 0] = w
    for i in range(min(p, n - 1)):
        x[i + 1:, 0] -= phi[:, i] * w[:n - i - 1]
    x[np.arange(m), np.arange(1, m + 1)] = 1.0
    lags = [(i + 1, np.ascontiguousarray(theta[:, i])) for i in range(q)]
    for t in range(1, n) if q else ():
        for lag, coefficient in lags[:t]:
            x[t] -= coefficient * x[t - lag]
    x *= (np.arange(n)[:, None] < lengths)[:, None]
    products = np.einsum("tib,tjb->bij", x, x)

    T, g = np.zeros((size, m, m)), np.zeros((size, m))
    T[:, :p, 0] = phi
    T[:, np.arange(m - 1), np.arange(1, m)] = 1.0
    g[:, :p] += phi
    g[:, :q] += theta
    steady = np.eye(m * m) - np.einsum("bij,bkl->bikjl", T, T).reshape(size, m * m, m * m)
    stationary = np.linalg.det(steady) != 0
    steady[~stationary] = np.eye(m * m)
    V = np.linalg.solve(steady, (g[:, :, None] * g[:, None, :]).reshape(size, m * m, 1)).reshape(size, m, m)
    with np.errstate(all="ignore"):
        spread = np.eye(m) + products[:, 1:, 1:] @ V
        determinant = np.linalg.det(spread)
        known = stationary & (determinant > 0) & np.isfinite(determinant)
        spread[~known] = np.eye(m)
        scaled = np.linalg.solve(spread, products[:, 1:, :1])
        before = V @ scaled
        rest = x[:, 0]
        for i in range(m):
            rest -= before[:, i, 0] * x[:, i + 1]
        ssum = np.einsum("tb,tb->b", rest, rest) + (scaled * before).sum(axis=(1, 2))
        llf = -0.5 * lengths * (math.log(2 * math.pi) + np.log(ssum / lengths) + 1.0) - 0.5 * np.log(determinant)
    return np.where(known & (ssum > 0) & np.isfinite(llf), llf, -math.inf)


def nelder_mead(f, x0, step=0.5, max_iter=600, xatol=1e-7, fatol=1e-9):
    """Minimise f with the Nelder-Mead simplex method from every row of x0.

    f takes points as rows and the number of the search that each belongs to.
    Returns for each search the best point, its value and whether it converged.
    """
    size, n = np.shape(x0)
    points = np.repeat(np.asarray(x0, float)[:, None], n + 1, axis=1)
    points[:, np.arange(1, n + 1), np.arange(n)] += step
    at = lambda x, search: f(x.reshape(-1, n), np.repeat(search, x.shape[1])).reshape(x.shape[:-1])
    values, converged = at(points, np.arange(size)), np.zeros(size, bool)
    for _ in range(max_iter):
        order = np.argsort(values, axis=1)
        points, values = np.take_along_axis(points, order[:, :, None], 1), np.take_along_axis(values, order, 1)
        extent = np.abs(points[:, 1:] - points[:, :1]).max(axis=(1, 2), initial=0.0)
        converged = (values[:, -1] - values[:, 0] <= fatol) & (extent <= xatol)
        moving = np.flatnonzero(~converged)
        if not len(moving):
            break
        p, v = points[moving], values[moving]
        centroid = p[:, :-1].mean(axis=1)
        # Reflected, expanded, and contracted on the far and on the near side.
        tried = centroid[:, None] + np.array([1.0, 2.0, 0.5, -0.5])[:, None] * (centroid - p[:, -1])[:, None]
        found = at(tried, moving)
        reflected, expanded = found[:, 0], found[:, 1]
        contract = reflected >= v[:, -2]
        choice = np.where(
            contract, np.where(reflected < v[:, -1], 2, 3), np.where((reflected < v[:, 0]) & (expanded < reflected), 1, 0))
        every = np.arange(len(moving))
        chosen = found[every, choice]
        shrink = contract & (chosen >= np.minimum(reflected, v[:, -1]))
        p[~shrink, -1], v[~shrink, -1] = tried[every, choice][~shrink], chosen[~shrink]
        if shrink.any():
            p[shrink, 1:] = p[shrink, :1] + 0.5 * (p[shrink, 1:] - p[shrink, :1])
            v[shrink, 1:] = at(p[shrink, 1:], moving[shrink])
        points[moving], values[moving] = p, v
    every, best = np.arange(size), np.argmin(values, axis=1)
    return points[every, best], values[every, best], converged


def fit_arma(w, p: int, q: int, starts: tuple[float, ...] = STARTS):
    """Maximum-likelihood ARMA(p, q) without constant: (phi, theta, sigma2, llf)."""
    return fit_many([w], p, q, starts)[0]


def fit_many(series, p: int, q: int, starts: tuple[float, ...] = STARTS) -> list[tuple]:
    """``fit_arma`` of each series.

    The likelihood can have several peaks, and the highest is often far from
    the likeliest start, so the search runs from every combination of
    ``starts``. It is taken up again until it gains nothing more.
    """
    if not len(series):
        return []
    lengths = np.array([len(w) for w in series])
    values = np.zeros((lengths.max(), len(series)))
    for i, w in enumerate(series):
        values[:len(w), i] = w
    unpack = lambda u: (constrain(u[..., :p]), -constrain(u[..., p:]))

    def search(numbers, u, **options):
        def objective(u, rows):
            own = numbers[rows]
            llf = log_likelihoods(values[:, own], lengths[own], *unpack(u))
            return np.where(np.isfinite(llf), -llf, 1e300)

        return nelder_mead(objective, u, **options)

    every = np.arange(len(series))
    best = np.zeros((len(series), p + q))
    if p + q:
        first = np.array(list(product(starts, repeat=p + q)))
        found, lowest, _ = search(np.repeat(every, len(first)), np.tile(first, (len(series), 1)), xatol=1e-2, fatol=1e-3)
        highest = lowest.reshape(len(series), -1).argmin(axis=1)
        best, lowest, _ = search(every, found[every * len(first) + highest])
        unsettled = every
        while len(unsettled):
            best[unsettled], value, converged = search(unsettled, best[unsettled], step=0.1)
            more = ~converged & (value <= lowest[unsettled] - 1e-9)
            lowest[unsettled] = value
            unsettled = unsettled[more]
    fits = []
    for w, u in zip(series, best):
        phi, theta = unpack(u)
        llf, sigma2 = loglike([float(x) for x in w], phi, theta)
        fits.append((phi, theta, sigma2, llf))
    return fits


#: From this absolute value on, a coefficient counts as lying on its bound.
BOUND = 0.99


def standard_errors(w, phi, theta, sigma2) -> list[float | None]:
    """Standard errors of phi, theta and sigma2, from the outer products of the likelihood's gradients.

    A coefficient on its bound is taken as given: its error is None. All are
    None if the gradients do not tell the parameters apart.
    """
    errors, variances, d_errors, d_variances, _ = innovations(w, phi, theta)
    scaled = errors ** 2 / (sigma2 * variances)
    by_coefficient = -d_errors * errors / (sigma2 * variances) - 0.5 * d_variances / variances * (1 - scaled)
    free = np.append(np.abs(np.concatenate([phi, theta])) < BOUND, True)
    gradients = np.vstack([by_coefficient, 0.5 * (scaled - 1) / sigma2])[free]
    # Scaled to unit length, so that the size of sigma2 does not decide whether the matrix can be inverted.
    lengths = np.sqrt((gradients ** 2).sum(axis=1))
    out: list[float | None] = [None] * len(free)
    if not (lengths > 0).all():
        return out
    unit = gradients / lengths[:, None]
    products = unit @ unit.T
    if np.linalg.matrix_rank(products) < len(products):
        return out
    found = np.sqrt(np.diag(np.linalg.inv(products))) / lengths
    for place, value in zip(np.flatnonzero(free), found):
        out[place] = float(value)
    return out


def residual_tests(z: np.ndarray) -> dict[str, float | int | None]:
    """Tests of standardised prediction errors: lag-1 correlation, normality and constant variance.

    ``h_ratio`` compares the squares of the last ``h_size`` errors, a third,
    with those of the first. Undefined figures are None.
    """
    n, k = len(z), round(len(z) / 3)
    out: dict[str, float | int | None] = dict.fromkeys(
        ["ljung_box", "ljung_box_p", "skew", "kurtosis", "jarque_bera", "jb_p", "h_ratio"])
    out["h_size"] = k
    e = z - z.mean()
    m2 = float((e ** 2).mean())
    if m2 > 0 and n > 1:
        r = float((e[1:] * e[:-1]).sum()) / (n * m2)
        out["ljung_box"] = n * (n + 2) * r * r / (n - 1)
        out["ljung_box_p"] = math.erfc(math.sqrt(out["ljung_box"] / 2))
        out["skew"], out["kurtosis"] = float((e ** 3).mean()) / m2 ** 1.5, float((e ** 4).mean()) / m2 ** 2
        out["jarque_bera"] = n / 6 * (out["skew"] ** 2 + (out["kurtosis"] - 3) ** 2 / 4)
        out["jb_p"] = math.exp(-out["jarque_bera"] / 2)
    first = float((z[:k] ** 2).sum())
    if first > 0:
        out["h_ratio"] = float((z[n - k:] ** 2).sum()) / first
    return out


def difference(y, d: int):
    w = np.asarray(y, dtype=float)
    for _ in range(d):
        w = np.diff(w)
    return w


def forecast(y, d: int, phi, theta, steps: int):
    """Conditional means of the next ``steps`` values of y under ARIMA(phi, d, theta)."""
    w = difference(y, d)
    _, _, a = filter_series(list(w), phi, theta)
    r = len(a)
    phis = [float(phi[i]) if i < len(phi) else 0.0 for i in range(r)]
    wf = []
    for _ in range(steps):
        wf.append(a[0])
        a = [phis[i] * a[0] + (a[i + 1] if i + 1 < r else 0.0) for i in range(r)]
    levels = [np.asarray(y, dtype=float)]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    last = [lv[-1] for lv in levels[:d]]
    out = []
    for x in wf:
        nxt = x
        for k in range(d - 1, -1, -1):
            nxt = last[k] + nxt
            last[k] = nxt
        out.append(nxt)
    return np.asarray(out)
