import datetime as dt
import math

import numpy as np
import pytest

from envpanel.operators import arma
from envpanel.operators.arima import arima_checks, arima_fit, arima_forecast, arima_order_selection
from envpanel.plans import climate
from tests.numpy_distributions import betainc


def _simulate(phi, theta, n, seed, sigma=1.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sigma, n + 200)
    w = np.zeros(n + 200)
    for t in range(1, n + 200):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return w[200:]


def _dense_loglike(w, phi, theta):
    """Exact likelihood from the ARMA(1,1) autocovariance matrix, sigma2 concentrated."""
    n = len(w)
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    gam = np.array([g0, g1] + [g1 * phi ** (k - 1) for k in range(2, n)])
    G = gam[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    L = np.linalg.cholesky(G)
    z = np.linalg.solve(L, w)
    s2 = z @ z / n
    return -0.5 * n * (math.log(2 * math.pi) + math.log(s2) + 1) - np.log(np.diag(L)).sum()


def test_likelihood_matches_dense_covariance():
    w = _simulate(0.6, 0.3, 120, 1)
    for phi, theta in [(0.6, 0.3), (-0.2, 0.5), (0.0, 0.0), (0.9, -0.7)]:
        llf, _ = arma.loglike(list(w), np.array([phi]), np.array([theta]))
        assert llf == pytest.approx(_dense_loglike(w, phi, theta), rel=1e-9)


def test_constrain_gives_stationary_polynomials():
    rng = np.random.default_rng(3)
    for _ in range(50):
        phi = arma.constrain(rng.normal(0, 3, 2))
        roots = np.roots(np.r_[1.0, -phi][::-1])
        assert np.all(np.abs(roots) > 1)


def test_recovers_known_parameters(spark):
    rows = []
    truth = {"a": (0.5, 0.3), "b": (-0.5, -0.4), "c": (0.8, 0.4)}
    seeds = {"a": 11, "b": 12, "c": 13}
    start = dt.date(2000, 1, 3)
    for key, (phi, theta) in truth.items():
        w = _simulate(phi, theta, 1500, seeds[key])
        y = np.cumsum(np.cumsum(w))
        rows += [(key, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    got = {r.k: r for r in arima_fit(df, ["k"], "d", "y", (1, 2, 1)).collect()}
    for key, (phi, theta) in truth.items():
        assert got[key].status == "ok" and got[key].n_obs == 1498
        assert got[key].ar[0] == pytest.approx(phi, abs=0.08)
        assert got[key].ma[0] == pytest.approx(theta, abs=0.08)
        assert got[key].aic == pytest.approx(-2 * got[key].log_likelihood + 6)
        w = _simulate(phi, theta, 1500, seeds[key])
        at_truth, _ = arma.loglike(list(w), np.array([phi]), np.array([theta]))
        assert got[key].log_likelihood >= at_truth - 1e-6


def test_forecast_with_zero_coefficients():
    y = np.array([2.0, 4.0, 6.0, 8.0, 10.0, 12.0])
    fc = arma.forecast(y, 2, np.array([0.0]), np.array([0.0]), 2)
    assert fc.tolist() == pytest.approx([14.0, 16.0])


def test_forecast_dates_and_statuses(spark):
    start = dt.date(2022, 1, 3)
    rows = [("ok", start + dt.timedelta(days=7 * i), float(i * 2 + (i % 3))) for i in range(40)]
    rows += [("gap", start + dt.timedelta(days=7 * i), None if i == 5 else 1.0) for i in range(40)]
    rows += [("short", start + dt.timedelta(days=7 * i), 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    fc = arima_forecast(df, ["k"], "d", "y", (1, 2, 1), steps=3).collect()
    assert {r.k for r in fc} == {"ok"}
    assert sorted(r.date for r in fc) == [start + dt.timedelta(days=7 * (39 + h)) for h in (1, 2, 3)]
    sel = {r.k: r for r in arima_order_selection(df, ["k"], "d", "y", 1, 1, 1).collect()}
    assert sel["gap"].status == "gaps" and sel["short"].status == "short" and sel["ok"].p is not None


def test_fit_finds_the_highest_of_several_peaks(spark, data_root):
    panel = climate.weekly_climate_disease_panel(spark, f"{data_root}/sf0.1")
    rows = panel.where("adm3_pcode = 'ZR0900004003'").orderBy("date").select("dengue_cases").collect()
    changes = arma.difference([r.dengue_cases for r in rows], 1)
    aic = lambda fit: -2 * fit[3] + 8
    assert aic(arma.fit_arma(changes, 1, 2)) <= 1159.74
    assert aic(arma.fit_arma(changes, 1, 2, starts=(0.0,))) > 1159.8


@pytest.mark.parametrize("phi,theta", [([0.6], [0.3]), ([], [0.4]), ([0.5, -0.3], [0.2, 0.1]), ([0.2, 0.1, 0.1, -0.2], [0.3])])
def test_gradients_beside_the_filter_match_finite_differences(phi, theta):
    w, point = _simulate(0.6, 0.3, 60, 4), np.array(phi + theta)
    at = lambda x: arma.innovations(w, x[: len(phi)], x[len(phi):])
    errors, variances, d_errors, d_variances, state = at(point)
    total, logs, last = arma.filter_series(list(w), phi, theta)
    assert (errors ** 2 / variances).sum() == pytest.approx(total) and np.log(variances).sum() == pytest.approx(logs)
    assert last[: len(state)] == pytest.approx(state)
    for i in range(len(point)):
        step = np.eye(len(point))[i] * 1e-6
        up, down = at(point + step), at(point - step)
        np.testing.assert_allclose(d_errors[i], (up[0] - down[0]) / 2e-6, atol=1e-6)
        np.testing.assert_allclose(d_variances[i], (up[1] - down[1]) / 2e-6, atol=1e-6)


def _log_densities(w, phi, theta, sigma2):
    errors, variances, *_ = arma.innovations(w, [phi], [theta])
    return -0.5 * (np.log(2 * math.pi * sigma2 * variances) + errors ** 2 / (sigma2 * variances))


def test_checks_of_parameters_and_residuals(spark):
    start = dt.date(2000, 1, 3)
    series = {"a": _simulate(0.5, 0.3, 300, 21, 4.0), "zero": np.zeros(30), "short": np.zeros(3)}
    rows = [(k, start + dt.timedelta(days=7 * i), float(v)) for k, w in series.items() for i, v in enumerate(w)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    got = {r.k: r for r in arima_checks(df, ["k"], "d", "y", (1, 0, 1)).collect()}
    assert got["short"].status == "short" and got["zero"].status == "ok"
    assert all(v is None for k in ("zero", "short") for v in tuple(got[k])[1:-1])
    (phi,), (theta,), sigma2, _ = arma.fit_arma(series["a"], 1, 1)
    point, gradients = np.array([phi, theta, sigma2]), []
    for i in range(3):
        step = np.eye(3)[i] * 1e-5
        gradients.append((_log_densities(series["a"], *(point + step)) - _log_densities(series["a"], *(point - step))) / 2e-5)
    expected = np.sqrt(np.diag(np.linalg.inv(np.array(gradients) @ np.array(gradients).T)))
    a = got["a"]
    assert [*a.ar_se, *a.ma_se, a.sigma2_se] == pytest.approx(expected, rel=1e-4)
    # With 300 values the errors are near their large-sample sizes.
    assert a.ar_se[0] == pytest.approx(math.sqrt((1 - phi ** 2) / 300) * abs((1 + phi * theta) / (phi + theta)), rel=0.3)
    ar_se, ma_se, sigma2_se = arma.standard_errors(series["a"], [0.3], [-0.995], 1.0)
    assert ma_se is None and ar_se > 0 and sigma2_se > 0
    errors, variances, *_ = arma.innovations(series["a"], [phi], [theta])
    z = errors / np.sqrt(sigma2 * variances)
    r = np.corrcoef(z[1:], z[:-1])[0, 1]
    assert a.ljung_box == pytest.approx(300 * 302 * r * r / 299, abs=0.05) and a.ljung_box_p > 0.5
    assert a.h_ratio == pytest.approx((z[200:] ** 2).sum() / (z[:100] ** 2).sum(), rel=1e-6)
    below = float(betainc(50.0, 50.0, a.h_ratio / (1 + a.h_ratio)))
    assert a.h_p == pytest.approx(2 * min(below, 1 - below), abs=1e-9)
    assert a.jb_p == pytest.approx(math.exp(-a.jarque_bera / 2)) and a.kurtosis == pytest.approx(3, abs=1)


def test_series_fitted_together_get_the_fits_of_each():
    rng = np.random.default_rng(8)
    series = [rng.normal(size=n).cumsum() for n in (40, 55, 48)]
    for p, q in ((0, 0), (1, 1), (2, 1)):
        phi, theta = arma.constrain(rng.normal(size=(3, p))), -arma.constrain(rng.normal(size=(3, q)))
        filled = np.stack([np.append(w, np.full(55 - len(w), 9.0)) for w in series], axis=1)
        together = arma.log_likelihoods(filled, np.array([40, 55, 48]), phi, theta)
        assert together == pytest.approx([arma.loglike(list(w), f, t)[0] for w, f, t in zip(series, phi, theta)], rel=1e-9)
        fits = arma.fit_many(series, p, q)
        assert [f[3] for f in fits] == pytest.approx([arma.fit_arma(w, p, q)[3] for w in series], abs=1e-6)


def test_orders_are_tried_for_many_series_at_once(monkeypatch):
    """Series of one order share the steps of the search, so their number does not multiply them."""
    steps = []
    found = arma.log_likelihoods
    monkeypatch.setattr(arma, "log_likelihoods", lambda *a: steps.append(len(a[1])) or found(*a))
    w = np.random.default_rng(9).normal(size=60)
    arma.fit_many([w], 1, 1)
    alone = len(steps)
    arma.fit_many([w] * 20, 1, 1)
    assert len(steps) == 2 * alone
