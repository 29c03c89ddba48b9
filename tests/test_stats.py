import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from envpanel.functions.distributions import condition_number_3x3, t_quantile, t_two_sided_p
from tests.numpy_distributions import t_quantiles, t_two_sided_p_values
from envpanel.operators.decompose import seasonal_decompose
from envpanel.operators import stats
from envpanel.operators.stats import (
    correlation_matrix, correlation_of_columns, grouped_describe, lagged_correlation,
    ols_fit_summary, ols_moments, ols_residual_diagnostics, ols_solve, ols_terms, trendline,
)


def test_describe_quartiles(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("b", None)], "k string, x double")
    rows = {r.k: r for r in grouped_describe(df, ["k"], ["x"]).collect()}
    a = rows["a"]
    assert a.n == 4 and a.mean == pytest.approx(3.75) and a.std == pytest.approx(3.095696, abs=1e-6)
    assert (a.q25, a.q50, a.q75) == pytest.approx((1.75, 3.0, 5.0))
    assert rows["b"].n == 0 and rows["b"].mean is None and rows["b"].std is None


def test_trendline_and_null_row(spark):
    data = [("c", float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])] + [("c", 6.0, None)]
    df = spark.createDataFrame(data, "k string, x double, y double")
    r = trendline(df, ["k"], "x", "y").collect()[0]
    assert r.n == 5 and r.slope == pytest.approx(0.6) and r.intercept == pytest.approx(2.2)
    assert r.equation == "y = 0.60x + 2.20"


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([("c", 1.0, 3.0), ("c", 2.0, 3.0), ("c", 3.0, 3.0)], "k string, a double, b double")
    rows = {(r.var_a, r.var_b): r.r for r in correlation_matrix(df, ["k"], ["a", "b"]).collect()}
    assert rows[("a", "a")] == 1.0 and rows[("a", "b")] is None and rows[("b", "b")] is None


def test_correlation_of_correlation_two_variables(spark):
    m = spark.createDataFrame(
        [("c", "x", "x", 1.0), ("c", "x", "y", 0.5), ("c", "y", "x", 0.5), ("c", "y", "y", 1.0)],
        "k string, var_a string, var_b string, r double",
    )
    rows = {(r.col_a, r.col_b): r.r for r in correlation_of_columns(m, ["k"], "var_a", "var_b", "r").collect()}
    assert rows[("x", "y")] == pytest.approx(-1.0) and rows[("x", "x")] == 1.0


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 200
    x1, x2 = rng.normal(25, 2, n), rng.gamma(2, 20, n)
    y = 3 + 0.5 * x1 + 0.1 * x2 + rng.normal(0, 4, n)
    rows = [("g", float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)] + [("g", None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "k string, x1 double, x2 double, y double")
    solved = ols_solve(ols_moments(df, ["k"], "y", "x1", "x2"))
    terms = {r.term: r for r in ols_terms(solved, ["k"], "x1", "x2").collect()}
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    s2 = resid @ resid / (n - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    for name, b, e in zip(["const", "x1", "x2"], beta, se):
        assert terms[name].estimate == pytest.approx(b, rel=1e-9)
        assert terms[name].std_error == pytest.approx(e, rel=1e-9)
        assert terms[name].n == n
    fit = ols_fit_summary(solved).collect()[0]
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert fit.r_squared == pytest.approx(r2, rel=1e-9)


def test_t_distribution_values():
    # Two-sided p of t = 2.0 with 10 df, and the 0.975 quantile with 10 and 264 df.
    assert t_two_sided_p_values(2.0, 10.0) == pytest.approx(0.0733880347, rel=1e-6)
    assert t_quantiles(0.975, 10.0) == pytest.approx(2.2281388520, rel=1e-7)
    assert t_quantiles(0.975, 264.0) == pytest.approx(1.9689, rel=1e-3)
    # Simple regression of the hand-made line: slope error 0.282843 on 3 df gives p 0.124027.
    assert t_two_sided_p_values(0.6 / 0.282843, 3.0) == pytest.approx(0.124027, rel=1e-4)


def test_decomposition_period_two(spark):
    vals = [1.0, 4.0, 3.0, 6.0, 5.0, 8.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "k string, t int, x double")
    rows = seasonal_decompose(df, ["k"], "t", "x", 2).orderBy("t").collect()
    assert [r.trend for r in rows] == [None, 3.0, 4.0, 5.0, 6.0, None]
    assert [r.seasonal for r in rows] == pytest.approx([-1, 1, -1, 1, -1, 1])
    assert all(r.resid is None or abs(r.resid) < 1e-12 for r in rows)
    assert {r.status for r in rows} == {"ok"}


@pytest.mark.parametrize("period", [7, 52])
def test_decomposition_matches_convolution(spark, period):
    rng = np.random.default_rng(period)
    n = period * 3 + 5
    x = 10 + np.sin(np.arange(n) * 2 * math.pi / period) * 3 + rng.normal(0, 1, n)
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(x)], "k string, t int, x double")
    rows = seasonal_decompose(df, ["k"], "t", "x", period).orderBy("t").collect()
    if period % 2 == 0:
        w = np.r_[0.5, np.ones(period - 1), 0.5] / period
    else:
        w = np.ones(period) / period
    h = len(w) // 2
    trend = np.full(n, np.nan)
    trend[h:n - h] = np.convolve(x, w, mode="valid")
    d = x - trend
    s = np.array([np.nanmean(d[k::period]) for k in range(period)])
    s -= s.mean()
    seasonal = np.tile(s, n // period + 1)[:n]
    got_t = np.array([np.nan if r.trend is None else r.trend for r in rows])
    assert np.allclose(got_t, trend, equal_nan=True)
    assert np.allclose([r.seasonal for r in rows], seasonal)


def test_decomposition_status(spark):
    df = spark.createDataFrame(
        [("short", i, 1.0) for i in range(3)] + [("gap", i, None if i == 3 else 2.0) for i in range(20)]
        + [("neg", i, -1.0 if i == 2 else 2.0) for i in range(20)],
        "k string, t int, x double",
    )
    add = {r.k: r.status for r in seasonal_decompose(df, ["k"], "t", "x", 2).collect()}
    assert add == {"short": "short", "gap": "gaps", "neg": "ok"}
    mul = {r.k: r.status for r in seasonal_decompose(df, ["k"], "t", "x", 2, "multiplicative").collect()}
    assert mul["neg"] == "nonpositive"


def test_lagged_correlation_counts(spark):
    df = spark.createDataFrame([("c", i, float(i % 5), float((i - 1) % 5)) for i in range(30)],
                               "k string, t int, x double, y double")
    rows = {r.lag: r for r in lagged_correlation(df, ["k"], "t", "x", "y", 3).collect()}
    assert [rows[k].n for k in range(4)] == [30, 29, 28, 27]
    assert rows[1].r == pytest.approx(1.0)


def test_native_t_matches_numpy(spark):
    rows = [(t, df) for t in [0.0, 0.3, 1.0, 2.0, 3.149, -2.0, 8.0, 40.0] for df in [1.0, 3.0, 10.0, 264.0, 5000.0]]
    sdf = spark.createDataFrame(rows, "t double, df double")
    got = sdf.select("t", "df", t_two_sided_p(F.col("t"), F.col("df")).alias("p"),
                     t_quantile(0.975, F.col("df")).alias("q")).collect()
    for r in got:
        assert r.p == pytest.approx(float(t_two_sided_p_values(r.t, r.df)), rel=1e-9, abs=1e-300)
        assert r.q == pytest.approx(float(t_quantiles(0.975, r.df)), rel=1e-9)


def test_native_condition_number_matches_numpy(spark):
    rng = np.random.default_rng(5)
    X = np.column_stack([np.ones(200), rng.normal(25, 2, 200), rng.gamma(2, 20, 200)])
    A = X.T @ X
    df = spark.createDataFrame([tuple(float(v) for v in (A[0, 0], A[0, 1], A[0, 2], A[1, 1], A[1, 2], A[2, 2]))],
                               "a11 double, a12 double, a13 double, a22 double, a23 double, a33 double")
    got = df.select(condition_number_3x3(*[F.col(c) for c in df.columns]).alias("c")).first().c
    ev = np.linalg.eigvalsh(A)
    assert got == pytest.approx(math.sqrt(ev[-1] / ev[0]), rel=1e-8)


def test_regression_of_groups_without_a_fit(spark):
    rows = [("none", None, 1.0, 2.0), ("two", 1.0, 1.0, 2.0), ("two", 2.0, 2.0, 1.0)]
    rows += [("three", float(i), float(i * i), float(i % 2)) for i in range(3)]
    rows += [("constant", float(i % 3), 5.0, float(i)) for i in range(8)]
    rows += [("exact", float(i), float(i), float(i % 2)) for i in range(8)]
    df = spark.createDataFrame(rows, "k string, y double, a double, b double")
    terms = ols_terms(ols_solve(ols_moments(df, ["k"], "y", "a", "b")), ["k"], "a", "b").collect()
    assert {(r.k, r.n) for r in terms} == {("none", 0), ("two", 2), ("three", 3), ("constant", 8), ("exact", 8)}
    for r in terms:
        assert (r.estimate is None) == (r.k != "exact")
        assert r.k == "exact" or (r.std_error, r.t_value, r.p_value, r.r_squared) == (None,) * 4


def test_multiplicative_decomposition_of_zeros(spark):
    df = spark.createDataFrame([("k", i, 0.0 if i < 8 else 1.0) for i in range(16)], "k string, t int, x double")
    rows = seasonal_decompose(df, ["k"], "t", "x", 4, "multiplicative").collect()
    assert len(rows) == 16 and {(r.status, r.trend, r.seasonal, r.resid) for r in rows} == {("nonpositive", None, None, None)}


def test_residual_diagnostics_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{i % 3}", i // 3, *map(float, rng.normal(5, 2, 2)), float(rng.exponential(3))) for i in range(90)]
    schema = "s string, t int, a double, b double, y double"

    def diagnostics(data):
        df = spark.createDataFrame(data, schema)
        fit = ols_solve(ols_moments(df, [], "y", "a", "b"))
        return ols_residual_diagnostics(df, fit, ["s", "t"], "y", "a", "b", "s")

    found = diagnostics([*rows, ("s1", 99, None, 1.0, 1.0)])
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()
    table = np.array([r[2:] for r in sorted(rows)])
    x = np.column_stack([np.ones(len(table)), table[:, :2]])
    e = table[:, 2] - x @ np.linalg.lstsq(x, table[:, 2], rcond=None)[0]
    skew, kurtosis = (np.mean(e**k) / np.mean(e**2) ** (k / 2) for k in (3, 4))
    r = found.first()
    assert r.durbin_watson == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e**2))
    assert (r.skew, r.kurtosis) == pytest.approx((skew, kurtosis))
    assert r.jarque_bera == pytest.approx(len(e) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4))
    assert r.condition_number == pytest.approx(np.linalg.cond(x))
    assert set(diagnostics(rows[:2]).first()) == {None}


def test_fit_without_residuals_has_no_f_statistic(spark):
    rows = [(0, float(a + 2 * b), float(a), float(b)) for a, b in [(1, 2), (2, 1), (3, 5), (4, 4), (8, 1)]]
    df = spark.createDataFrame(rows, "k int, y double, a double, b double")
    fit = stats.ols_fit_summary(stats.ols_solve(stats.ols_moments(df, ["k"], "y", "a", "b"))).first()
    assert fit.n == 5 and abs(fit.r_squared - 1) < 1e-12 and (fit.f_statistic is None or fit.f_statistic > 1e12)
    flat = spark.createDataFrame([(1.0, 0.0, 5, 2)], "r_squared double, ssr double, n long, df_resid long")
    assert stats.ols_fit_summary(flat).first().f_statistic is None
