"""Grouped statistics as Spark aggregates.

Every statistic is one ``groupBy`` with partial aggregation before the
shuffle; only a handful of moments per group cross the network.  Pearson
correlation uses the centred ``regr_*`` aggregates so a constant column gives
NULL instead of an error, and regression solves the 2-by-2 centred normal
equations in column arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.functions.distributions import condition_number_3x3, t_quantile, t_two_sided_p


def to_long(df: DataFrame, ids: Sequence[str], variables: Sequence[str],
            name: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot ``variables`` into (ids..., name, value) rows, values as double."""
    cast = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in variables])
    return cast.unpivot(list(ids), list(variables), name, value)


def grouped_describe(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group and variable."""
    long = to_long(df, keys, variables)
    v = F.col("value")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = long.groupBy(*keys, "variable").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("__q"), F.max(v).alias("max"),
    )
    return out.select(
        *keys, "variable", "n", "mean", "std", "min",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"), "max",
    )


def grouped_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Mean of each column's non-NULL values per group, as double."""
    return df.groupBy(*keys).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL for n < 2 or a constant side."""
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    return F.when(
        (F.regr_count(b, a) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)
    )


def correlation_matrix(df: DataFrame, keys: Sequence[str], variables: Sequence[str],
                       a_name: str = "var_a", b_name: str = "var_b") -> DataFrame:
    """Per group, every ordered pair of variables (diagonal included) with r and n."""
    aggs = []
    pairs = [(x, y) for i, x in enumerate(variables) for y in variables[i:]]
    for x, y in pairs:
        aggs.append(pearson(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"__r_{x}__{y}"))
        aggs.append(F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"__n_{x}__{y}"))
    wide = df.groupBy(*keys).agg(*aggs)
    cells = []
    for x in variables:
        for y in variables:
            p, q = (x, y) if variables.index(x) <= variables.index(y) else (y, x)
            r = F.col(f"__r_{p}__{q}")
            if x == y:
                r = F.when(r.isNotNull(), F.lit(1.0))
            cells.append(F.struct(F.lit(x).alias(a_name), F.lit(y).alias(b_name),
                                  r.alias("r"), F.col(f"__n_{p}__{q}").alias("n")))
    return wide.select(*keys, F.inline(F.array(*cells)))


def correlation_of_columns(matrix: DataFrame, keys: Sequence[str], row: str, col: str, value: str,
                           a_name: str = "col_a", b_name: str = "col_b") -> DataFrame:
    """Correlate the columns of a long-form matrix with each other across its rows.

    ``matrix`` holds one row per (keys, row, col) cell.  Pairing two columns
    is a self-join on (keys, row), so each pair sees only the rows of its group.
    """
    left = matrix.select(*keys, row, F.col(col).alias(a_name), F.col(value).alias("__x"))
    right = matrix.select(*keys, row, F.col(col).alias(b_name), F.col(value).alias("__y"))
    pairs = left.join(right, [*keys, row])
    out = pairs.groupBy(*keys, a_name, b_name).agg(
        pearson(F.col("__x"), F.col("__y")).alias("r"),
        F.regr_count(F.col("__y"), F.col("__x")).alias("n"),
    )
    same = F.col(a_name) == F.col(b_name)
    return out.withColumn("r", F.when(same & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r")))


def trendline(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group, the least-squares line y = m x + b with a printable equation."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    fit = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yd, xd).alias("slope"),
        F.regr_intercept(yd, xd).alias("intercept"),
        F.regr_sxx(yd, xd).alias("__sxx"),
    )
    defined = (F.col("n") >= 2) & (F.col("__sxx") > 0)
    slope = F.when(defined, F.col("slope"))
    intercept = F.when(defined, F.col("intercept"))
    return fit.select(
        *keys, "n", slope.alias("slope"), intercept.alias("intercept"),
        F.when(defined, F.format_string("y = %.2fx + %.2f", F.col("slope"), F.col("intercept"))).alias("equation"),
    )


def with_trendline(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Rows with both values, and ``fitted``: y on the least-squares line of the row's group.

    NULL in groups of fewer than two such rows and where x is constant.
    """
    group = Window.partitionBy(*keys)
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    line = F.regr_slope(yd, xd).over(group) * (xd - F.avg(xd).over(group)) + F.avg(yd).over(group)
    defined = (F.count("*").over(group) >= 2) & (F.min(xd).over(group) < F.max(xd).over(group))
    return rows.withColumn("fitted", F.when(defined, line))


def lagged_correlation(df: DataFrame, keys: Sequence[str], order: str, x: str, y: str,
                       max_lag: int) -> DataFrame:
    """Per group and lag L in 0..max_lag, Pearson r of x shifted L rows back against y."""
    w = Window.partitionBy(*keys).orderBy(order)
    xd = F.col(x).cast("double")
    shifted = df.select(
        *keys, F.col(y).cast("double").alias("__y"),
        F.array(*[F.struct(F.lit(k).alias("lag"), (xd if k == 0 else F.lag(xd, k).over(w)).alias("__x"))
                  for k in range(max_lag + 1)]).alias("__lags"),
    )
    long = shifted.select(*keys, "__y", F.inline("__lags"))
    return long.groupBy(*keys, "lag").agg(
        pearson(F.col("__x"), F.col("__y")).alias("r"),
        F.regr_count(F.col("__y"), F.col("__x")).alias("n"),
    )


# ---------------------------------------------------------------- regression

def ols_moments(df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str) -> DataFrame:
    """Centred moments of complete (y, x1, x2) rows per group: all the OLS fit needs.

    A group without a complete row stays, with ``n`` = 0.
    """
    complete = F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull()
    Y, A, B = (F.when(complete, F.col(c).cast("double")) for c in (y, x1, x2))
    n = F.count_if(complete)
    return df.groupBy(*keys).agg(
        n.alias("n"), F.avg(A).alias("m1"), F.avg(B).alias("m2"), F.avg(Y).alias("my"),
        (F.covar_pop(A, A) * n).alias("s11"), (F.covar_pop(A, B) * n).alias("s12"),
        (F.covar_pop(B, B) * n).alias("s22"), (F.covar_pop(A, Y) * n).alias("s1y"),
        (F.covar_pop(B, Y) * n).alias("s2y"), (F.covar_pop(Y, Y) * n).alias("syy"),
    )


def ols_solve(moments: DataFrame) -> DataFrame:
    """Coefficients, their variances, SSR and R squared from centred moments.

    Adds b0, b1, b2, v0, v1, v2, ssr, sst, r_squared, df_resid and ``ok``
    (n > 3 and a non-singular design).
    """
    c = F.col
    det = c("s11") * c("s22") - c("s12") * c("s12")
    ok = (c("n") > 3) & (c("s11") > 0) & (c("s22") > 0) & (det > F.lit(1e-12) * c("s11") * c("s22"))
    b1 = F.try_divide(c("s22") * c("s1y") - c("s12") * c("s2y"), det)
    b2 = F.try_divide(c("s11") * c("s2y") - c("s12") * c("s1y"), det)
    m = moments.withColumn("ok", F.coalesce(ok, F.lit(False))).withColumn("det", det)
    m = m.withColumn("b1", F.when(c("ok"), b1)).withColumn("b2", F.when(c("ok"), b2))
    m = m.withColumn("b0", c("my") - c("b1") * c("m1") - c("b2") * c("m2"))
    m = m.withColumn("ssr", F.greatest(c("syy") - c("b1") * c("s1y") - c("b2") * c("s2y"), F.lit(0.0)))
    m = m.withColumn("sst", c("syy"))
    m = m.withColumn("df_resid", (c("n") - 3).cast("long"))
    m = m.withColumn("s2", F.try_divide("ssr", "df_resid"))
    i11, i22, i12 = (F.try_divide(s, c("det")) for s in (c("s22"), c("s11"), -c("s12")))
    m = m.withColumn("v1", c("s2") * i11).withColumn("v2", c("s2") * i22)
    m = m.withColumn(
        "v0", c("s2") * (F.try_divide(F.lit(1.0), c("n")) + c("m1") * c("m1") * i11 + 2.0 * c("m1") * c("m2") * i12
                         + c("m2") * c("m2") * i22)
    )
    m = m.withColumn("r_squared", F.when(c("ok"), 1.0 - F.try_divide("ssr", "sst")))
    return m


def ols_terms(solved: DataFrame, keys: Sequence[str], x1: str, x2: str,
              with_interval: bool = True) -> DataFrame:
    """One row per term (const, x1, x2): estimate, error, t, p and optional 95% interval."""
    terms = F.array(
        F.struct(F.lit(0).alias("__k"), F.lit("const").alias("term"), F.col("b0").alias("estimate"), F.col("v0").alias("__v")),
        F.struct(F.lit(1).alias("__k"), F.lit(x1).alias("term"), F.col("b1").alias("estimate"), F.col("v1").alias("__v")),
        F.struct(F.lit(2).alias("__k"), F.lit(x2).alias("term"), F.col("b2").alias("estimate"), F.col("v2").alias("__v")),
    )
    long = solved.select(*keys, "n", "ok", "df_resid", "r_squared", F.inline(terms))
    se = F.when(F.col("ok"), F.sqrt(F.col("__v")))
    long = long.withColumn("std_error", se).withColumn("estimate", F.when(F.col("ok"), F.col("estimate")))
    long = long.withColumn("t_value", F.try_divide("estimate", "std_error"))
    long = long.withColumn("p_value", t_two_sided_p(F.col("t_value"), F.when(F.col("ok"), F.col("df_resid"))))
    if with_interval:
        crit = t_quantile(0.975, F.when(F.col("ok"), F.col("df_resid")))
        half = F.col("__crit") * F.col("std_error")
        long = long.withColumn("__crit", crit).select(
            "*", (F.col("estimate") - half).alias("ci_low"), (F.col("estimate") + half).alias("ci_high")
        )
    return long


def ols_fit_summary(solved: DataFrame) -> DataFrame:
    """Sizes, R squared, F test, log-likelihood, AIC and BIC of a two-regressor fit.

    A fit without any residual has no F statistic and no finite likelihood: these are NULL.
    """
    c = F.col
    n = c("n").cast("double")
    r2 = c("r_squared")
    f = F.try_divide(r2 / 2.0, (1.0 - r2) / c("df_resid"))
    d2 = c("df_resid").cast("double")
    llf = -n / 2.0 * (F.lit(math.log(2 * math.pi)) + F.log(c("ssr") / n) + 1.0)
    return solved.select(
        c("n").cast("long").alias("n"), F.lit(2).cast("long").alias("df_model"),
        c("df_resid").cast("long").alias("df_resid"), r2.alias("r_squared"),
        (1.0 - (1.0 - r2) * (n - 1.0) / d2).alias("adj_r_squared"),
        f.alias("f_statistic"),
        F.pow(d2 / (d2 + 2.0 * f), d2 / 2.0).alias("f_p_value"),
        llf.alias("log_likelihood"), (-2.0 * llf + 6.0).alias("aic"),
        (-2.0 * llf + 3.0 * F.log(n)).alias("bic"),
    )


def _skew_z(g1: Column, n: Column) -> Column:
    """D'Agostino's normal score for sample skewness."""
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1.0 + F.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1.0))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1.0))


def _kurtosis_z(b2: Column, n: Column) -> Column:
    """Anscombe and Glynn's normal score for sample kurtosis."""
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1.0 + 4.0 / (sb1 * sb1)))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * F.sqrt(2.0 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1.0 - 2.0 / a) / F.abs(denom), 1.0 / 3.0)
    return (term1 - term2) / F.sqrt(2.0 / (9.0 * a))


def ols_residual_diagnostics(
    df: DataFrame, fit: DataFrame, order: Sequence[str], y: str, x1: str, x2: str, series: str,
) -> DataFrame:
    """Durbin-Watson, skew, kurtosis, Jarque-Bera, omnibus test and condition number of one regression.

    ``fit`` is the single row that ``ols_solve`` gives for all rows of ``df``;
    it is sent to the rows. The Durbin-Watson sum runs over rows ordered by
    ``order`` across series boundaries: differences within a series come from
    ``lag``, those between neighbouring series from one row per series. All
    figures are NULL without a fit.
    """
    c = F.col
    rows = df.where(c(y).isNotNull() & c(x1).isNotNull() & c(x2).isNotNull())
    one_fit = fit.select(F.struct("b0", "b1", "b2", "n", "m1", "m2", "s11", "s12", "s22").alias("fit"))
    fitted = c("fit.b0") + c("fit.b1") * c(x1).cast("double") + c("fit.b2") * c(x2).cast("double")
    res = rows.crossJoin(F.broadcast(one_fit)).select(*order, "fit", (c(y).cast("double") - fitted).alias("e"))
    inner = [o for o in order if o != series]
    step = c("e") - F.lag("e").over(Window.partitionBy(series).orderBy(*inner))
    per_series = res.withColumn("step", step).groupBy(series).agg(
        F.any_value("fit").alias("fit"), F.sum(c("step") * c("step")).alias("steps"),
        F.min_by("e", F.struct(*inner)).alias("first"), F.max_by("e", F.struct(*inner)).alias("last"),
        *[F.sum(F.pow("e", F.lit(k))).alias(f"e{k}") for k in (2, 3, 4)],
    )
    gap = c("first") - F.lag("last").over(Window.orderBy(series))
    # Residuals of a regression with a constant have mean 0, so these sums are their central moments.
    total = per_series.withColumn("gap", gap).agg(
        F.any_value("fit").alias("fit"), *[F.sum(f"e{k}").alias(f"e{k}") for k in (2, 3, 4)],
        (F.coalesce(F.sum("steps"), F.lit(0.0)) + F.coalesce(F.sum(c("gap") * c("gap")), F.lit(0.0))).alias("steps"),
    ).select("fit.*", "e2", "e3", "e4", "steps")
    n = F.when(c("n") > 3, c("n").cast("double"))
    out = total.select(
        "*", F.try_divide(c("steps"), c("e2")).alias("durbin_watson"),
        F.try_divide(F.sqrt(n) * c("e3"), F.pow("e2", F.lit(1.5))).alias("skew"),
        F.try_divide(n * c("e4"), c("e2") * c("e2")).alias("kurtosis"),
    )
    jb = n / 6.0 * (c("skew") * c("skew") + (c("kurtosis") - 3.0) * (c("kurtosis") - 3.0) / 4.0)
    k2 = F.pow(_skew_z(c("skew"), n), 2) + F.pow(_kurtosis_z(c("kurtosis"), n), 2)
    sx1, sx2 = n * c("m1"), n * c("m2")
    xx11 = c("s11") + n * c("m1") * c("m1")
    xx12 = c("s12") + n * c("m1") * c("m2")
    xx22 = c("s22") + n * c("m2") * c("m2")
    return out.select(
        "durbin_watson", "skew", "kurtosis",
        jb.alias("jarque_bera"), F.exp(-jb / 2.0).alias("jb_p_value"),
        k2.alias("omnibus"), F.exp(-k2 / 2.0).alias("omnibus_p_value"),
        condition_number_3x3(n, sx1, sx2, xx11, xx12, xx22).alias("condition_number"),
    )
