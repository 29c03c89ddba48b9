"""ARIMA fitting and forecasting of many series at once.

Each series is one group of ``groupBy(keys).applyInPandas``: Spark shuffles
the rows of a series to one task, and the recursion (which is inherently
sequential in time) runs there with the helpers in ``arma``.  Scale comes
from the number of series; each task returns a small table per series
(parameters, criteria, a status) instead of a fitted object.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from envpanel.functions.distributions import incomplete_beta
from envpanel.operators import arma
from envpanel.session import scratch_path, ship_package, write_and_read

MIN_LENGTH = 12
#: Series that are fitted together where many orders are tried: enough to share the cost of each array operation.
BATCH_SERIES = 100


def _status(y: np.ndarray) -> str:
    if np.isnan(y).any():
        return "gaps"
    if len(y) < MIN_LENGTH:
        return "short"
    return "ok"


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by the series keys into a fixed number of partitions.

    The input rows are few but each group is costly to fit, so adaptive
    execution must not coalesce the groups into a handful of tasks; an
    explicit partition count keeps them spread, and the grouping that
    follows reuses this partitioning instead of shuffling again.
    """
    n = max(2 * df.sparkSession.sparkContext.defaultParallelism, 8)
    return df.repartition(n, *[F.col(k) for k in keys])


def _series(pdf: pd.DataFrame, time_col: str, value_col: str):
    pdf = pdf.sort_values(time_col)
    y = pd.to_numeric(pdf[value_col], errors="coerce").to_numpy(dtype=float, na_value=np.nan)
    return pdf, y


def arima_fit(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
              order: tuple[int, int, int] = (1, 2, 1)) -> DataFrame:
    """Per series: AR and MA coefficients, sigma2, log-likelihood, AIC, BIC, n_obs and status."""
    p, d, q = order
    keys = list(keys)
    schema = StructType(_key_fields(df, keys) + [
        StructField("ar", ArrayType(DoubleType())), StructField("ma", ArrayType(DoubleType())),
        StructField("sigma2", DoubleType()), StructField("log_likelihood", DoubleType()),
        StructField("aic", DoubleType()), StructField("bic", DoubleType()),
        StructField("n_obs", LongType()), StructField("status", StringType()),
    ])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _series(pdf, time_col, value_col)
        status = _status(y)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(ar=None, ma=None, sigma2=None, log_likelihood=None, aic=None, bic=None,
                   n_obs=max(len(y) - d, 0), status=status)
        if status == "ok":
            w = arma.difference(y, d)
            phi, theta, sigma2, llf = arma.fit_arma(w, p, q)
            k = p + q + 1
            row.update(ar=[float(x) for x in phi], ma=[float(x) for x in theta], sigma2=float(sigma2),
                       log_likelihood=float(llf), aic=-2 * llf + 2 * k, bic=-2 * llf + k * math.log(len(w)))
        return pd.DataFrame([row])

    ship_package(df.sparkSession)
    return _spread(df.select(*keys, time_col, value_col), keys).groupBy(*keys).applyInPandas(fit, schema)


def arima_checks(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                 order: tuple[int, int, int] = (1, 2, 1)) -> DataFrame:
    """Per series, how far the fitted parameters can be trusted and whether the residuals look like noise.

    ``ar_se``, ``ma_se`` and ``sigma2_se`` are standard errors. Of the
    standardised one-step prediction errors there are the Ljung-Box test for
    correlation at lag 1, skew, kurtosis and the Jarque-Bera test for
    normality, and ``h_ratio``, the variance of the last third over that of the
    first, with its two-sided F test ``h_p``. Figures are NULL unless the
    series' ``status`` is ``ok``, and where they are undefined.
    """
    p, d, q = order
    keys = list(keys)
    figures = ["sigma2_se", "ljung_box", "ljung_box_p", "skew", "kurtosis", "jarque_bera", "jb_p", "h_ratio"]
    schema = StructType(_key_fields(df, keys) + [
        StructField("ar_se", ArrayType(DoubleType())), StructField("ma_se", ArrayType(DoubleType())),
        *[StructField(name, DoubleType()) for name in figures],
        StructField("h_size", IntegerType()), StructField("status", StringType()),
    ])

    def check(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _series(pdf, time_col, value_col)
        row = {f.name: None for f in schema.fields} | {k: pdf[k].iloc[0] for k in keys} | {"status": _status(y)}
        if row["status"] == "ok":
            w = arma.difference(y, d)
            phi, theta, sigma2, llf = arma.fit_arma(w, p, q)
            if math.isfinite(llf):
                errors, variances, *_ = arma.innovations(w, phi, theta)
                *coefficients, row["sigma2_se"] = arma.standard_errors(w, phi, theta, sigma2)
                row.update(ar_se=coefficients[:p], ma_se=coefficients[p:])
                row.update(arma.residual_tests(errors / np.sqrt(sigma2 * variances)))
        return pd.DataFrame([row])

    ship_package(df.sparkSession)
    found = _spread(df.select(*keys, time_col, value_col), keys).groupBy(*keys).applyInPandas(check, schema)
    half, ratio = F.col("h_size") / 2.0, F.col("h_ratio")
    below = incomplete_beta(half, half, ratio / (1.0 + ratio))
    return found.select(
        *keys, "ar_se", "ma_se", *figures, F.when(ratio.isNotNull(), 2.0 * F.least(below, 1.0 - below)).alias("h_p"), "status"
    )


def arima_forecast(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                   order: tuple[int, int, int] = (1, 2, 1), steps: int = 100, step_days: int = 7) -> DataFrame:
    """Per series with status ``ok``: ``steps`` point forecasts, dated at the series' own step."""
    p, d, q = order
    keys = list(keys)
    schema = StructType(_key_fields(df, keys) + [
        StructField("step", IntegerType()), StructField("date", DateType()), StructField("forecast", DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _series(pdf, time_col, value_col)
        if _status(y) != "ok":
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        phi, theta, *_ = arma.fit_arma(arma.difference(y, d), p, q)
        fc = arma.forecast(y, d, phi, theta, steps)
        last = pd.Timestamp(pdf[time_col].iloc[-1])
        out = pd.DataFrame({
            "step": np.arange(1, steps + 1, dtype="int32"),
            "date": [(last + pd.Timedelta(days=step_days * h)).date() for h in range(1, steps + 1)],
            "forecast": fc.astype(float),
        })
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    ship_package(df.sparkSession)
    return _spread(df.select(*keys, time_col, value_col), keys).groupBy(*keys).applyInPandas(run, schema)


def arima_order_selection(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                          max_p: int = 2, max_d: int = 2, max_q: int = 2) -> DataFrame:
    """Per series, the (p, d, q) with the lowest AIC; ties go to the smaller p + d + q, then p, then d.

    Each series becomes one row, and every candidate order of about
    ``BATCH_SERIES`` of them is one ``applyInPandas`` group, whose series are
    fitted together. The winner per series is then a ``min_by`` over
    (aic, p + d + q, p, d).
    """
    keys = list(keys)
    spark = df.sparkSession
    point = F.struct(F.col(time_col).isNull().alias("undated"), F.col(time_col).alias("time"), F.col(value_col).try_cast("double").alias("value"))
    series = df.groupBy(*keys).agg(F.sort_array(F.collect_list(point))["value"].alias("__values"))
    series = write_and_read(series, scratch_path(spark, "series"))
    batches = max(math.ceil(series.count() / BATCH_SERIES), 1)
    orders = [(p, d, q) for d in range(max_d + 1) for p in range(max_p + 1) for q in range(max_q + 1)]
    grid = F.array(*[F.struct(F.lit(p).alias("__p"), F.lit(d).alias("__d"), F.lit(q).alias("__q")) for p, d, q in orders])
    rows = series.select(*keys, "__values", F.pmod(F.xxhash64(*keys), F.lit(batches)).alias("__batch"), F.inline(grid))
    schema = StructType(_key_fields(df, keys) + [
        StructField("p", IntegerType()), StructField("d", IntegerType()), StructField("q", IntegerType()),
        StructField("aic", DoubleType()), StructField("status", StringType()),
    ])

    def fit_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        p, d, q = (int(pdf[c].iloc[0]) for c in ("__p", "__d", "__q"))
        values = [np.asarray(v, dtype=float) for v in pdf["__values"]]
        out = pdf[keys].assign(p=p, d=d, q=q, status=[_status(y) for y in values])
        usable = np.flatnonzero(out["status"] == "ok")
        llf = [fit[3] for fit in arma.fit_many([arma.difference(values[i], d) for i in usable], p, q)]
        found = dict(zip(usable.tolist(), llf))
        out["aic"] = [-2 * found[i] + 2 * (p + q + 1) if math.isfinite(found.get(i, math.nan)) else None for i in range(len(out))]
        return out

    ship_package(spark)
    group = ["__p", "__d", "__q", "__batch"]
    fits = _spread(rows, group).groupBy(*group).applyInPandas(fit_batch, schema)
    rank = F.struct(F.round("aic", 9).alias("a"), (F.col("p") + F.col("d") + F.col("q")).alias("s"), "p", "d")
    best = fits.groupBy(*keys).agg(
        F.min_by(F.struct("p", "d", "q", "aic", "status"), F.when(F.col("aic").isNotNull(), rank)).alias("__b"),
        F.first("status").alias("status"),
    )
    return best.select(
        *keys, F.col("__b.p").alias("p"), F.col("__b.d").alias("d"), F.col("__b.q").alias("q"),
        F.col("__b.aic").alias("aic"),
        F.coalesce("__b.status", "status").alias("status"),
    )


def arima_backtest(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                   order: tuple[int, int, int] = (1, 2, 1), origins: int = 4, horizon: int = 13,
                   min_train: int = 52) -> DataFrame:
    """Rolling-origin evaluation: refit at each origin, forecast ``horizon`` steps, compare.

    Origins are the last ``origins`` multiples of ``horizon`` rows before the
    end of each series that leave at least ``min_train`` rows to fit on.
    """
    p, d, q = order
    keys = list(keys)
    schema = StructType(_key_fields(df, keys) + [
        StructField("origin_date", DateType()), StructField("step", IntegerType()),
        StructField("date", DateType()), StructField("forecast", DoubleType()),
        StructField("actual", DoubleType()), StructField("error", DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _series(pdf, time_col, value_col)
        cols = [f.name for f in schema.fields]
        if _status(y) != "ok":
            return pd.DataFrame(columns=cols)
        dates = list(pdf[time_col])
        rows = []
        n = len(y)
        for j in range(origins, 0, -1):
            cut = n - j * horizon
            if cut < max(min_train, MIN_LENGTH):
                continue
            phi, theta, *_ = arma.fit_arma(arma.difference(y[:cut], d), p, q)
            fc = arma.forecast(y[:cut], d, phi, theta, horizon)
            for h in range(1, horizon + 1):
                if cut + h - 1 >= n:
                    break
                actual = float(y[cut + h - 1])
                rows.append({**{k: pdf[k].iloc[0] for k in keys}, "origin_date": dates[cut - 1], "step": h,
                             "date": dates[cut + h - 1], "forecast": float(fc[h - 1]), "actual": actual,
                             "error": float(fc[h - 1]) - actual})
        return pd.DataFrame(rows, columns=cols)

    ship_package(df.sparkSession)
    return _spread(df.select(*keys, time_col, value_col), keys).groupBy(*keys).applyInPandas(run, schema)
