"""Per-city ARIMA models of weekly disease cases on the weekly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.operators.arima import arima_backtest, arima_checks, arima_fit, arima_forecast, arima_order_selection
from envpanel.operators.stats import to_long
from envpanel.plans.climate import DISEASE_NAMES, weekly_panel

# The model of the dengue study: ARIMA(1, 2, 1) without constant, 100 weeks ahead.
STUDY_ORDER = (1, 2, 1)
HORIZON = 100
WEEK_DAYS = 7


def city_dengue_arima_fit(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, ARIMA(1,2,1) fitted to weekly dengue cases: parameters and criteria."""
    panel = weekly_panel(spark, base, panel)
    fit = arima_fit(panel, ["adm3_pcode"], "date", "dengue_cases", STUDY_ORDER)
    return fit.select(
        "adm3_pcode", F.col("ar")[0].alias("ar1"), F.col("ma")[0].alias("ma1"), "sigma2", "log_likelihood",
        "aic", "bic", "n_obs", "status",
    )


def city_dengue_arima_checks(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, standard errors of the fitted ARIMA(1,2,1) parameters and tests of its residuals."""
    panel = weekly_panel(spark, base, panel)
    checks = arima_checks(panel, ["adm3_pcode"], "date", "dengue_cases", STUDY_ORDER)
    return checks.select(
        "adm3_pcode", F.col("ar_se")[0].alias("ar1_se"), F.col("ma_se")[0].alias("ma1_se"), "sigma2_se",
        "ljung_box", "ljung_box_p", "skew", "kurtosis", "jarque_bera", "jb_p", "h_ratio", "h_p", "status",
    )


def city_dengue_arima_forecast(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, 100 weekly point forecasts of dengue cases."""
    panel = weekly_panel(spark, base, panel)
    return arima_forecast(panel, ["adm3_pcode"], "date", "dengue_cases", STUDY_ORDER, HORIZON, WEEK_DAYS)


def city_disease_arima_forecast_all(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """ARIMA(1,2,1) forecasts, 100 weeks ahead, for every city and each of the nine diseases."""
    panel = weekly_panel(spark, base, panel)
    long = to_long(panel, ["adm3_pcode", "date"], DISEASE_NAMES, "disease", "cases")
    out = arima_forecast(long, ["adm3_pcode", "disease"], "date", "cases", STUDY_ORDER, HORIZON, WEEK_DAYS)
    return out.select("adm3_pcode", "disease", "step", "date", "forecast")


def city_arima_order_selection(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, the ARIMA order in {0,1,2}^3 with the lowest AIC for weekly dengue cases."""
    panel = weekly_panel(spark, base, panel)
    return arima_order_selection(panel, ["adm3_pcode"], "date", "dengue_cases")


def dengue_forecast_backtest(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Rolling-origin check of per-city ARIMA(1,2,1) dengue forecasts against later weeks."""
    panel = weekly_panel(spark, base, panel)
    return arima_backtest(panel, ["adm3_pcode"], "date", "dengue_cases", STUDY_ORDER)
