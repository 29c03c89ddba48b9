"""The whole climate and dengue study in one run over one stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.operators.tables import null_safe_left_join
from envpanel.plans import climate_models, forecast
from envpanel.plans.climate import weekly_climate_disease_panel
from envpanel.sources.lasting_tables import replace_table

FORECAST_WEEKS = 12


def study_summary(panel: DataFrame, lags: DataFrame, terms: DataFrame, series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row for each city of the panel, with NULL for whatever a model has no result for."""
    city = ["adm3_pcode"]
    best = F.max_by(F.struct("lag", "r"), F.struct("r", -F.col("lag")))
    rain = terms.where("term = 'pr'")
    summary = panel.groupBy(*city).agg(F.count("*").alias("n_weeks"), F.avg("dengue_cases").alias("mean_cases"))
    for figures in (
        lags.where("r IS NOT NULL").groupBy(*city).agg(best.alias("best")).select(*city, "best.lag", "best.r").toDF(*city, "best_lag", "best_r"),
        rain.select(*city, F.col("estimate").alias("pr_estimate"), F.col("p_value").alias("pr_p_value")),
        series.where("variable = 'dengue_cases'").groupBy(*city).agg((F.max("seasonal") - F.min("seasonal")).alias("seasonal_range")),
        forecasts.where(F.col("step") <= FORECAST_WEEKS).groupBy(*city).agg(F.sum("forecast").alias(f"forecast_{FORECAST_WEEKS}w")),
    ):
        summary = null_safe_left_join(summary, figures, city)
    return summary


def climate_disease_study(spark: SparkSession, base: str) -> DataFrame:
    """Correlate, regress, decompose and forecast every city's dengue cases, and summarise each city in a row.

    The panel, the full results and the summary are written as the tables
    ``study_panel``, ``study_correlations``, ``study_regressions``,
    ``study_decompositions``, ``study_forecasts`` and ``study_summary``.
    """
    panel, _ = replace_table(weekly_climate_disease_panel(spark, base), "study_panel")
    jobs = {
        "study_correlations": climate_models.lagged_rainfall_dengue_correlation,
        "study_regressions": climate_models.city_dengue_ols,
        "study_decompositions": climate_models.city_dengue_decomposition,
        "study_forecasts": forecast.city_dengue_arima_forecast,
    }
    results = [replace_table(job(spark, base, panel), name)[0] for name, job in jobs.items()]
    return replace_table(study_summary(panel, *results), "study_summary")[0]
