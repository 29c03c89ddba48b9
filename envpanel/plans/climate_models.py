"""Statistics on the weekly climate-disease panel.

Each job takes a stored panel, or builds and stores one, and runs grouped
aggregates, windows or per-series models over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.columns import series_label
from envpanel.operators.decompose import seasonal_decompose
from envpanel.operators.stats import (
    correlation_matrix, correlation_of_columns, grouped_describe, grouped_mean,
    lagged_correlation, ols_fit_summary, ols_moments, ols_residual_diagnostics, ols_solve,
    ols_terms, to_long, trendline, with_trendline,
)
from envpanel.plans.climate import DISEASE_NAMES, weekly_panel

CITY = ["adm3_pcode", "adm3_en"]
PANEL_VARIABLES = ["tave", "pr", *DISEASE_NAMES]
# Variables of the dengue study, in the order the correlation matrix lists them.
DENGUE_STUDY = ["dengue_cases", "tave", "pr"]
STUDY_SERIES = ["tave", "pr", "dengue_cases"]


def _named_cities(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("adm3_pcode").isNotNull() & F.col("adm3_en").isNotNull())


def city_panel_describe(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city and panel variable: count, mean, deviation, min, quartiles, max."""
    panel = _named_cities(weekly_panel(spark, base, panel))
    return grouped_describe(panel, CITY, PANEL_VARIABLES)


def city_panel_means(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, the mean of every numeric panel column."""
    panel = _named_cities(weekly_panel(spark, base, panel))
    return grouped_mean(panel, CITY, PANEL_VARIABLES)


def build_city_correlation_matrix(panel: DataFrame) -> DataFrame:
    return correlation_matrix(_named_cities(panel), CITY, DENGUE_STUDY)


def city_correlation_matrix(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, Pearson r of dengue cases, temperature and rainfall, every ordered pair."""
    return build_city_correlation_matrix(weekly_panel(spark, base, panel))


def correlation_of_correlation(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, the correlation between the columns of its correlation matrix."""
    matrix = build_city_correlation_matrix(weekly_panel(spark, base, panel))
    return correlation_of_columns(matrix, CITY, "var_a", "var_b", "r")


def city_rainfall_dengue_trendline(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, the least-squares line of weekly dengue cases against rainfall."""
    panel = _named_cities(weekly_panel(spark, base, panel))
    return trendline(panel, CITY, "pr", "dengue_cases")


def city_rainfall_disease_fitted(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city and disease, weekly rainfall and cases with the fitted values of their trend line."""
    panel = weekly_panel(spark, base, panel)
    cases = F.array(*(F.struct(series_label(F.lit(d)).alias("series"), F.col(d).alias("cases")) for d in DISEASE_NAMES))
    weeks = panel.select("adm3_pcode", "date", "pr", F.inline(cases))
    fitted = with_trendline(weeks, ["adm3_pcode", "series"], "pr", "cases")
    return fitted.select("adm3_pcode", "series", "date", "pr", "cases", "fitted")


def lagged_rainfall_dengue_correlation(spark: SparkSession, base: str, panel: DataFrame | None = None, max_lag: int = 12) -> DataFrame:
    """Per city, r of weekly dengue cases with rainfall 0 to ``max_lag`` weeks earlier."""
    panel = weekly_panel(spark, base, panel)
    out = lagged_correlation(panel, ["adm3_pcode"], "date", "pr", "dengue_cases", max_lag)
    return out.select("adm3_pcode", F.col("lag").cast("int").alias("lag"), "r", "n")


# ---------------------------------------------------------------- regression

def _pooled(panel: DataFrame) -> DataFrame:
    return panel.withColumn("__all", F.lit(0))


def pooled_dengue_ols(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Dengue cases on temperature and rainfall, all cities pooled: one row per term."""
    panel = _pooled(weekly_panel(spark, base, panel))
    solved = ols_solve(ols_moments(panel, ["__all"], "dengue_cases", "tave", "pr"))
    terms = ols_terms(solved, ["__all"], "tave", "pr")
    return terms.select("term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high",
                        F.col("n").cast("long").alias("n"))


def pooled_dengue_ols_fit(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Goodness of fit of the pooled dengue regression."""
    panel = _pooled(weekly_panel(spark, base, panel))
    solved = ols_solve(ols_moments(panel, ["__all"], "dengue_cases", "tave", "pr"))
    return ols_fit_summary(solved)


def pooled_dengue_ols_diagnostics(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Residual diagnostics of the pooled dengue regression, rows ordered by city then date."""
    panel = _pooled(weekly_panel(spark, base, panel))
    solved = ols_solve(ols_moments(panel, ["__all"], "dengue_cases", "tave", "pr"))
    return ols_residual_diagnostics(panel, solved, ["adm3_pcode", "date"], "dengue_cases", "tave", "pr", "adm3_pcode")


def disease_pooled_ols(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """For each disease, cases on temperature and rainfall pooled over all cities."""
    panel = weekly_panel(spark, base, panel)
    long = panel.select(
        "tave", "pr",
        F.inline(F.array(*[F.struct(F.lit(d).alias("disease"), F.col(d).cast("double").alias("cases"))
                           for d in DISEASE_NAMES])),
    )
    solved = ols_solve(ols_moments(long, ["disease"], "cases", "tave", "pr"))
    terms = ols_terms(solved, ["disease"], "tave", "pr", with_interval=False)
    return terms.select("disease", "term", "estimate", "std_error", "t_value", "p_value",
                        F.col("n").cast("long").alias("n"))


def city_dengue_ols(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Per city, dengue cases on temperature and rainfall with errors and R squared."""
    panel = weekly_panel(spark, base, panel)
    solved = ols_solve(ols_moments(panel, ["adm3_pcode"], "dengue_cases", "tave", "pr"))
    terms = ols_terms(solved, ["adm3_pcode"], "tave", "pr", with_interval=False)
    return terms.select("adm3_pcode", "term", "estimate", "std_error", "t_value", "p_value",
                        "r_squared", F.col("n").cast("long").alias("n"))


# ---------------------------------------------------------------- decomposition

def _decompose_panel(panel: DataFrame, variables: list[str], model: str) -> DataFrame:
    long = to_long(panel, ["adm3_pcode", "date"], variables)
    out = seasonal_decompose(long, ["adm3_pcode", "variable"], "date", "value", 52, model)
    return out.select("adm3_pcode", "variable", "date", "observed", "trend", "seasonal", "resid", "status")


def city_dengue_decomposition(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Additive period-52 decomposition of each city's tave, pr and dengue series."""
    return _decompose_panel(weekly_panel(spark, base, panel), STUDY_SERIES, "additive")


def city_multiplicative_decomposition(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Multiplicative period-52 decomposition of each city's tave, pr and dengue series."""
    return _decompose_panel(weekly_panel(spark, base, panel), STUDY_SERIES, "multiplicative")


def city_disease_decomposition_all(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """Additive period-52 decomposition of every city's series for all nine diseases."""
    return _decompose_panel(weekly_panel(spark, base, panel), DISEASE_NAMES, "additive")
