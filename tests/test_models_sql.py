import pytest

from envpanel.plans import air_quality, climate_models, climate_sql, feeds, fire_sql
from tests.oracle import assert_same

CASES = [
    (climate_models.city_panel_describe, climate_sql.CITY_PANEL_DESCRIBE_SQL),
    (climate_models.city_panel_means, climate_sql.CITY_PANEL_MEANS_SQL),
    (climate_models.city_correlation_matrix, climate_sql.CITY_CORRELATION_MATRIX_SQL),
    (climate_models.correlation_of_correlation, climate_sql.CORRELATION_OF_CORRELATION_SQL),
    (climate_models.city_rainfall_dengue_trendline, climate_sql.CITY_RAINFALL_DENGUE_TRENDLINE_SQL),
    (climate_models.city_rainfall_disease_fitted, climate_sql.CITY_RAINFALL_DISEASE_FITTED_SQL),
    (air_quality.haze_episodes, fire_sql.HAZE_EPISODES_SQL),
    (climate_models.lagged_rainfall_dengue_correlation, climate_sql.LAGGED_RAINFALL_DENGUE_CORRELATION_SQL),
    (climate_models.city_dengue_decomposition, climate_sql.CITY_DENGUE_DECOMPOSITION_SQL),
    (climate_models.city_multiplicative_decomposition, climate_sql.CITY_MULTIPLICATIVE_DECOMPOSITION_SQL),
    (climate_models.city_disease_decomposition_all, climate_sql.CITY_DISEASE_DECOMPOSITION_ALL_SQL),
    (feeds.fire_partition_calendar, fire_sql.FIRE_PARTITION_CALENDAR_SQL),
    (feeds.fire_daily_archive, fire_sql.FIRE_DAILY_ARCHIVE_SQL),
    (climate_models.pooled_dengue_ols_fit, climate_sql.POOLED_DENGUE_OLS_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql, digits=6, rel=1e-6)
