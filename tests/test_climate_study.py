import datetime as dt

import pytest

from envpanel.operators.stats import with_trendline
from envpanel.plans import climate_models, forecast
from envpanel.plans.air_quality import build_haze_episodes
from envpanel.plans.climate_study import climate_disease_study


def test_summary_agrees_with_the_single_jobs(spark, small):
    cities = {r.adm3_pcode: r for r in climate_disease_study(spark, small).collect()}
    panel = spark.table("study_panel")
    assert set(cities) == {r.adm3_pcode for r in panel.select("adm3_pcode").distinct().collect()}
    lags = climate_models.lagged_rainfall_dengue_correlation(spark, small, panel).collect()
    slopes = climate_models.city_dengue_ols(spark, small, panel).where("term = 'pr'").collect()
    series = climate_models.city_dengue_decomposition(spark, small, panel).where("variable = 'dengue_cases'").collect()
    ahead = forecast.city_dengue_arima_forecast(spark, small, panel).where("step <= 12").collect()
    weeks = panel.collect()
    for code, city in cities.items():
        own = lambda rows: [r for r in rows if r.adm3_pcode == code]
        cases = [r.dengue_cases for r in own(weeks) if r.dengue_cases is not None]
        assert city.n_weeks == len(own(weeks)) and city.mean_cases == pytest.approx(sum(cases) / len(cases))
        best = max((r for r in own(lags) if r.r is not None), key=lambda r: (r.r, -r.lag))
        assert (city.best_lag, city.best_r) == (best.lag, best.r)
        assert [city.pr_estimate, city.pr_p_value] == pytest.approx([own(slopes)[0].estimate, own(slopes)[0].p_value])
        seasonal = [r.seasonal for r in own(series) if r.seasonal is not None]
        assert city.seasonal_range == (pytest.approx(max(seasonal) - min(seasonal)) if seasonal else None)
        assert city.forecast_12w == (pytest.approx(sum(r.forecast for r in own(ahead))) if own(ahead) else None)


def test_fitted_line_by_hand(spark):
    rows = [("a", x, y) for x, y in zip([1.0, 2.0, 3.0, 4.0, 5.0], [2, 4, 5, 4, 5])] + [("flat", 1.0, 3), ("flat", 1.0, 4), ("a", None, 1), ("one", 2.0, 1)]
    fitted = with_trendline(spark.createDataFrame(rows, "k string, x double, y int"), ["k"], "x", "y").orderBy("x").collect()
    assert [r.fitted for r in fitted if r.k == "a"] == pytest.approx([2.8, 3.4, 4.0, 4.6, 5.2])
    assert [r.fitted for r in fitted if r.k != "a"] == [None] * 3


def test_runs_of_hazy_days_by_hand(spark):
    day = lambda n: dt.date(2024, 2, 27) + dt.timedelta(days=n)
    values = {0: 151.0, 1: 200.0, 2: 160.0, 3: 150.0, 4: 300.0, 6: 170.0, 7: None, 8: 180.0}
    rows = [("s", day(n), v) for n, v in values.items()] + [("s", day(1), 100.0), ("s", day(1), 200.0), ("t", day(1), 151.0)]
    runs = build_haze_episodes(spark.createDataFrame(rows, "station string, date date, pm25 float"))
    assert sorted(tuple(r) for r in runs.collect()) == [
        ("s", day(0), day(2), 3, 200.0, pytest.approx(511 / 3)), ("s", day(4), day(4), 1, 300.0, 300.0),
        ("s", day(6), day(6), 1, 170.0, 170.0), ("s", day(8), day(8), 1, 180.0, 180.0), ("t", day(1), day(1), 1, 151.0, 151.0),
    ]
