import pytest

from envpanel.plans import climate, climate_sql
from tests.oracle import assert_same

CASES = [
    ("climate_located", climate_sql.CLIMATE_LOCATED_SQL),
    ("climate_clean", climate_sql.CLIMATE_CLEAN_SQL),
    ("disease_located", climate_sql.DISEASE_LOCATED_SQL),
    ("disease_clean", climate_sql.DISEASE_CLEAN_SQL),
    ("daily_city_climate", climate_sql.DAILY_CITY_CLIMATE_SQL),
    ("weekly_city_climate", climate_sql.WEEKLY_CITY_CLIMATE_SQL),
    ("weekly_city_climate_all_measures", climate_sql.WEEKLY_CITY_CLIMATE_ALL_MEASURES_SQL),
    ("weekly_disease_wide", climate_sql.WEEKLY_DISEASE_WIDE_SQL),
    ("weekly_climate_disease_panel", climate_sql.WEEKLY_CLIMATE_DISEASE_PANEL_SQL),
    ("earliest_nonzero_cases", climate_sql.EARLIEST_NONZERO_CASES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, name, sql):
    df = getattr(climate, name)(spark, small)
    assert_same(df, small, sql, digits=4)


def test_pivot_conflicts_and_copies(spark):
    import datetime as dt

    from envpanel.operators.tables import pivot_checked

    mapping = [("A", "a_cases"), ("B", "b_cases")]
    day = dt.date(2020, 1, 6)
    same = spark.createDataFrame([(day, "c", "A", 4), (day, "c", "A", 4), (day, "c", "B", None), (day, "c", "B", None),
                                  (day, "c", "Z", 9)], "d date, k string, label string, v int")
    row = pivot_checked(same.distinct(), ["d", "k"], "label", "v", mapping, "int").collect()
    assert [(r.a_cases, r.b_cases) for r in row] == [(4, None)]
    for bad in ([(day, "c", "A", 4), (day, "c", "A", 5)], [(day, "c", "A", 4), (day, "c", "A", None)]):
        df = spark.createDataFrame(bad, "d date, k string, label string, v int")
        with pytest.raises(Exception):
            pivot_checked(df.distinct(), ["d", "k"], "label", "v", mapping, "int").collect()
