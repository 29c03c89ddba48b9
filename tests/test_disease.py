import datetime as dt

import pytest

from envpanel.plans import disease
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_expected_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(disease.disease_area_report(spark, base), base, disease.DISEASE_AREA_REPORT_SQL)
    assert_same(disease.disease_outbreak_alerts(spark, base), base, disease.DISEASE_OUTBREAK_ALERTS_SQL)


def alerts(spark, totals):
    """Alerts of made-up series: week number to total."""
    monday = dt.date(2024, 1, 1)
    rows = [(name, "D", monday + dt.timedelta(weeks=w), n) for name, series in totals.items() for w, n in series.items()]
    found = disease.build_outbreak_alerts(spark.createDataFrame(rows, "adm3_pcode string, disease_common_name string, week date, total long"))
    return {(r.adm3_pcode, (r.date - monday).days // 7, r.cases, r.n_baseline) for r in found.collect()}


def test_thresholds_are_exact_and_gaps_count_as_weeks(spark):
    flat = dict.fromkeys(range(7), 2)
    # Baseline 1, 1, 1, 5: mean 2, deviation 2, threshold exactly 8.
    uneven = {0: 1, 1: 1, 2: 1, 3: 5}
    assert alerts(spark, {
        "above": flat | {9: 3}, "equal": flat | {9: 2}, "recent": flat | {7: 9, 8: 9, 9: 2}, "late": flat | {12: 3}, "few": flat | {13: 3},
        "at": uneven | {9: 8}, "over": uneven | {9: 9}, "null": flat | {3: None, 9: 3, 10: None},
    }) == {("above", 9, 3, 7), ("late", 12, 3, 4), ("over", 9, 9, 4), ("null", 9, 3, 6), ("recent", 7, 9, 5), ("recent", 8, 9, 6)}


def test_copies_and_areas_count_once(spark):
    areas = spark.createDataFrame(
        [("C1", "P", "R"), ("C1", "P", "R"), ("C2", "P", "R")], "adm3_pcode string, adm2_pcode string, adm1_pcode string")
    # Made-up deliveries: a copy, one dated two days early, an unknown code and a missing total.
    rows = [("C1", "2024-01-01", "4.0"), ("C1", "2024-01-01", "4"), ("C1", "2023-12-30", "5"), ("C2", "2024-01-08", None), ("c1", "2024-01-01", "9")]
    raw = spark.createDataFrame([(c, "D", d, n) for c, d, n in rows], "adm3_pcode string, disease_common_name string, date string, case_total string")
    report = disease.build_area_report(disease.weekly_totals(raw, areas), areas)
    assert {tuple(r) for r in report.collect()} == {
        ("city", "C1", "D", 2024, 5, 1, 1), ("city", "C2", "D", 2024, None, 0, 0), ("province", "P", "D", 2024, 5, 1, 1),
        ("region", "R", "D", 2024, 5, 1, 1), ("country", "all", "D", 2024, 5, 1, 1),
    }
