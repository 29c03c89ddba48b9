import datetime as dt

import pytest

from envpanel.plans import climate_gaps
from envpanel.plans.climate import CLIMATE_MEASURES
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_expected_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(climate_gaps.climate_gap_filled(spark, base), base, climate_gaps.CLIMATE_GAP_FILLED_SQL)


def test_order_of_estimates(spark):
    areas = spark.createDataFrame([("a", "C"), ("b", "C"), ("alone", "D")], "adm4_pcode string, adm3_pcode string")
    # Made-up temperatures by area and day of January; the other measurements are never delivered.
    given = [("a", 1, "10"), ("a", 1, "10"), ("a", 1, "13"), ("a", 2, None), ("a", 4, "20"), ("b", 2, "30"), ("x", 3, "99"),
             ("alone", 1, None), ("alone", 2, "1"), ("alone", 6, "5"), ("alone", 8, None)]
    columns = ["adm4_pcode", "date", *CLIMATE_MEASURES]
    rows = [(area, f"2024-01-0{day}", value, *[None] * 8) for area, day, value in given]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = climate_gaps.build_climate_gap_filled(raw, areas).collect()
    assert {(r.adm4_pcode, r.date.day): (r.tave, r.n_filled) for r in found} == {
        ("a", 1): (11.5, 0), ("a", 2): (30.0, 1), ("a", 3): (pytest.approx(11.5 + 8.5 * 2 / 3), 1), ("a", 4): (20.0, 0), ("b", 2): (30.0, 0),
        **{("alone", day): (value, int(day not in (2, 6))) for day, value in zip(range(1, 9), [1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0])},
    }
    assert all(r.date.year == 2024 and isinstance(r.date, dt.date) and r.pr is None for r in found)
