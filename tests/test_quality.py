import json

import pytest

from envpanel.plans import climate, quality, quality_sql, raw_checks
from tests.oracle import assert_same

CASES = [
    (quality.climate_redelivery_dedup, quality_sql.CLIMATE_REDELIVERY_DEDUP_SQL),
    (quality.climate_area_coverage, quality_sql.CLIMATE_AREA_COVERAGE_SQL),
    (quality.unmatched_location_codes, quality_sql.UNMATCHED_LOCATION_CODES_SQL),
    (quality.disease_pivot_conflicts, quality_sql.DISEASE_PIVOT_CONFLICTS_SQL),
    (raw_checks.raw_data_checks, quality_sql.RAW_DATA_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_approx_quartiles_within_rank_error(spark, small):
    got = {r.adm3_pcode: r for r in quality.approx_city_climate_quartiles(spark, small).collect()}
    daily = climate.daily_city_climate(spark, small).where("tave is not null")
    values = {}
    for r in daily.collect():
        values.setdefault(r.adm3_pcode, []).append(r.tave)
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[city].n == n
        for q, v in [(0.25, got[city].q25), (0.5, got[city].q50), (0.75, got[city].q75)]:
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _failures(spark, table, rows, areas=None, code=None):
    """The checks that each row fails, by the row's number."""
    columns = list(rows[0])
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in columns))
    checked = raw_checks.with_known_codes(frame, areas, code) if code else frame
    failed, counts = raw_checks.failed_rows(checked, columns, table, raw_checks.raw_rules()[table])
    found = {}
    for r in failed.collect():
        found.setdefault(int(json.loads(r.row)["uuid"]), set()).add(r.check_name)
    assert counts.get["rows"] == len(rows)
    assert sum(n for name, n in counts.get.items() if name.startswith("failed_")) == sum(map(len, found.values()))
    return found


def test_broken_cells_fail_their_checks(spark):
    # Made-up cells, most of them broken on purpose.
    areas = spark.createDataFrame([("A1",), ("A1",)], "adm3_pcode string")
    good = {"date": "2024-02-29", "adm3_pcode": "A1", "case_total": "4.0"}
    changes = [
        {}, {"date": None, "adm3_pcode": None, "case_total": None}, {"date": "2023-02-29"}, {"date": "2024-2-29"},
        {"date": "2024-02-29\n"}, {"case_total": "4.5"}, {"case_total": "4d"}, {"case_total": " 1e2 "}, {"case_total": ""},
        {"adm3_pcode": "a1"}, {"adm3_pcode": "A1 ", "case_total": "x", "date": "today"},
    ]
    rows = [{"uuid": str(i)} | good | change for i, change in enumerate(changes)]
    assert _failures(spark, "disease_weekly", rows, areas, "adm3_pcode") == {
        2: {"date"}, 3: {"date"}, 4: {"date"}, 5: {"number"}, 6: {"number"}, 8: {"number"}, 9: {"location"},
        10: {"date", "number", "location"},
    }
    good = {"acq_date": "2024-01-01"} | dict.fromkeys(raw_checks.FLOAT_COLUMNS, "-1.5") | {"acq_time": "5"}
    changes = [{}, {"acq_time": "2359"}, {"acq_time": "2400"}, {"acq_time": "1260"}, {"acq_time": "-5"}, {"acq_time": None}, {"frp": "1f", "scan": "x"}]
    rows = [{"uuid": str(i)} | good | change for i, change in enumerate(changes)]
    assert _failures(spark, "fire_detections_raw", rows) == {2: {"time"}, 3: {"time"}, 4: {"time"}, 6: {"number"}}


def test_quarantine_holds_every_failure(spark, odd):
    report = raw_checks.raw_data_checks(spark, odd).where("n_failed > 0").collect()
    held = {(r.table_name, r.check_name): r["count"] for r in spark.table("raw_quarantine").groupBy("table_name", "check_name").count().collect()}
    assert held == {(r.table_name, r.check_name): r.n_failed for r in report} != {}
