import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from envpanel.functions.calendar import hhmm_timestamp
from envpanel.functions.columns import blank_to_null, short_date, strict_float, whole_number
from envpanel.operators.spatial import points_in_polygons
from envpanel.plans import air_quality, fire, fire_sql
from envpanel.session import read_table
from tests.oracle import assert_same

CASES = [
    (fire.fire_clean, fire_sql.FIRE_CLEAN_SQL),
    (fire.fire_points, fire_sql.FIRE_POINTS_SQL),
    (fire.country_daily_fire_summary, fire_sql.COUNTRY_DAILY_FIRE_SUMMARY_SQL),
    (fire.fire_detection_dedup, fire_sql.FIRE_DETECTION_DEDUP_SQL),
    (fire.hotspot_grid_weekly, fire_sql.HOTSPOT_GRID_WEEKLY_SQL),
    (fire.province_boundaries_parsed, fire_sql.PROVINCE_BOUNDARIES_PARSED_SQL),
    (air_quality.air_quality_clean, fire_sql.AIR_QUALITY_CLEAN_SQL),
    (air_quality.air_quality_station_coverage, fire_sql.AIR_QUALITY_STATION_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql, digits=4)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, digits=4)


def test_hhmm_times(spark):
    df = spark.createDataFrame([(t,) for t in ["1842", "612", "0612", "45", "5", "2460", "2400", None, "x"]], "t string")
    got = [r.ts for r in df.select(hhmm_timestamp(F.lit(dt.date(2025, 2, 1)), F.col("t")).alias("ts")).collect()]
    day = dt.datetime(2025, 2, 1)
    assert got == [day.replace(hour=18, minute=42), day.replace(hour=6, minute=12), day.replace(hour=6, minute=12),
                   day.replace(minute=45), day.replace(minute=5), None, None, None, None]


def test_short_dates_blanks_and_whole_numbers(spark):
    df = spark.createDataFrame([("5-Feb-25", " 87", "3.0"), ("05-Feb-98", " ", "4"), ("14-Oct-93", "", None)],
                               "d string, p string, n string")
    rows = df.select(short_date(F.col("d")).alias("d"), strict_float(blank_to_null(F.col("p"))).alias("p"),
                     whole_number(F.col("n")).alias("n")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 2, 5), dt.date(1998, 2, 5), dt.date(1993, 10, 14)]
    assert [r.p for r in rows] == [87.0, None, None]
    assert [r.n for r in rows] == [3, 4, None]
    bad = spark.createDataFrame([("abc",)], "n string").select(whole_number(F.col("n")).alias("n"))
    with pytest.raises(Exception):
        bad.collect()
    frac = spark.createDataFrame([("4.5",)], "n string").select(whole_number(F.col("n")).alias("n"))
    with pytest.raises(Exception):
        frac.collect()


def _square_with_hole():
    outer = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    return json.dumps({"type": "Polygon", "coordinates": [outer, hole]})


def test_point_in_polygon_edges_and_holes(spark):
    feats = spark.createDataFrame([("sq", _square_with_hole())], "fid string, geometry string")
    pts = [(3.0, 3.0), (0.0, 2.0), (4.0, 4.0), (1.0, 1.5), (1.5, 1.5), (5.0, 5.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = {(r.x, r.y) for r in points_in_polygons(df, "x", "y", feats, "fid", cell_size=0.5).collect()}
    assert got == {(3.0, 3.0), (0.0, 2.0), (4.0, 4.0), (1.0, 1.5)}


def test_shared_edge_and_second_part(spark):
    left = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
    right = {"type": "MultiPolygon", "coordinates": [
        [[[1, 0], [2, 0], [2, 1], [1, 1], [1, 0]]],
        [[[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]],
    ]}
    feats = spark.createDataFrame([("L", json.dumps(left)), ("R", json.dumps(right))], "fid string, geometry string")
    df = spark.createDataFrame([(1.0, 0.5), (5.5, 5.5), (5.5, 5.5)], "x double, y double")
    rows = sorted((r.x, r.fid) for r in points_in_polygons(df, "x", "y", feats, "fid").collect())
    assert rows == [(1.0, "L"), (1.0, "R"), (5.5, "R"), (5.5, "R")]


def _brute_force_contains(parts, xs, ys):
    """Even-odd rule with on-edge test, vectorised over all points, per part."""
    hit = np.zeros(len(xs), dtype=bool)
    for rings in parts:
        odd = np.zeros(len(xs), dtype=bool)
        edge = np.zeros(len(xs), dtype=bool)
        for ring in rings:
            r = np.asarray(ring, dtype=float)
            for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
                c = (x2 - x1) * (ys - y1) - (xs - x1) * (y2 - y1)
                edge |= (c == 0) & (xs >= min(x1, x2)) & (xs <= max(x1, x2)) & (ys >= min(y1, y2)) & (ys <= max(y1, y2))
                odd ^= ((y1 <= ys) & (ys < y2) & (c > 0)) | ((y2 <= ys) & (ys < y1) & (c < 0))
        hit |= odd | edge
    return hit


@pytest.fixture(scope="module")
def assignment_case(spark, small):
    b = read_table(spark, small, "province_boundaries").collect()
    raw = read_table(spark, small, "fire_detections_raw").where(F.col("country_id").isin("KRV", "JOL", "LUM", "PEL"))
    pts = raw.select(F.col("longitude").try_cast("double").alias("x"),
                     F.col("latitude").try_cast("double").alias("y")).where("x is not null and y is not null")
    sample = pts.collect()
    xs = np.array([p.x for p in sample])
    ys = np.array([p.y for p in sample])
    want = []
    for r in b:
        g = json.loads(r.geometry)
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        mask = _brute_force_contains(parts, xs, ys)
        want.extend((float(x), float(y), r.shape_id) for x, y in zip(xs[mask], ys[mask]))
    return sample, sorted(want)


@pytest.mark.parametrize("cell", [0.05, 0.1, 0.7])
def test_assignment_matches_brute_force(spark, small, assignment_case, cell):
    sample, want = assignment_case
    df = spark.createDataFrame(sample, "x double, y double")
    fdf = read_table(spark, small, "province_boundaries").select(F.col("shape_id").alias("fid"), "geometry")
    got = sorted((r.x, r.y, r.fid) for r in points_in_polygons(df, "x", "y", fdf, "fid", cell_size=cell).collect())
    assert len(want) > 100
    assert got == want


def test_point_in_overlapping_parts_matches_once(spark):
    square = lambda x: [[[x, 0.0], [x + 2, 0.0], [x + 2, 2.0], [x, 2.0], [x, 0.0]]]
    shape = json.dumps({"type": "MultiPolygon", "coordinates": [square(0.0), square(1.0)]})
    features = spark.createDataFrame([("f", shape)], "fid string, geometry string")
    points = spark.createDataFrame([(0.5, 1.0), (1.5, 1.0), (2.5, 1.0), (3.5, 1.0)], "x double, y double")
    found = points_in_polygons(points, "x", "y", features, "fid", cell_size=0.5)
    assert sorted(r.x for r in found.collect()) == [0.5, 1.5, 2.5]


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_more_detections_are_grouped_by_more_tasks(spark, small):
    rows = [(str(i % 500), *(["1"] * (len(fire.DETECTION_COLUMNS) - 1)), f"file {i}") for i in range(1000)]
    raw = spark.createDataFrame(rows, [*fire.DETECTION_COLUMNS, "source_file"])
    spread = fire.with_copies_together(raw, rows=50)
    assert spread.rdd.getNumPartitions() == 21
    places = spread.select("country_id", F.spark_partition_id().alias("part")).distinct()
    assert places.count() == 500 and places.groupBy("part").count().agg(F.max("count")).first()[0] < 100
    plan = fire.fire_detection_dedup(spark, small)
    assert "REPARTITION_BY_NUM" in plan._jdf.queryExecution().executedPlan().toString() and _exchanges(plan) == 1


def test_daily_summary_spreads_detections_before_copies_are_dropped(spark, small):
    plan = fire.country_daily_fire_summary(spark, small)
    assert "REPARTITION_BY_NUM" in plan._jdf.queryExecution().executedPlan().toString() and _exchanges(plan) == 2
