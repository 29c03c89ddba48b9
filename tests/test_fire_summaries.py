import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from envpanel.plans import air_quality, fire
from envpanel.session import read_table
from tests.test_fire import _brute_force_contains


@pytest.fixture(scope="module")
def medium(data_root):
    import os
    return os.path.join(data_root, "sf0.1")


def test_approx_distinct_cells_error_bound(spark, medium):
    got = {(r.country_id, r.acq_date): r for r in fire.approx_distinct_fire_cells(spark, medium).collect()}
    raw = read_table(spark, medium, "fire_detections_raw")
    x, y = F.col("longitude").try_cast("double"), F.col("latitude").try_cast("double")
    d = F.col("acq_date").try_cast("date")
    exact = raw.where(x.isNotNull() & y.isNotNull() & d.isNotNull()).groupBy("country_id", d.alias("acq_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.floor(x / 0.01), F.floor(y / 0.01)).alias("cells"),
    ).collect()
    assert len(exact) == len(got)
    big = 0
    for r in exact:
        g = got[(r.country_id, r.acq_date)]
        assert g.n_rows == r.n
        if r.cells < 100:
            assert g.approx_cells == r.cells
        else:
            big += 1
            assert abs(g.approx_cells - r.cells) <= 0.06 * r.cells
    assert big > 0


def test_approx_frp_quantiles_rank_error(spark, small):
    got = {r.country_id: r for r in fire.approx_frp_quantiles(spark, small).collect()}
    vals = defaultdict(list)
    for r in read_table(spark, small, "fire_detections_raw").select("country_id", F.col("frp").try_cast("double").alias("v")).collect():
        if r.v is not None:
            vals[r.country_id].append(r.v)
    for c, v in vals.items():
        v.sort()
        n = len(v)
        assert got[c].n == n
        for q, est in [(0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)]:
            lo = v.index(est) + 1
            hi = n - v[::-1].index(est)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_study_province_chain_matches_brute_force(spark, small):
    feats = [r for r in read_table(spark, small, "province_boundaries").collect() if r.shape_name == fire.STUDY_PROVINCE]
    assert feats
    pts = fire.fire_points(spark, small).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & (F.col("acq_datetime") >= dt.datetime(2025, 2, 1)) & (F.col("acq_datetime") < dt.datetime(2025, 4, 1))
    ).collect()
    xs = np.array([p.lon for p in pts])
    ys = np.array([p.lat for p in pts])
    want = Counter()
    for f in feats:
        g = json.loads(f.geometry)
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        for p, hit in zip(pts, _brute_force_contains(parts, xs, ys)):
            if hit:
                want[p.acq_datetime.date()] += 1
    daily = {r.date: r.count_hotspots for r in fire.daily_province_hotspots(spark, small).collect()}
    assert daily == dict(want)
    joined = {r.date: r for r in air_quality.hotspots_vs_air_quality(spark, small).collect()}
    days = sorted(joined)
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    assert all(joined[d].count_hotspots == want.get(d, 0) for d in days)
    assert all(r.pm25 is not None for r in joined.values())


def test_hotspot_correlation_lags(spark, small):
    daily = sorted(air_quality.hotspots_vs_air_quality(spark, small).collect(), key=lambda r: r.date)
    c = np.array([r.count_hotspots for r in daily], dtype=float)
    p = np.array([r.pm25 for r in daily], dtype=float)
    got = {r.lag: r for r in air_quality.hotspot_air_quality_correlation(spark, small).collect()}
    for lag in range(8):
        a, b = c[: len(c) - lag], p[lag:]
        assert got[lag].n == len(a)
        if np.std(a) > 0 and np.std(b) > 0:
            assert got[lag].r == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9)


def test_province_weekly_hotspots_roll_up_daily(spark, small):
    daily = fire.all_province_daily_hotspots(spark, small).collect()
    want = Counter()
    power = defaultdict(float)
    for r in daily:
        if r.count_hotspots:
            wk = r.date - dt.timedelta(days=r.date.weekday())
            want[(r.shape_id, wk)] += r.count_hotspots
            power[(r.shape_id, wk)] += r.frp_sum
    got = {(r.shape_id, r.week_start): r for r in fire.province_weekly_hotspots(spark, small).collect()}
    assert {k: v.count_hotspots for k, v in got.items()} == dict(want)
    for k, v in got.items():
        assert v.frp_sum == pytest.approx(power[k], rel=1e-9, abs=1e-9)


def test_station_monthly_pm25_matches_sql(spark, odd):
    from envpanel.plans import fire_sql
    from tests.oracle import assert_same
    assert_same(air_quality.station_monthly_pm25(spark, odd), odd, fire_sql.STATION_MONTHLY_PM25_SQL)


def test_conflicting_pm25_fails(spark):
    from envpanel.plans.air_quality import build_hotspots_vs_air_quality

    # Made-up station rows for the test: two different readings on one day.
    air = spark.createDataFrame(
        [("AQ-MSR-01", "5-Feb-25", "30", None, None, None, None, None),
         ("AQ-MSR-01", "5-Feb-25", "31", None, None, None, None, None)],
        "station string, date string, pm25 string, pm10 string, o3 string, no2 string, so2 string, co string",
    )
    fire_raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in fire.DETECTION_COLUMNS + ["source_file"]))
    bounds = spark.createDataFrame([], "shape_id string, shape_name string, geometry string")
    with pytest.raises(Exception):
        build_hotspots_vs_air_quality(fire_raw, bounds, air).collect()
    ok = air.limit(1).unionByName(
        spark.createDataFrame([("AQ-MSR-01", "5-Feb-25", None, None, None, None, None, None)], air.schema))
    rows = build_hotspots_vs_air_quality(fire_raw, bounds, ok).collect()
    assert [(r.date, r.count_hotspots, r.pm25) for r in rows] == [(dt.date(2025, 2, 5), 0, 30.0)]
