import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from envpanel.functions.calendar import week_ending_monday
from envpanel.operators.timeseries import densify

BASE = dt.date(2020, 1, 1)

series = st.dictionaries(
    st.sampled_from(["a", "b", None]),
    st.lists(st.tuples(st.integers(0, 60), st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
             min_size=1, max_size=12, unique_by=lambda t: t[0]),
    min_size=1, max_size=3,
)


def _rows(data):
    return [(k, BASE + dt.timedelta(days=d), v) for k, pts in data.items() for d, v in pts]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series, st.integers(1, 5))
def test_densify_fills_every_gap(spark, data, parts):
    df = spark.createDataFrame(_rows(data), "k string, d date, v double").repartition(parts)
    got = sorted(((r.k or ""), r.d, r.v) for r in densify(df, ["k"], "d", 1).collect())
    want = []
    for k, pts in data.items():
        days = {d: v for d, v in pts}
        for d in range(min(days), max(days) + 1):
            want.append((k or "", BASE + dt.timedelta(days=d), days.get(d)))
    assert got == sorted(want)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series)
def test_weekly_sums_preserve_totals(spark, data):
    df = spark.createDataFrame(_rows(data), "k string, d date, v double")
    weekly = df.groupBy("k", week_ending_monday(F.col("d")).alias("w")).agg(F.sum("v").alias("s"))
    dense = densify(weekly, ["k"], "w", 7)
    totals = {}
    for r in dense.collect():
        assert r.w.weekday() == 0
        totals[r.k] = totals.get(r.k, 0.0) + (r.s or 0.0)
    for k, pts in data.items():
        assert abs(totals[k] - sum(v for _, v in pts if v is not None)) < 1e-6
