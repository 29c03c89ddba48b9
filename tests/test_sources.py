import os
import re
import tempfile
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from envpanel.plans.assets import land_delivery_with_changes, table_profiles
from envpanel.session import read_table
from envpanel.sources import landing_sql
from envpanel.sources.csv_landing import land_csv, write_csv_delivery
from envpanel.sources.fetch import fetch_urls
from envpanel.sources.lasting_tables import replace_table
from envpanel.sources.portal import csv_links
from envpanel.sources.profiles import profile
from tests.oracle import assert_same

LANDINGS = [
    ("admin_areas", landing_sql.LOCATION_RAW_LANDING_SQL),
    ("climate_daily", landing_sql.CLIMATE_RAW_LANDING_SQL),
    ("disease_weekly", landing_sql.DISEASE_RAW_LANDING_SQL),
    ("air_quality_daily", landing_sql.AIR_QUALITY_RAW_LANDING_SQL),
]


@pytest.mark.parametrize("table,sql", LANDINGS, ids=[t for t, _ in LANDINGS])
def test_csv_round_trip_keeps_text(spark, odd, table, sql):
    work = tempfile.mkdtemp(prefix="landing-")
    write_csv_delivery(read_table(spark, odd, table), os.path.join(work, "in"), files=3)
    landed, report = land_csv(spark, os.path.join(work, "in"), f"{table}_landed")
    assert report["rows"] == read_table(spark, odd, table).count()
    assert all(t == "string" for _, t in report["columns"])
    assert_same(landed, odd, sql)
    land_csv(spark, os.path.join(work, "in"), f"{table}_landed")
    assert spark.table(f"{table}_landed").count() == report["rows"]


def test_cells_kept_exactly(spark):
    work = tempfile.mkdtemp(prefix="cells-")
    cells = [("007", " 87", " ", "a, b"), ("x", None, "", "Ñ  "), ("1\n2", "a\r\n\r\nb", '"', '"\n"')]
    df = spark.createDataFrame(cells, "a string, b string, c string, d string")
    write_csv_delivery(df, os.path.join(work, "in"), files=1)
    landed, _ = land_csv(spark, os.path.join(work, "in"), "exact_cells")
    assert {tuple(r) for r in landed.collect()} == {tuple(c or None for c in row) for row in cells}


def test_new_delivery_replaces_the_table_and_reports_changes(spark, tmp_path):
    def deliver(name, rows):
        write_csv_delivery(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / name), files=2)
        changes = land_delivery_with_changes(spark, str(tmp_path / name), "delivered").first()
        assert Counter(tuple(r) for r in spark.table("delivered").collect()) == Counter(rows)
        return tuple(changes)

    first = [("1", None), ("1", None), ("1", None), ("2", "x"), ("3", "y")]
    assert deliver("first", first) == ("delivered", 0, 5, 5, 0)
    second = [("1", None), ("2", "x "), ("3", "y"), ("3", "y")]
    assert deliver("second", second) == ("delivered", 5, 4, 2, 3)
    assert deliver("again", second) == ("delivered", 4, 4, 0, 0)


def test_table_takes_on_other_columns_and_other_kinds_of_tables_are_left_alone(spark):
    old = spark.createDataFrame([("1",)], "a string")
    replace_table(old, "other_columns")
    after, before = replace_table(old.withColumn("b", F.lit(2)), "other_columns")
    assert spark.table("other_columns").columns == after.columns == ["a", "b"] and before.columns == ["a"]
    spark.sql("CREATE OR REPLACE TEMP VIEW not_a_table AS SELECT 1 AS a")
    with pytest.raises(ValueError):
        replace_table(old, "not_a_table")


def test_profile_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "a bigint, b string")
    rows = {r.column_name: r for r in profile(df, "t").collect()}
    assert rows["a"].ordinal == 1 and rows["a"].data_type == "bigint" and rows["a"].null_count == 0
    assert rows["b"].null_count == 1 and rows["b"].row_count == 3


def test_table_profiles_cover_every_column(spark, small):
    prof = table_profiles(spark, small).collect()
    feed = [r for r in prof if r.table_name == "fire_feed_files"]
    assert [r.column_name for r in sorted(feed, key=lambda r: r.ordinal)] == ["path", "modified_at", "content"]
    assert {r.data_type for r in feed} == {"string", "timestamp_ntz", "binary"}


def test_links_by_hand(spark):
    # Made-up page for the test.
    page = ('<a href="a.csv">a</a><A HREF=/b.csv>b</A><a href=\'c.CSV\'>c</a><a href="e.csv?x=1">e</a>'
            '<!-- <a href="hidden.csv"> --><script>var s = "<a href=\'s.csv\'>";</script>'
            '<a href="../up/f.csv">f</a><a href="q.csv?v=2&amp;fmt=raw.csv">g</a>')
    pages = spark.createDataFrame([(1, "https://example.org/d/p", page), (2, "https://example.org/", None)],
                                  "page_id bigint, url string, html string")
    rows = [(r.link_no, r.link_url, r.file_name) for r in csv_links(pages).orderBy("link_no").collect()]
    assert rows == [
        (1, "https://example.org/d/a.csv", "a.csv"),
        (2, "https://example.org/b.csv", "b.csv"),
        (3, "https://example.org/up/f.csv", "f.csv"),
        (4, "https://example.org/d/q.csv?v=2&fmt=raw.csv", "q.csv"),
    ]


def test_references_without_a_semicolon(spark):
    # Made-up values: old names count without a semicolon unless a letter, a digit or = follows.
    values = ["a&amp-b.csv", "a&ampb.csv", "a?x=1&copy=2.csv", "&#65.csv", "&#x42.csv", "&lt&gt.csv", "&alpha.csv", "&alpha;.csv", "&.csv", "a&#.csv"]
    page = "".join(f'<a href="{v}">x</a>' for v in values)
    pages = spark.createDataFrame([(1, "https://example.org/", page)], "page_id bigint, url string, html string")
    assert [r.href for r in csv_links(pages).orderBy("link_no").collect()] == [
        "a&-b.csv", "a&ampb.csv", "a?x=1&copy=2.csv", "A.csv", "B.csv", "<>.csv", "&alpha.csv", "α.csv", "&.csv", "a&#.csv"]


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)
                    break


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_links_match_html_parser(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = read_table(spark, base, "portal_pages")
    got = sorted((r.page_id, r.link_no, r.href, r.link_url, r.file_name) for r in csv_links(pages).collect())
    want = []
    for r in pages.collect():
        if r.html is None:
            continue
        p = _Anchors()
        p.feed(r.html)
        p.close()
        for i, h in enumerate([h for h in p.hrefs if h.endswith(".csv")]):
            u = urljoin(r.url, h)
            path = re.sub(r"^[a-z]+://[^/]*", "", re.sub(r"[?#].*$", "", u))
            want.append((r.page_id, i + 1, h, u, path.rsplit("/", 1)[-1]))
    assert got == sorted(want) and len(want) > 0


def test_fetch_one_row_per_url(spark):
    work = tempfile.mkdtemp(prefix="fetch-")
    for name in ("a.csv", "c.csv"):
        with open(os.path.join(work, name), "wb") as fh:
            fh.write(b"x,y\n1,2\n")
    urls = [f"file://{work}/a.csv", f"file://{work}/b.csv", f"file://{work}/c.csv"]
    manifest = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = {r.file_name: r for r in fetch_urls(manifest, tasks=2).collect()}
    assert rows["a.csv"].status == "ok" and rows["a.csv"].n_bytes == 8 and rows["a.csv"].content == b"x,y\n1,2\n"
    assert rows["b.csv"].status == "error" and rows["b.csv"].content is None and rows["b.csv"].error
    assert rows["c.csv"].status == "ok"


def test_fetch_keeps_secret_out_of_results(spark, monkeypatch):
    # Made-up key for the test.
    monkeypatch.setenv("ENVPANEL_TEST_KEY", "not-a-real-key-123")
    manifest = spark.createDataFrame([("file:///nonexistent/{key}/x.csv",)], "url string")
    row = fetch_urls(manifest, secret_env="ENVPANEL_TEST_KEY").collect()[0]
    assert row.status == "error" and "not-a-real-key-123" not in (row.error or "") and "{key}" in row.url


def test_published_view_records_count_and_preview(spark, small):
    from envpanel.plans import climate
    from envpanel.sources.profiles import recorded_row_count

    df = climate.climate_clean(spark, small)
    n = len(df.collect())
    assert recorded_row_count("climate_clean") == n
    prev = spark.table("climate_clean_preview").collect()
    assert len(prev) == 10 and isinstance(prev[0].date, str)


def test_filters_on_published_views_reach_the_scan(spark, small):
    from envpanel.plans import fire

    fire.fire_clean(spark, small)
    plan = spark.table("fire_clean").where("country_id = 'KRV'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country_id,KRV)" in plan


def test_links_in_awkward_markup(spark):
    # Made-up markup for the test.
    page = (
        "<script>var s = '<!--';</script><a title=\"a>b\" href=\"1.csv\">x</a>"
        "<a title=\"see href=y.csv now\" HREF='2.csv'>x</a><a-card href=\"no.csv\">x</a>"
        "<img alt=\"<a href='no.csv'>\"><!-- <a href=no.csv> --><a href=a&#45;b&#x2e;csv>x</a>"
        "<a href=\"&eacute;&amp;lt;&unknown;.csv\">x</a><a href>x</a><a name=q>x</a>"
    )
    pages = spark.createDataFrame([(1, "http://h/d/", page)], "page_id bigint, url string, html string")
    assert [r.href for r in csv_links(pages).orderBy("link_no").collect()] == ["1.csv", "2.csv", "a-b.csv", "é&lt;&unknown;.csv"]
