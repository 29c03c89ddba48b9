import gzip
import hashlib
import re

from pyspark.sql import functions as F

from envpanel.llm import queries, warc

LONG = "<p>same \r\n\r\n page é</p>" * 100
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", None), (3, None, ""), (4, "http://a.example/4\n", LONG),
    (5, "http://b.example/", "short"), (6, "http://b.example/", "short"), (9, "http://c.example/", LONG), (7, "u", "x" * 3_000_000),
]


def test_pages_come_back(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r.page_id: r for r in queries.page_archives(spark, str(tmp_path)).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 9) if page in (1, 4) else ("response", None))


def test_each_record_is_a_member_that_can_be_read_alone(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages).coalesce(1), str(tmp_path / "streams"))
    index = warc.normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "members"))
    places = index.orderBy("offset").collect()
    data = open(places[0].archive, "rb").read()
    assert [p.offset for p in places] == [0] + [p.offset + p.length for p in places[:-1]]
    for place in places:
        record = gzip.decompress(data[place.offset : place.offset + place.length])
        assert record.startswith(b"WARC/1.1\r\n") and place.record_id.encode() in record
    assert gzip.decompress(data) == b"".join(gzip.open(f).read() for f in (tmp_path / "streams").glob("*.gz"))
    dates = re.findall(rb"\r\nWARC-Date: (\S+)\r\n", gzip.decompress(data))
    assert len(dates) == len(PAGES) and all(re.fullmatch(rb"20\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ", d) for d in dates)
    one = warc.read_records(index.where(F.col("record_id") == "<urn:page:5>")).first()
    assert bytes(one.payload) == b"short"


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.page_archives(spark, str(tmp_path)).count() == 0


def test_time_of_fetching_null_ids_and_repeated_rows(spark, tmp_path):
    pages = [(None, "u", LONG), (3, "u", LONG), (3, "u", LONG)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"), F.lit("2025-01-31T12:00:00Z"))
    warc.write_archives(records, str(tmp_path / "streams"))
    read = warc.read_records(warc.normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "members"))).collect()
    assert [r.record_type for r in read] == ["response"] * 3
    assert all(b"WARC-Date: 2025-01-31T12:00:00Z" in gzip.open(f).read() for f in (tmp_path / "streams").glob("*.gz"))
