import codecs
import csv
import io

from envpanel.plans.portal import linked_file_download, linked_file_landing, portal_csv_links
from envpanel.session import read_table
from envpanel.sources.csv_cells import file_cells
from envpanel.sources.fetch import answered_urls


def text_of(content):
    """The text of a file by its mark, else as UTF-8, else as Latin-1."""
    for mark, charset in ((codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be"), (codecs.BOM_UTF8, "utf-8")):
        if content.startswith(mark):
            return content[len(mark) :].decode(charset)
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")


def cells_of(key, content):
    records = [r for r in csv.reader(io.StringIO(text_of(content), newline="")) if r]
    for row, record in enumerate(records[1:], 1):
        for column, value in enumerate(record, 1):
            name = records[0][column - 1] if column <= len(records[0]) else None
            yield key, row, column, name or None, value or None


def test_cells_of_all_linked_files_match_a_plain_csv_reader(spark, small, odd):
    for base in (small, odd):
        answers = {r.url: r for r in read_table(spark, base, "portal_files").collect()}
        urls = {r.link_url for r in portal_csv_links(spark, base).collect()}
        good = {u for u in urls if u in answers and answers[u].http_status == 200}
        got = [tuple(r) for r in linked_file_landing(spark, base).collect()]
        want = {cell for url in good for cell in cells_of(url, bytes(answers[url].content))}
        assert len(got) == len(want) > 1000 and set(got) == want
        assert spark.table("linked_cells").count() == len(got)
        files = linked_file_download(spark, base).collect()
        assert {r.link_url for r in files} == urls and len(files) == len(urls)
        assert {r.link_url for r in files if r.status == "ok"} == good
        assert all((r.error is None) == (r.content is not None) == (r.status == "ok") for r in files)


def test_charsets_quotes_and_ragged_records(spark):
    # Made-up files; some are broken on purpose.
    files = {
        "latin": "n\ncaña".encode("latin-1"), "utf8": "n\ncaña".encode(), "mark": codecs.BOM_UTF8 + b"n\nx",
        "wide": codecs.BOM_UTF16_LE + 'a,"b\n"\r\n"1\r\n2","x ""y"", z"\r\n\r\n\n 007 \r\n'.encode("utf-16-le"),
        "big": codecs.BOM_UTF16_BE + "a\n1".encode("utf-16-be"),
        "ragged": b'a,,c\n1,2,3,4\n5,\n""\n', "header": b"a,b\r\n", "empty": b"",
        "inches": b'size,n\n5" pipe,1\n6" pipe,2\n', "open": b'a,b\n1,"never closed\n2,3', "return": b"a\nx\ry\n",
        "long": b"a\n" + b",".join([b"1"] * 2000) + b'\n"' + b"z\n" * 50_000 + b'"',
    }
    frame = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "name string, content binary")
    got = {k: [] for k in files}
    for r in file_cells(frame, "name").orderBy("row_no", "column_no").collect():
        got[r.name].append((r.row_no, r.column_no, r.column_name, r.value))
    assert got["latin"] == got["utf8"] == [(1, 1, "n", "caña")] and got["mark"] == [(1, 1, "n", "x")]
    assert got["wide"] == [(1, 1, "a", "1\r\n2"), (1, 2, "b\n", 'x "y", z'), (2, 1, "a", " 007 ")]
    assert got["big"] == [(1, 1, "a", "1")]
    assert got["ragged"] == [
        (1, 1, "a", "1"), (1, 2, None, "2"), (1, 3, "c", "3"), (1, 4, None, "4"), (2, 1, "a", "5"), (2, 2, None, None), (3, 1, "a", None),
    ]
    assert got["header"] == got["empty"] == []
    assert got["inches"] == [(1, 1, "size", '5" pipe'), (1, 2, "n", "1"), (2, 1, "size", '6" pipe'), (2, 2, "n", "2")]
    assert got["open"] == [(1, 1, "a", "1"), (1, 2, "b", "never closed"), (2, 1, "a", "2"), (2, 2, "b", "3")]
    assert got["return"] == [(1, 1, "a", "x\ry")]
    assert len(got["long"]) == 2001 and got["long"][-1] == (2, 1, "a", "z\n" * 50_000)


def test_answers_of_a_crawl(spark):
    answers = spark.createDataFrame(
        [("u/a.csv", 200, b"x"), ("u/a.csv", 200, b"x"), ("u/b.csv", 404, b"no")], "url string, http_status int, content binary")
    asked = spark.createDataFrame([("u/a.csv",), ("u/a.csv#top",), ("u/b.csv",), ("u/c.csv",), (None,)], "url string")
    rows = {r.url: (r.status, r.n_bytes, r.error) for r in answered_urls(asked, answers).collect()}
    assert rows == {
        "u/a.csv": ("ok", 1, None), "u/a.csv#top": ("ok", 1, None), "u/b.csv": ("error", None, "HTTP status 404"),
        "u/c.csv": ("error", None, "no answer"), None: ("error", None, "no answer"),
    }
