import codecs
import csv
import datetime as dt
import os
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from envpanel.sources import feed_files as ff
from envpanel.sources.csv_cells import file_cells
from envpanel.streaming import feed_ingest

COLS = ff.DETECTION_COLUMNS


def _decode(b: bytes) -> str:
    if b[:2] == b"\xff\xfe":
        return b[2:].decode("utf-16-le")
    if b[:2] == b"\xfe\xff":
        return b[2:].decode("utf-16-be")
    if b[:3] == b"\xef\xbb\xbf":
        return b[3:].decode("utf-8", errors="replace")
    return b.decode("utf-8", errors="replace")


def _path_date(p):
    m = re.search(r"\d{4}-\d{2}-\d{2}", p)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(0))
    except ValueError:
        return None


def _brute_rows(files):
    best = {}
    used = []
    for f in files:
        d = _path_date(f["path"])
        if d is None:
            used.append(f)
            continue
        seg = f["path"].split("/")
        key = (seg[2], seg[3], d)
        cur = best.get(key)
        if cur is None or (f["modified_at"], f["path"]) > (cur["modified_at"], cur["path"]):
            best[key] = f
    used.extend(best.values())
    out = []
    for f in used:
        text = _decode(f["content"])
        at = text.find("country_id")
        if at < 0:
            continue
        lines = re.split(r"\r?\n", text[at:])
        header = lines[0].split(",")
        for line in lines[1:]:
            if line == "":
                continue
            cells = next(csv.reader([line]))
            rec = dict(zip(header, cells))
            out.append(tuple((rec.get(c) or None) for c in COLS) + (_path_date(f["path"]), f["path"]))
    return out


def _feed(small):
    return pq.read_table(os.path.join(small, "fire_feed_files.parquet")).to_pylist()


def test_landing_matches_brute_force(spark, small):
    files = spark.read.parquet(os.path.join(small, "fire_feed_files.parquet"))
    got = Counter(tuple(r) for r in ff.land_detections(files).collect())
    want = Counter(_brute_rows(_feed(small)))
    assert got == want and sum(want.values()) > 0


def test_damaged_files_by_hand(spark):
    # Made-up feed payloads for the test: junk prefix, UTF-16 with BOM, header only, error text, empty.
    header = ",".join(COLS)
    line = "KRV,12.5,101.5,330.1,0.4,0.5,2025-05-01,5,N,VIIRS,n,2.0NRT,290.0,3.2,D"
    rows = [
        ("in/r/P/KRV/2025-05-01.csv", dt.datetime(2025, 5, 2), b"\x80\x81junk" + (header + "\r\n" + line + "\r\n").encode()),
        ("in/r/P/LUM/2025-05-01.csv", dt.datetime(2025, 5, 2), codecs.BOM_UTF16_LE + (header + "\n" + line + "\n").encode("utf-16-le")),
        ("in/r/P/JOL/2025-05-01.csv", dt.datetime(2025, 5, 2), (header + "\n").encode()),
        ("in/r/P/PEL/2025-05-01.csv", dt.datetime(2025, 5, 2), b"Exceeding allowed transaction limit."),
        ("in/r/P/ORS/2025-05-01.csv", dt.datetime(2025, 5, 2), b""),
        ("in/r/P/ORS/latest.csv", dt.datetime(2025, 5, 3), (header + "\n" + line + "\n").encode()),
    ]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content binary")
    status = {r.path.split("/")[3] + r.path[-8:]: (r.status, r.n_rows) for r in ff.file_status(files).collect()}
    assert sorted(status.values()) == sorted([("ok", 1), ("ok", 1), ("ok", 0), ("no_header", 0), ("no_header", 0), ("ok", 1)])
    landed = ff.land_detections(files).collect()
    assert len(landed) == 3
    assert {r.country_id for r in landed} == {"KRV"}
    assert sum(r.measurement_date is None for r in landed) == 1


def test_latest_fetch_wins(spark):
    header = ",".join(COLS)
    old = header + "\nKRV,1,1,300,1,1,2025-05-01,5,N,VIIRS,n,2.0NRT,290,1,D\n"
    new = old + "KRV,2,2,300,1,1,2025-05-01,5,N,VIIRS,n,2.0NRT,290,1,D\n"
    files = spark.createDataFrame([
        ("in/run=1/P/KRV/2025-05-01.csv", dt.datetime(2025, 5, 2), old.encode()),
        ("in/run=2/P/KRV/2025-05-01.csv", dt.datetime(2025, 5, 4), new.encode()),
    ], "path string, modified_at timestamp_ntz, content binary")
    landed = ff.land_detections(files).collect()
    assert len(landed) == 2 and {r.source_file for r in landed} == {"in/run=2/P/KRV/2025-05-01.csv"}
    listing = ff.archive_listing(files).collect()
    assert len(listing) == 1 and listing[0].n_fetches == 2 and listing[0].path.startswith("in/run=2")


def test_calendar_noon_rule(spark):
    # 2025-02-03 11:59 and 12:00 in Manila are 03:59 and 04:00 UTC.
    for hhmm, due in [((3, 59), 1), ((4, 0), 2)]:
        files = spark.createDataFrame(
            [("in/r/P/KRV/2025-02-01.csv", dt.datetime(2025, 2, 3, *hhmm), b"")],
            "path string, modified_at timestamp_ntz, content binary")
        cal = ff.partition_calendar(files).collect()
        assert len(cal) == due
        assert [r.landed for r in sorted(cal, key=lambda r: r.partition_date)][0] is True


def test_stream_equals_batch_across_restarts(spark, small):
    files = _feed(small)
    files.sort(key=lambda f: f["modified_at"])
    work = tempfile.mkdtemp(prefix="feed-stream-")
    incoming, target, ckpt = (os.path.join(work, d) for d in ("incoming", "target", "ckpt"))
    os.makedirs(incoming)
    import pyarrow as pa

    schema = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us")), ("content", pa.binary())])
    halves = [files[: len(files) // 2], files[len(files) // 2:]]
    n = 0
    for part in halves:
        for f in part:
            pq.write_table(pa.Table.from_pylist([f], schema=schema), os.path.join(incoming, f"f{n:05d}.parquet"))
            t = f["modified_at"].timestamp()
            os.utime(os.path.join(incoming, f"f{n:05d}.parquet"), (t, t))
            n += 1
        q = feed_ingest.start_feed_ingest(spark, incoming, target, ckpt, max_files_per_trigger=3)
        q.awaitTermination()
    q = feed_ingest.start_feed_ingest(spark, incoming, target, ckpt, max_files_per_trigger=3)
    q.awaitTermination()
    got = Counter(tuple(r) for r in feed_ingest.landed_detections(spark, target).collect())
    want = Counter(_brute_rows(files))
    assert got == want
    counts = {(r.country_id, r.acq_date): r.n_detections for r in feed_ingest.daily_counts(spark, target).collect()}
    want_counts = Counter()
    for r in want.elements():
        try:
            want_counts[(r[0], dt.date.fromisoformat(r[6]))] += 1
        except (TypeError, ValueError):
            pass
    assert counts == dict(want_counts)


LINE = "KRV,12.5,101.5,330.1,0.4,0.5,2025-05-01,5,N,VIIRS,n,2.0NRT,290.0,3.2,D"


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content binary")


def test_wide_and_quoted_headers(spark):
    # Made-up feed payloads for the test: 60 more columns in front of the last one, and quoted names and cells.
    more = [f"extra_{i}" for i in range(60)]
    wide = ",".join([*COLS[:-1], *more, COLS[-1]]) + "\n" + ",".join([*LINE.split(",")[:-1], *"x" * 60, "D"])
    quoted = ",".join(f'"{c}"' for c in COLS) + "\n" + LINE.replace("VIIRS", '"VI,""I""RS"')
    files = _files(spark, [
        ("in/r/P/KRV/wide.csv", dt.datetime(2025, 5, 2), wide.encode()),
        ("in/r/P/KRV/quoted.csv", dt.datetime(2025, 5, 2), quoted.encode()),
    ])
    got = {r.source_file[11:]: tuple(r)[: len(COLS)] for r in ff.parse_detections(files).collect()}
    assert got["wide.csv"] == tuple(LINE.split(","))
    assert got["quoted.csv"] == tuple('VI,"I"RS' if c == "VIIRS" else c for c in LINE.split(","))


def test_archive_keeps_newer_and_other_payloads(spark, tmp_path):
    # Made-up payloads: an older fetch of one country must not touch what is stored, a newer one replaces only its own.
    day = "2025-05-01.csv"
    path = str(tmp_path / "archive")
    first = [
        (f"in/run=2/P/KRV/{day}", dt.datetime(2025, 5, 4), b"krv"), (f"in/run=2/P/LUM/{day}", dt.datetime(2025, 5, 4), b"lum"),
    ]
    ff.write_archive(_files(spark, first), path)

    def stored():
        rows = ff.read_archive(_files(spark, first), path).collect()
        return sorted((r.country_id, bytes(r.content), r.path) for r in rows)

    before = stored()
    assert [r[:2] for r in before] == [("KRV", b"krv"), ("LUM", b"lum")]
    ff.write_archive(_files(spark, [(f"in/run=1/P/KRV/{day}", dt.datetime(2025, 5, 2), b"old")]), path)
    assert stored() == before
    ff.write_archive(_files(spark, [(f"in/run=3/P/KRV/{day}", dt.datetime(2025, 5, 6), b"new")]), path)
    assert [r[:2] for r in stored()] == [("KRV", b"new"), ("LUM", b"lum")]


def test_first_batch_without_a_header(spark, tmp_path):
    # Made-up error text in place of a feed file.
    files = _files(spark, [("in/r/P/KRV/2025-05-01.csv", dt.datetime(2025, 5, 2), b"Exceeding allowed limit.")])
    feed_ingest.process_batch(files, 0, str(tmp_path))
    assert feed_ingest.landed_detections(spark, str(tmp_path)).count() == 0
    assert feed_ingest.daily_counts(spark, str(tmp_path)).count() == 0
    assert feed_ingest.headerless_files(spark, str(tmp_path)).count() == 1


def test_refetched_day_leaves_no_old_rows_on_disk(spark, tmp_path):
    # Made-up payloads: a day fetched again, once with other lines and once without a header, and an older fetch that comes late.
    payload = lambda frp: (",".join(COLS) + "\n" + LINE.replace("3.2", frp)).encode()
    name = lambda run, country, day: f"in/run={run}/P/{country}/{day}.csv"
    at = lambda n: dt.datetime(2025, 5, 4, n)
    batches = [
        [(name(1, "KRV", "2025-05-01"), at(1), payload("1.0")), (name(1, "KRV", "2025-05-02"), at(1), payload("2.0")),
         (name(1, "KRV", "latest"), at(1), payload("3.0"))],
        [(name(3, "KRV", "2025-05-01"), at(3), payload("4.0")), (name(3, "LUM", "latest"), at(3), payload("5.0"))],
        [(name(2, "KRV", "2025-05-01"), at(2), payload("6.0")), (name(4, "KRV", "2025-05-02"), at(4), b"error")],
    ]
    for turn in (0, 1, 1, 2, 2):
        feed_ingest.process_batch(_files(spark, batches[turn]), turn, str(tmp_path))
    landed = {(r.source_file, r.frp) for r in feed_ingest.landed_detections(spark, str(tmp_path)).collect()}
    assert landed == {(name(3, "KRV", "2025-05-01"), "4.0"), (name(1, "KRV", "latest"), "3.0"), (name(3, "LUM", "latest"), "5.0")}
    on_disk = spark.read.parquet(str(tmp_path / "days"))
    assert on_disk.where("is_line").count() == 3 and on_disk.count() == 7
    assert feed_ingest.headerless_files(spark, str(tmp_path)).first().path == name(4, "KRV", "2025-05-02")


def _columns_beside_lines(df):
    """Columns that each line or cell of a file carries along when it becomes a row."""
    found, nodes = [], [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Generate":
            output = node.output()
            found.append({output.apply(i).name() for i in range(output.size())})
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
    return found


def test_lines_do_not_carry_their_file_along(spark):
    files = spark.createDataFrame([("a/b/c/d/2025-03-01.csv", bytearray(b"country_id,frp\nX,1\n"))], "path string, content binary")
    assert _columns_beside_lines(ff.parse_detections(files)) == [{"path", "__places", "__line"}]
    cells = _columns_beside_lines(file_cells(files, "path"))
    assert len(cells) == 2 and not any("records" in columns for columns in cells)


def test_daily_counts_of_a_long_file(spark):
    lines = [f"QAD,14.{i},101.5,330.1,0.4,0.4,2025-03-0{1 + i % 2},600,N,VIIRS,n,2.0NRT,300.5,0.5,D" for i in range(30_000)]
    content = bytearray("\r\n".join([",".join(COLS), *lines]).encode())
    row = ("incoming/run=1/VIIRS_SNPP_NRT/QAD/2025-03-02.csv", dt.datetime(2025, 3, 3), content)
    work = tempfile.mkdtemp()
    spark.createDataFrame([row], feed_ingest.FEED_SCHEMA).write.parquet(f"{work}/incoming")
    feed_ingest.start_feed_ingest(spark, f"{work}/incoming", f"{work}/target", f"{work}/checkpoint").awaitTermination()
    counts = {tuple(r) for r in feed_ingest.daily_counts(spark, f"{work}/target").collect()}
    assert counts == {("QAD", dt.date(2025, 3, day), 15_000, 7_500.0) for day in (1, 2)}
