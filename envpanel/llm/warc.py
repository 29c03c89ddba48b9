"""Web archives: writing pages, normalising whole-file gzip streams, and reading records by offset.

Spark's text writer makes each archive one gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and returns an offset index, with which any
record can be read alone.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm.arrow import prepare_workers
from envpanel.session import write_and_read

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
CHUNK_BYTES = 1 << 20
#: Compressed bytes that a task reads back.
TASK_BYTES = 32 << 20
#: Window setting with which zlib reads and writes the gzip format.
GZIP = 31
END = b"\r\n\r\n"
INDEX = "archive string, offset long, length long, record_id string"


def _record_id(page) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _utc_now() -> Column:
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def page_records(pages: DataFrame, fetched: Column | None = None) -> DataFrame:
    """One WARC record, as text, for each row of ``page_id``, ``url`` and ``html``.

    ``fetched`` says when each page was fetched, as UTC text like
    ``2025-01-31T12:00:00Z``; where it is missing, the time of writing stands.

    NULL pages have an empty payload; a NULL id is written as an empty one. Of pages with equal payloads of
    ``LEAST_SHARED_BYTES`` or more, the one with the largest id is a response
    and the others revisit it: they keep the HTTP head with the payload's
    length, and its digest, but not the payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"), html.alias("html"),
        (_utc_now() if fetched is None else F.coalesce(fetched, _utc_now())).alias("date"),
    )
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8"))).withColumn("size", F.octet_length("html"))
    shared = (
        rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("page_id") < F.col("original")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        _record_id(F.col("original")), F.lit("\r\n"),
    )
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), "date",
        F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"),
        F.when(revisit, refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"),
    )
    return rows.withColumn("block", block).select(F.concat(head, "block", F.lit("\r\n\r")).alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as archives of one gzip stream each; the line end closes each record."""
    records.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _open(archive: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", archive))


def _inflated(stream) -> Iterator[bytes]:
    """Content of a gzip file of one or more members, in pieces."""
    member = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK_BYTES):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(GZIP)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and full bytes of each record of an inflated archive."""
    held = bytearray()
    for piece in chain(pieces, [b""]):
        held += piece
        while (head := held.find(END)) >= 0:
            fields = _fields(bytes(held[:head]))
            size = head + len(END) + int(fields["content-length"]) + len(END)
            if len(held) < size:
                break
            yield fields, bytes(held[:size])
            del held[:size]
    if held.strip():
        raise ValueError(f"an archive ends within a record, {len(held)} bytes after the last whole one")


def _rewrite(archive: str, folder: str) -> pd.DataFrame:
    """Copy an archive with one gzip member for each record; the members' places."""
    source, path = _open(archive)
    target, out = _open(f"{folder}/{uuid.uuid4().hex}.warc.gz")
    places, offset = [], 0
    with source.open_input_stream(path, compression=None) as stream, target.open_output_stream(out, compression=None) as copy:
        for fields, record in _records(_inflated(stream)):
            member = zlib.compressobj(wbits=GZIP)
            data = member.compress(record) + member.flush()
            copy.write(data)
            places.append((f"{folder}/{out.rpartition('/')[2]}", offset, len(data), fields.get("warc-record-id")))
            offset += len(data)
    return pd.DataFrame(places, columns=["archive", "offset", "length", "record_id"])


def normalise_archives(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Rewrite the gzip archives in ``path`` into ``out`` and return the offset index, stored in ``out/index``.

    Each task streams one archive after another and holds one record at a
    time. A repeated task writes files of new names; the index names only those
    of the attempt that counted.
    """
    prepare_workers(spark)
    files, folder = f"{out}/records", f"{out}/index"
    target, place = _open(files)
    target.create_dir(place, recursive=True)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                yield _rewrite(archive, files)

    return write_and_read(archives.mapInPandas(rewrite, INDEX), folder)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records at the places that ``index`` lists, each inflated alone.

    Gives ``record_id``, ``record_type``, ``refers_to``, ``payload_digest`` as
    the header states it, ``payload_bytes`` of the full payload also for
    revisits, and the stored ``payload``, which is empty for those.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES + 1)
    spread = index.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file, rows, size = None, None, [], 0
        for batch in batches:
            for place in batch.itertuples():
                if place.archive != name:
                    source, path = _open(place.archive)
                    name, file = place.archive, source.open_input_file(path)
                file.seek(place.offset)
                fields, record = next(_records(_inflated(BytesIO(file.read(place.length)))))
                http, _, payload = record[record.index(END) + len(END) : -len(END)].partition(END)
                length = int(_fields(http)["content-length"])
                columns = ("warc-record-id", "warc-type", "warc-refers-to", "warc-payload-digest")
                rows.append((*map(fields.get, columns), length, payload))
                size += len(payload)
                if size > CHUNK_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    schema = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    names = [field.split()[0] for field in schema.split(", ")]
    return spread.mapInPandas(read, schema)
