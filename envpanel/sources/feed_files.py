"""Daily fire-feed files: decoding, header recovery, status, selection and parsing.

A feed file is one row ``(path, modified_at, content)``.  Everything here is
column expressions over that row, so files are decoded and split in
parallel, one task per batch of files:

* the byte-order mark picks UTF-16LE, UTF-16BE or UTF-8; other bytes are read
  as UTF-8 with each invalid sequence replaced by U+FFFD;
* the header starts at the first ``country_id``; junk before it is dropped;
* lines end in LF or CRLF and empty lines are not rows;
* cells are taken by header name, so a reordered header still lands each
  value in its column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from envpanel.functions.calendar import day_range, first_iso_date

# Header marker of a detection file and its fifteen columns, in feed order.
HEADER_MARKER = "country_id"
DETECTION_COLUMNS = [
    "country_id", "latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_ti5", "frp", "daynight",
]
# One cell of a line, after its comma; quotes inside a quoted cell are doubled.
CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# What an archived payload belongs to.
ARCHIVE_KEYS = ["product", "country_id", "partition_date"]

# First day the feed is requested for, and the feed's clock: a day is due
# once Asia/Manila (UTC+8, no daylight saving) reaches noon of the next day.
FEED_START = dt.date(2025, 2, 1)
FEED_UTC_OFFSET_HOURS = 8
FEED_DUE_HOUR = 12


def decode_payload(content: Column, fallback: str | None = None) -> Column:
    """Bytes to text: a byte-order mark picks UTF-16 or UTF-8, and without one UTF-8 is taken.

    Bytes that are not valid UTF-8 are read in the charset ``fallback``; without
    one, each invalid sequence is replaced.
    """
    text = content.cast("string")
    unmarked = F.make_valid_utf8(text)
    if fallback is not None:
        unmarked = F.when(F.is_valid_utf8(text), text).otherwise(F.decode(content, fallback))
    head2 = F.substring(content, 1, 2)
    head3 = F.substring(content, 1, 3)
    rest2 = F.substring(content, 3, 2147483647)
    rest3 = F.substring(content, 4, 2147483647)
    return (
        F.when(head2 == F.unhex(F.lit("FFFE")), F.decode(rest2, "UTF-16LE"))
        .when(head2 == F.unhex(F.lit("FEFF")), F.decode(rest2, "UTF-16BE"))
        .when(head3 == F.unhex(F.lit("EFBBBF")), F.make_valid_utf8(rest3.cast("string")))
        .otherwise(unmarked)
    )


def path_segment(path: Column, index: int) -> Column:
    """The ``index``-th (1-based) '/'-separated segment of a path."""
    return F.element_at(F.split(path, "/"), index)


def with_text(files: DataFrame) -> DataFrame:
    """Adds ``__text`` (from the header on, NULL without one) and ``__lines``."""
    text = decode_payload(F.col("content"))
    at = F.instr(text, HEADER_MARKER)
    body = F.when(at > 0, F.substring(text, at, 2147483647))
    lines = F.split(body, "\r?\n")
    return files.withColumn("__text", body).withColumn("__lines", lines)


def file_status(files: DataFrame) -> DataFrame:
    """Per file: ``ok`` or ``no_header``, data rows after the header, path date."""
    t = with_text(files)
    data = F.filter(F.slice(F.col("__lines"), 2, F.greatest(F.size(F.col("__lines")), F.lit(1))), lambda l: l != F.lit(""))
    return t.select(
        "path",
        F.when(F.col("__text").isNull(), F.lit("no_header")).otherwise(F.lit("ok")).alias("status"),
        F.coalesce(F.size(data), F.lit(0)).cast("long").alias("n_rows"),
        first_iso_date(F.col("path")).alias("measurement_date"),
    ).withColumn("n_rows", F.when(F.col("status") == "ok", F.col("n_rows")).otherwise(F.lit(0).cast("long")))


def with_partition(files: DataFrame) -> DataFrame:
    """Adds product, feed country and partition date parsed from the path."""
    return (
        files.withColumn("product", path_segment(F.col("path"), 3))
        .withColumn("feed_country", path_segment(F.col("path"), 4))
        .withColumn("partition_date", first_iso_date(F.col("path")))
    )


def latest_per_partition(files: DataFrame) -> DataFrame:
    """The files a landing uses: the newest fetch of each dated partition, plus every undated file.

    The choice is made on (path, modified_at) alone, so only that small
    projection is shuffled; the payload rows are then kept with a semi join.
    """
    meta = with_partition(files.select("path", "modified_at"))
    dated = meta.where(F.col("partition_date").isNotNull())
    chosen = dated.groupBy("product", "feed_country", "partition_date").agg(
        F.max_by("path", F.struct("modified_at", "path")).alias("path")
    ).select("path")
    undated = meta.where(F.col("partition_date").isNull()).select("path")
    keep = chosen.unionByName(undated)
    return files.join(keep, "path", "left_semi")


def split_cells(line: Column) -> Column:
    """All cells of a CSV line, however many; text after a closing quote is ignored."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1))
    inner = lambda c: F.replace(F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))
    unquoted = F.transform(cells, lambda c: F.when(F.startswith(c, F.lit('"')), inner(c)).otherwise(c))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ","))


def parse_detections(files: DataFrame) -> DataFrame:
    """One raw text row per data line of each file with a header.

    Quoted cells may hold commas, and header names may be quoted. Cells are
    picked by header name; a missing column is NULL and an empty cell is NULL.
    """
    t = with_text(files).where(F.col("__text").isNotNull())
    # The text starts at the first name, so a quote before it is gone and the one after it is left.
    names = F.transform(split_cells(F.col("__lines")[0]), lambda c: F.btrim(c, F.lit('"')))
    places = F.array(*(F.array_position(names, F.lit(name)).cast("int") - 1 for name in DETECTION_COLUMNS))
    # The header is read before the lines are told apart, or each of them would carry the whole file along.
    t = t.select("path", "__lines", places.alias("__places"))
    data = F.slice(F.col("__lines"), 2, F.greatest(F.size(F.col("__lines")), F.lit(1)))
    t = t.select("path", "__places", F.explode(data).alias("__line")).where(F.col("__line") != "")
    t = t.withColumn("__cells", split_cells(F.col("__line")))
    picks = [
        F.nullif(F.get("__cells", F.col("__places")[i]), F.lit("")).alias(name) for i, name in enumerate(DETECTION_COLUMNS)
    ]
    return t.select(
        *picks, first_iso_date(F.col("path")).alias("measurement_date"), F.col("path").alias("source_file")
    )


def land_detections(files: DataFrame) -> DataFrame:
    """Raw detection rows from the newest fetch per partition and every undated file."""
    return parse_detections(latest_per_partition(files))


def archive_listing(files: DataFrame) -> DataFrame:
    """One row per dated partition: the chosen fetch and how many fetches it had."""
    meta = with_partition(files.select("path", "modified_at", F.length("content").cast("long").alias("n_bytes")))
    dated = meta.where(F.col("partition_date").isNotNull())
    best = F.max_by(F.struct("path", "modified_at", "n_bytes"), F.struct("modified_at", "path"))
    out = dated.groupBy("product", "feed_country", "partition_date").agg(
        best.alias("__c"), F.count(F.lit(1)).alias("n_fetches")
    )
    return out.select(
        "product", F.col("feed_country").alias("country_id"), "partition_date",
        F.col("__c.path").alias("path"), F.col("__c.modified_at").alias("modified_at"),
        F.col("__c.n_bytes").alias("n_bytes"), "n_fetches",
    )


def write_archive(files: DataFrame, path: str) -> None:
    """Write the chosen payload of each product, country and day that the archive lacks or has an older fetch of.

    Dynamic partition overwrite replaces only those; all else in the archive
    is left as it is.
    """
    listing = archive_listing(files)
    try:
        stored = read_archive(files, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        known = stored.select(*ARCHIVE_KEYS, F.struct("modified_at", "path").alias("__known"))
        newer = F.col("__known").isNull() | (F.struct("modified_at", "path") > F.col("__known"))
        listing = listing.join(known, ARCHIVE_KEYS, "left").where(newer).drop("__known")
    payloads = files.select("path", "content").join(listing, "path")
    (payloads.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*ARCHIVE_KEYS).parquet(path))


def read_archive(files: DataFrame, path: str) -> DataFrame:
    """The archive at ``path`` of feed files such as ``files``, whose column types it shares."""
    schema = archive_listing(files).schema.fields + [files.schema["content"]]
    return files.sparkSession.read.schema(StructType(schema)).parquet(path)


def partition_calendar(files: DataFrame, start: dt.date = FEED_START) -> DataFrame:
    """Every due day per (product, country) since ``start``, with landed files counted."""
    meta = with_partition(files.select("path", "modified_at"))
    as_of = files.agg(F.max("modified_at").alias("__as_of"))
    local_noon_shift = F.expr(f"interval {FEED_UTC_OFFSET_HOURS - FEED_DUE_HOUR} hours")
    last_due = F.date_sub(F.to_date(F.col("__as_of") + local_noon_shift), 1)
    dated = meta.where(F.col("partition_date").isNotNull())
    pairs = dated.select("product", "feed_country").distinct().withColumn("__k", F.lit(1))
    span = as_of.select(last_due.alias("__last"), F.lit(1).alias("__k"))
    grid = pairs.join(F.broadcast(span), "__k").select(
        "product", "feed_country",
        F.explode(day_range(F.lit(start), F.col("__last"))).alias("partition_date"),
    )
    counts = dated.groupBy("product", "feed_country", "partition_date").agg(F.count(F.lit(1)).alias("n_files"))
    out = grid.join(counts, ["product", "feed_country", "partition_date"], "left")
    n = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    return out.select(
        "product", F.col("feed_country").alias("country_id"), "partition_date",
        (n > 0).alias("landed"), n.alias("n_files"),
    )
