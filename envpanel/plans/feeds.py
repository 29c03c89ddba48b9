"""Fire-feed jobs: file status, raw landing, daily archive and partition calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from envpanel.sources import feed_files as ff
from envpanel.session import read_table, scratch_path, write_and_read
from envpanel.sources.lasting_tables import replace_table


def fire_file_status(spark: SparkSession, base: str) -> DataFrame:
    """Per fetched file: header found, data rows and path date; written as a table."""
    files = read_table(spark, base, "fire_feed_files")
    return write_and_read(ff.file_status(files), scratch_path(spark, "fire_file_status"))


def land_fire_raw(spark: SparkSession, files: DataFrame, out: str) -> tuple[DataFrame, dict]:
    """Replace the table ``fire_raw`` by the detections of the files a landing uses.

    Writes the status of every file to ``out/file_status`` first, fails when
    no used file has a header, then replaces the table and returns it with a
    report of row and file counts.
    """
    used = ff.latest_per_partition(files)
    status = write_and_read(ff.file_status(used), f"{out}/file_status")
    good = status.where(F.col("status") == "ok").limit(1).count()
    if good == 0:
        raise ValueError("no usable feed file: every file lacks a CSV header")
    obs = Observation("fire_raw")
    rows = ff.parse_detections(used).observe(obs, F.count(F.lit(1)).alias("rows"))
    landed, _ = replace_table(rows, "fire_raw")
    report = {"rows": obs.get["rows"], "skipped": status.where(F.col("status") != "ok").select("path")}
    return landed, report


def fire_raw_landing(spark: SparkSession, base: str) -> DataFrame:
    """Raw detection rows parsed from the newest fetch of each partition and all undated files."""
    landed, _ = land_fire_raw(spark, read_table(spark, base, "fire_feed_files"), scratch_path(spark, "fire_landing"))
    return landed


def fire_daily_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the chosen payload per product, country and day; list what was kept."""
    files = read_table(spark, base, "fire_feed_files")
    path = scratch_path(spark, "fire_archive")
    ff.write_archive(files, path)
    archived = ff.read_archive(files, path)
    return archived.select("product", "country_id", "partition_date", "path", "modified_at", "n_bytes", "n_fetches")


def fire_partition_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every due day per product and country since the feed start, landed or missing."""
    return ff.partition_calendar(read_table(spark, base, "fire_feed_files"))
