"""Portal jobs: CSV links listed on fetched pages, the files behind them, and their cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.session import read_table
from envpanel.sources.csv_cells import file_cells
from envpanel.sources.fetch import Fetcher, answered_urls, fetch_urls
from envpanel.sources.lasting_tables import replace_table
from envpanel.sources.portal import csv_links


def portal_csv_links(spark: SparkSession, base: str) -> DataFrame:
    """Absolute addresses and file names of the CSV links on every fetched page."""
    return csv_links(read_table(spark, base, "portal_pages"))


def download_links(links: DataFrame, fetch: Fetcher | None = None, tasks: int | None = None) -> DataFrame:
    """Fetch every distinct linked URL once; one row per URL with status, content or error."""
    manifest = links.select(F.col("link_url").alias("url")).distinct()
    return fetch_urls(manifest, "url", fetch=fetch, tasks=tasks)


def linked_file_download(spark: SparkSession, base: str) -> DataFrame:
    """Answers of all CSV files linked from the portal pages, written as the table ``linked_files``."""
    links = portal_csv_links(spark, base).select("link_url").distinct()
    answered = answered_urls(links, read_table(spark, base, "portal_files"), "link_url")
    return replace_table(answered, "linked_files")[0]


def linked_file_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of every linked CSV file, whatever its columns and charset, written as the table ``linked_cells``."""
    files = linked_file_download(spark, base).where("status = 'ok'")
    return replace_table(file_cells(files, "link_url"), "linked_cells")[0]
