"""Download links listed on fetched portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.functions.urls import anchor_hrefs, resolve_reference, url_file_name


def csv_links(pages: DataFrame, suffix: str = ".csv") -> DataFrame:
    """One row per ``<a href>`` ending in ``suffix`` (case-sensitive), in page order.

    Links are numbered per page from 1, resolved against the page URL, and
    carry the file name of the resolved path.  Pages without HTML give no rows.
    """
    hrefs = pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", F.filter(anchor_hrefs(F.col("html")), lambda h: F.endswith(h, F.lit(suffix))).alias("__h")
    )
    links = hrefs.select("page_id", "url", F.posexplode("__h").alias("__pos", "href"))
    resolved = resolve_reference(F.col("url"), F.col("href"))
    return links.select(
        "page_id", (F.col("__pos") + 1).cast("int").alias("link_no"), "href",
        resolved.alias("link_url"),
    ).withColumn("file_name", url_file_name(F.col("link_url")))
