"""Fetching many URLs in parallel into a payload table.

A manifest of URLs is repartitioned so requests spread over tasks, and each
task fetches its URLs with ``mapInPandas``, one result row per URL: status,
content or error.  A failed request never stops the batch.  The fetch
function can be replaced (for example in tests, or to add retries or
authentication); the default one reads ``http``, ``https`` and ``file`` URLs.
Secrets such as API keys are added inside the task from an environment
variable, so they never appear in tables, plans or error text.
"""

from __future__ import annotations

import os
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from envpanel.functions.urls import url_file_name
from envpanel.session import ship_package

Fetcher = Callable[[str], bytes]


def default_fetch(url: str, timeout: float = 30.0) -> bytes:
    """Read a URL (http, https or file) and return its bytes; raises on failure."""
    if not url.split(":", 1)[0].lower() in ("http", "https", "file"):
        raise ValueError("unsupported URL scheme")
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.read()


def fetch_urls(
    manifest: DataFrame, url_col: str = "url", fetch: Fetcher | None = None, tasks: int | None = None,
    secret_env: str | None = None, secret_token: str = "{key}",
) -> DataFrame:
    """One row per manifest row: the manifest columns plus file_name, status, n_bytes, content, error.

    ``status`` is ``ok`` or ``error``.  When ``secret_env`` is given, the
    token ``secret_token`` in each URL is replaced inside the task by that
    environment variable's value; stored URLs and errors keep the token.
    """
    fetcher = fetch or default_fetch
    extra = [
        StructField("file_name", StringType()), StructField("status", StringType()),
        StructField("n_bytes", LongType()), StructField("content", BinaryType()), StructField("error", StringType()),
    ]
    schema = StructType(list(manifest.schema.fields) + extra)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        secret = os.environ.get(secret_env, "") if secret_env else ""
        # One file at a time, so that a task never holds the bodies of a whole batch.
        for pdf in (batch.iloc[[i]] for batch in batches for i in range(len(batch))):
            names, statuses, sizes, contents, errors = [], [], [], [], []
            for url in pdf[url_col]:
                names.append(None if url is None else url.split("?", 1)[0].split("#", 1)[0].rsplit("/", 1)[-1])
                try:
                    if url is None:
                        raise ValueError("missing URL")
                    real = url.replace(secret_token, secret) if secret_env else url
                    body = fetcher(real)
                    statuses.append("ok")
                    sizes.append(len(body))
                    contents.append(body)
                    errors.append(None)
                except Exception as exc:
                    text = f"{type(exc).__name__}: {exc}"
                    if secret:
                        text = text.replace(secret, secret_token)
                    statuses.append("error")
                    sizes.append(None)
                    contents.append(None)
                    errors.append(text)
            out = pdf.copy()
            out["file_name"] = names
            out["status"] = statuses
            out["n_bytes"] = pd.array(sizes, dtype="Int64")
            out["content"] = contents
            out["error"] = errors
            yield out

    ship_package(manifest.sparkSession)
    spread = manifest.repartition(tasks) if tasks else manifest
    return spread.mapInPandas(run, schema)


def answered_urls(manifest: DataFrame, answers: DataFrame, url_col: str = "url") -> DataFrame:
    """Like ``fetch_urls``, for answers that a crawler has stored as ``url``, ``http_status`` and ``content``.

    Fragments are no part of a request. Repeated answers count once. An
    address without an answer, or with a status other than 200, is an error.
    """
    stored = answers.dropDuplicates(["url"]).select(F.col("url").alias("__url"), "http_status", F.col("content").alias("__content"))
    asked = manifest.withColumn("__asked", F.substring_index(url_col, "#", 1))
    found = asked.join(stored, F.col("__asked") == F.col("__url"), "left")
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    status = F.concat(F.lit("HTTP status "), F.col("http_status"))
    return found.select(
        *manifest.columns,
        url_file_name(F.col(url_col)).alias("file_name"),
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, F.octet_length("__content")).cast("long").alias("n_bytes"),
        F.when(ok, F.col("__content")).alias("content"),
        F.when(~ok, F.coalesce(status, F.lit("no answer"))).alias("error"),
    )


def feed_requests(days: DataFrame, url_template: str) -> DataFrame:
    """URLs for (product, country_id, partition_date) requests from a template.

    The template uses ``{product}``, ``{country}`` and ``{date}``; any other
    token (such as ``{key}``) is left for the fetch task to fill in.
    """
    url = F.lit(url_template)
    url = F.replace(url, F.lit("{product}"), F.col("product"))
    url = F.replace(url, F.lit("{country}"), F.col("country_id"))
    url = F.replace(url, F.lit("{date}"), F.date_format("partition_date", "yyyy-MM-dd"))
    return days.select("product", "country_id", "partition_date", url.alias("url"))
