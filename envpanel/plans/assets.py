"""Asset refresh and table profiles.

``refresh_assets`` rebuilds every raw table and clean view in dependency
order: land the delivered CSV files and the fetched feed files as raw
tables of the session's catalog, then publish the located and clean views on
top of them, counting the rows of each.  A failing asset stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.operators.tables import multiset_changes
from envpanel.plans.air_quality import build_air_quality_clean
from envpanel.plans.climate import (
    build_climate_clean, build_climate_located, build_disease_clean, build_disease_located,
)
from envpanel.plans.feeds import land_fire_raw
from envpanel.plans.fire import build_fire_clean
from envpanel.session import read_table, scratch_path, write_and_read
from envpanel.sources.csv_landing import land_csv
from envpanel.sources.profiles import forced_count, preview, profile, publish_view

# Tables of the workload, in the order they are profiled.
WORKLOAD_TABLES = [
    "admin_areas", "climate_daily", "disease_weekly", "air_quality_daily",
    "fire_detections_raw", "fire_feed_files", "province_boundaries", "portal_pages",
]


def land_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Land one delivered CSV folder as the raw table ``name`` (replacing it)."""
    landed, _ = land_csv(spark, folder, name)
    return landed


def land_delivery_with_changes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Land a delivery as the table ``name`` and report how many rows it added and removed.

    One row: ``table_name``, ``rows_before`` (0 if there was no table),
    ``rows_after``, ``added`` and ``removed``. Repeated rows count as often as
    they occur.
    """
    landed, report = land_csv(spark, folder, name)
    before = landed.limit(0) if report["before"] is None else report["before"]
    return multiset_changes(before, landed).select(F.lit(name).alias("table_name"), "*")


def refresh_assets(spark: SparkSession, deliveries: dict[str, str], feed_files: DataFrame) -> DataFrame:
    """Rebuild raw tables and views in dependency order; one (asset, row_count) row each.

    ``deliveries`` maps ``location``, ``climate``, ``disease`` and
    ``air_quality`` to folders of delivered CSV files.
    """
    counts: list[tuple[str, int]] = []
    raw = {}
    for key in ("location", "climate", "disease", "air_quality"):
        landed, report = land_csv(spark, deliveries[key], f"{key}_raw")
        raw[key] = landed
        counts.append((f"{key}_raw", int(report["rows"])))
    fire_raw, report = land_fire_raw(spark, feed_files, scratch_path(spark, "fire_landing"))
    counts.append(("fire_raw", int(report["rows"])))
    views = [
        ("climate_located_view", build_climate_located(raw["climate"], raw["location"])),
        ("climate_clean", build_climate_clean(raw["climate"], raw["location"])),
        ("disease_located_view", build_disease_located(raw["disease"], raw["location"])),
        ("disease_clean", build_disease_clean(raw["disease"], raw["location"])),
        ("air_quality_clean", build_air_quality_clean(raw["air_quality"])),
        ("fire_clean", build_fire_clean(fire_raw)),
    ]
    for name, df in views:
        counts.append((name, forced_count(publish_view(df, name))))
    return spark.createDataFrame(counts, "asset string, row_count bigint")


def table_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profile every workload table; ten-row previews are written beside the profile."""
    out = scratch_path(spark, "table_profiles")
    parts = []
    for name in WORKLOAD_TABLES:
        df = read_table(spark, base, name)
        preview(df).write.mode("overwrite").json(f"{out}/preview/{name}")
        parts.append(profile(df, name))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return write_and_read(result.withColumn("ordinal", F.col("ordinal").cast("int")), f"{out}/profile")
