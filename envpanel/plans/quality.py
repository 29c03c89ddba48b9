"""Data-quality jobs over the raw climate and disease deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.columns import whole_number
from envpanel.plans.climate import CLIMATE_MEASURES, STUDY_END, STUDY_START, daily_city_means
from envpanel.session import read_table

CLIMATE_VALUE_COLUMNS = ["date", "adm4_pcode", *CLIMATE_MEASURES]


def climate_redelivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Collapse climate rows equal in every column but uuid; keep the smallest uuid and count copies."""
    raw = read_table(spark, base, "climate_daily")
    out = raw.groupBy(*CLIMATE_VALUE_COLUMNS).agg(
        F.min("uuid").alias("uuid"), F.count(F.lit(1)).alias("n_copies")
    )
    return out.select("uuid", *CLIMATE_VALUE_COLUMNS, "n_copies")


def climate_area_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered level-4 code: rows, span, missing days, re-delivered rows, known or not."""
    raw = read_table(spark, base, "climate_daily")
    areas = read_table(spark, base, "admin_areas").select(F.col("adm4_pcode").alias("__known")).distinct()
    distinct_rows = raw.groupBy(*CLIMATE_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    per_code = distinct_rows.groupBy("adm4_pcode").agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.min(F.col("date").cast("date")).alias("first_date"),
        F.max(F.col("date").cast("date")).alias("last_date"),
        F.countDistinct("date").alias("n_days"),
    )
    out = per_code.join(areas, per_code["adm4_pcode"] == areas["__known"], "left")
    return out.select(
        "adm4_pcode", F.col("n_rows").cast("long"), "first_date", "last_date", F.col("n_days").cast("long"),
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long").alias("missing_days"),
        (F.col("n_rows") - F.col("__distinct")).cast("long").alias("redelivered_rows"),
        F.col("__known").isNotNull().alias("known"),
    )


def _unmatched(rows: DataFrame, code: str, dim_codes: DataFrame, source: str) -> DataFrame:
    counts = rows.groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
    known = dim_codes.select(F.col(code).alias("__k")).distinct()
    missing = counts.join(known, counts["code"] == known["__k"], "left_anti")
    fixed = known.select(F.col("__k").alias("suggested_code"))
    out = missing.join(fixed, F.upper(F.trim(missing["code"])) == fixed["suggested_code"], "left")
    return out.select(F.lit(source).alias("source"), "code", F.col("n_rows").cast("long"), "suggested_code")


def unmatched_location_codes(spark: SparkSession, base: str) -> DataFrame:
    """Climate and disease codes with no location row, counted, with a likely intended code."""
    areas = read_table(spark, base, "admin_areas")
    climate = _unmatched(read_table(spark, base, "climate_daily"), "adm4_pcode", areas, "climate")
    disease = _unmatched(read_table(spark, base, "disease_weekly"), "adm3_pcode", areas, "disease")
    return climate.unionByName(disease)


def disease_pivot_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """City-week-disease cells whose deduplicated totals disagree (NULL counts as a value)."""
    raw = read_table(spark, base, "disease_weekly")
    typed = raw.select(
        F.col("date").cast("date").alias("date"), "adm3_pcode", "disease_common_name",
        whole_number(F.col("case_total"), "case_total").alias("case_total"),
    )
    cells = typed.groupBy("date", "adm3_pcode", "disease_common_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("case_total")).alias("__nonnull"),
        F.max(F.col("case_total").isNull().cast("int")).alias("__has_null"),
    )
    n_values = (F.col("__nonnull") + F.col("__has_null")).cast("long")
    return cells.where(n_values > 1).select(
        "date", "adm3_pcode", "disease_common_name", n_values.alias("n_values"), F.col("n_rows").cast("long")
    )


def approx_city_climate_quartiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of daily city mean temperature; rank error within n / accuracy."""
    daily = daily_city_means(
        read_table(spark, base, "climate_daily"), read_table(spark, base, "admin_areas"), ["tave"],
        STUDY_START, STUDY_END,
    )
    rows = daily.where(F.col("tave").isNotNull())
    out = rows.groupBy("adm3_pcode").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("tave", [0.25, 0.5, 0.75], accuracy).alias("__q")
    )
    return out.select("adm3_pcode", "n", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"),
                      F.col("__q")[2].alias("q75"))
