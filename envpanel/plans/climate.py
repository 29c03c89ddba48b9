"""Climate and disease study: located and typed views, daily and weekly panels.

The chain is one logical plan per output: the location dimension is joined
to each fact (broadcast when small), measurements are typed and zero-filled,
copies are removed, daily and weekly buckets are aggregated with partial
(map-side) aggregation and missing periods are inserted from a per-city
calendar.  The weekly panel is written once as a table and the modelling
jobs read it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.calendar import week_ending_monday
from envpanel.functions.columns import strict_date, strict_float, whole_number, zero_fill
from envpanel.operators.tables import dimension_join, null_safe_left_join, pivot_checked
from envpanel.operators.timeseries import densify, first_non_null
from envpanel.session import read_table, scratch_path, write_and_read
from envpanel.sources.profiles import publish_view

# Location levels in the order the clean views list them.
LOCATION_COLUMNS = [
    "adm1_en", "adm1_pcode", "adm2_en", "adm2_pcode",
    "adm3_en", "adm3_pcode", "adm4_en", "adm4_pcode",
]
CITY_LOCATION_COLUMNS = LOCATION_COLUMNS[:6]

# The nine daily climate measurements, in delivery order.
CLIMATE_MEASURES = [
    "tave", "tmin", "tmax", "heat_index", "pr", "wind_speed", "rh", "solar_rad", "uv_rad",
]

# Disease labels as delivered (upper case, one misspelt) and their panel columns.
DISEASE_COLUMNS = [
    ("ACUTE BLOODY DIARRHEA", "diarrhea_cases"),
    ("CHIKUNGUYA VIRAL DISEASE", "chikungunya_cases"),
    ("CHOLERA", "cholera_cases"),
    ("DENGUE FEVER", "dengue_cases"),
    ("HEPATITIS A", "hepa_a_cases"),
    ("LEPTOSPIROSIS", "lepto_cases"),
    ("RABIES", "rabies_cases"),
    ("ROTAVIRAL ENTERITIS", "rotavirus_cases"),
    ("TYPHOID FEVER", "typhoid_cases"),
]
DISEASE_NAMES = [c for _, c in DISEASE_COLUMNS]

# Study window: three years, half-open, and the partial closing week it leaves.
STUDY_START = dt.date(2020, 1, 1)
STUDY_END = dt.date(2022, 12, 31)
DROPPED_WEEK = dt.date(2023, 1, 2)


# ---------------------------------------------------------------- located views

def build_climate_located(climate: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw climate rows with the four administrative levels, still as text."""
    return dimension_join(
        climate, areas, "adm4_pcode", LOCATION_COLUMNS, ["uuid", "date"], CLIMATE_MEASURES
    )


def build_disease_located(disease: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw disease rows with three levels, fanned out over the city's areas."""
    return dimension_join(
        disease, areas, "adm3_pcode", CITY_LOCATION_COLUMNS, ["uuid", "date"],
        ["disease_icd10_code", "disease_common_name", "case_total"],
    )


def build_climate_clean(climate: DataFrame, areas: DataFrame) -> DataFrame:
    """Typed daily climate with locations; missing measurements become 0."""
    located = build_climate_located(climate, areas)
    return located.select(
        "uuid",
        strict_date(F.col("date")).alias("date"),
        *LOCATION_COLUMNS,
        *[zero_fill(strict_float(F.col(m), m)).alias(m) for m in CLIMATE_MEASURES],
    )


def build_disease_clean(disease: DataFrame, areas: DataFrame) -> DataFrame:
    """Typed weekly case totals with locations; NULL totals are kept."""
    located = build_disease_located(disease, areas)
    return located.select(
        "uuid",
        strict_date(F.col("date")).alias("date"),
        *CITY_LOCATION_COLUMNS,
        "disease_icd10_code",
        "disease_common_name",
        whole_number(F.col("case_total"), "case_total").alias("case_total"),
    )


# ---------------------------------------------------------------- panels

def _study_rows(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.where(
        (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)) & F.col("adm3_pcode").isNotNull()
    )


def daily_city_means(
    climate: DataFrame, areas: DataFrame, measures: list[str], start: dt.date, end: dt.date
) -> DataFrame:
    """Per city and present day, the mean of each measure over the day's distinct area rows.

    The distinct step removes copies within each input partition before its
    shuffle, so even a row delivered millions of times crosses the network
    only once per partition; the daily mean then combines partially before
    its own, much smaller, shuffle.
    """
    clean = _study_rows(build_climate_clean(climate, areas), start, end)
    rows = clean.select("date", "adm3_en", "adm3_pcode", "adm4_en", "adm4_pcode", *measures)
    distinct = rows.distinct()
    return distinct.groupBy("adm3_pcode", "date").agg(
        F.min("adm3_en").alias("adm3_en"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m in measures],
    )


def _daily_city(
    climate: DataFrame, areas: DataFrame, measures: list[str], start: dt.date, end: dt.date
) -> DataFrame:
    """Daily city means with the missing days between a city's first and last day inserted."""
    daily = daily_city_means(climate, areas, measures, start, end)
    return densify(daily, ["adm3_pcode"], "date", 1).select("adm3_pcode", "date", "adm3_en", *measures)


def _weekly_city(daily: DataFrame, measures: list[str], sums: set[str], dropped: dt.date) -> DataFrame:
    """Weekly buckets of daily city values, empty weeks inserted.

    Days missing from ``daily`` would only add NULLs, which no weekly
    aggregate counts, so the daily gaps need not be filled first.  The daily
    table (one row per city and day) is partitioned by city once; the weekly
    aggregate and the gap filling then run without another exchange.
    """
    labelled = daily.repartition(F.col("adm3_pcode")).withColumn("week", week_ending_monday(F.col("date")))
    aggs = [first_non_null("adm3_en", "date").alias("adm3_en")]
    for m in measures:
        aggs.append((F.sum(m) if m in sums else F.avg(m)).alias(m))
    weekly = labelled.groupBy("adm3_pcode", "week").agg(*aggs).withColumnRenamed("week", "date")
    dense = densify(weekly, ["adm3_pcode"], "date", 7).where(F.col("date") != F.lit(dropped))
    return dense.select(
        "adm3_pcode", "date", "adm3_en",
        *[(F.coalesce(F.col(m), F.lit(0.0)) if m in sums else F.col(m)).alias(m) for m in measures],
    )


def build_daily_city_climate(
    climate: DataFrame, areas: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END
) -> DataFrame:
    """Per city and day, unweighted mean tave and pr over its areas, gaps inserted."""
    return _daily_city(climate, areas, ["tave", "pr"], start, end)


def build_weekly_city_climate(
    climate: DataFrame, areas: DataFrame, start: dt.date = STUDY_START,
    end: dt.date = STUDY_END, dropped: dt.date = DROPPED_WEEK,
) -> DataFrame:
    """Per city and week ending Monday: mean daily tave, summed daily pr."""
    daily = daily_city_means(climate, areas, ["tave", "pr"], start, end)
    return _weekly_city(daily, ["tave", "pr"], {"pr"}, dropped)


def build_weekly_city_climate_all_measures(
    climate: DataFrame, areas: DataFrame, start: dt.date = STUDY_START,
    end: dt.date = STUDY_END, dropped: dt.date = DROPPED_WEEK,
) -> DataFrame:
    """All nine measures per city and week; rainfall summed, the rest averaged."""
    daily = daily_city_means(climate, areas, CLIMATE_MEASURES, start, end)
    weekly = _weekly_city(daily, CLIMATE_MEASURES, {"pr"}, dropped)
    return weekly.select("adm3_pcode", "date", *CLIMATE_MEASURES)


def build_weekly_disease_wide(
    disease: DataFrame, areas: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END
) -> DataFrame:
    """One row per city and week with one case column per disease.

    The fan-out over level-4 areas only makes copies that the distinct step
    removes, so the join uses the distinct city rows of the dimension.
    """
    cities = areas.select(*CITY_LOCATION_COLUMNS).distinct()
    clean = build_disease_clean(disease, cities)
    rows = _study_rows(clean, start, end).select(
        "date", "adm3_en", "adm3_pcode", "disease_common_name", "case_total"
    ).distinct()
    return pivot_checked(
        rows, ["date", "adm3_en", "adm3_pcode"], "disease_common_name", "case_total",
        DISEASE_COLUMNS, "int",
    )


def build_weekly_panel(climate: DataFrame, disease: DataFrame, areas: DataFrame) -> DataFrame:
    """Weekly city climate beside the weekly case counts of nine diseases."""
    weekly = build_weekly_city_climate(climate, areas)
    wide = build_weekly_disease_wide(disease, areas)
    joined = null_safe_left_join(weekly, wide, ["date", "adm3_pcode", "adm3_en"])
    return joined.select("adm3_pcode", "date", "adm3_en", "tave", "pr", *DISEASE_NAMES)


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def climate_located(spark: SparkSession, base: str) -> DataFrame:
    """Raw climate rows with locations attached, published as ``climate_located_view``."""
    c, a = _inputs(spark, base, "climate_daily", "admin_areas")
    df = build_climate_located(c, a)
    return publish_view(df, "climate_located_view")


def climate_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed daily climate with locations, published as ``climate_clean``."""
    c, a = _inputs(spark, base, "climate_daily", "admin_areas")
    df = build_climate_clean(c, a)
    return publish_view(df, "climate_clean")


def disease_located(spark: SparkSession, base: str) -> DataFrame:
    """Raw disease rows with locations, published as ``disease_located_view``."""
    d, a = _inputs(spark, base, "disease_weekly", "admin_areas")
    df = build_disease_located(d, a)
    return publish_view(df, "disease_located_view")


def disease_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed weekly case totals with locations, published as ``disease_clean``."""
    d, a = _inputs(spark, base, "disease_weekly", "admin_areas")
    df = build_disease_clean(d, a)
    return publish_view(df, "disease_clean")


def daily_city_climate(spark: SparkSession, base: str) -> DataFrame:
    """Per city and day, mean temperature and rainfall over its areas, missing days inserted."""
    c, a = _inputs(spark, base, "climate_daily", "admin_areas")
    return build_daily_city_climate(c, a)


def weekly_city_climate(spark: SparkSession, base: str) -> DataFrame:
    """Per city and week ending Monday, mean daily temperature and summed rainfall, empty weeks kept."""
    c, a = _inputs(spark, base, "climate_daily", "admin_areas")
    return build_weekly_city_climate(c, a)


def weekly_city_climate_all_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per city and week ending Monday, all nine climate measures, rainfall summed and the rest averaged."""
    c, a = _inputs(spark, base, "climate_daily", "admin_areas")
    return build_weekly_city_climate_all_measures(c, a)


def weekly_disease_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per city and week with one case column per disease; fails on conflicting totals."""
    d, a = _inputs(spark, base, "disease_weekly", "admin_areas")
    return build_weekly_disease_wide(d, a)


def weekly_climate_disease_panel(spark: SparkSession, base: str) -> DataFrame:
    """Build the weekly panel, write it as a table and return the written table."""
    c, d, a = _inputs(spark, base, "climate_daily", "disease_weekly", "admin_areas")
    panel = build_weekly_panel(c, d, a)
    return write_and_read(panel, scratch_path(spark, "weekly_panel"))


def weekly_panel(spark: SparkSession, base: str, panel: DataFrame | None = None) -> DataFrame:
    """The stored panel that a job is given, or a new one."""
    return weekly_climate_disease_panel(spark, base) if panel is None else panel


def earliest_nonzero_cases(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The ``k`` earliest typed disease rows with a non-zero case total."""
    d, a = _inputs(spark, base, "disease_weekly", "admin_areas")
    clean = build_disease_clean(d, a)
    rows = clean.where(F.col("case_total").isNotNull() & (F.col("case_total") != 0))
    return rows.orderBy(
        F.col("date").asc_nulls_last(), F.col("adm3_pcode").asc_nulls_last(),
        F.col("disease_common_name").asc_nulls_last(), F.col("uuid").asc_nulls_last(),
    ).limit(k)
