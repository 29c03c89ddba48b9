"""Air quality: typed station readings, coverage, and the hotspot comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.functions.columns import blank_to_null, short_date, strict_float
from envpanel.operators.decompose import seasonal_decompose
from envpanel.operators.stats import lagged_correlation, to_long
from envpanel.operators.tables import require
from envpanel.operators.timeseries import densify
from envpanel.plans import fire
from envpanel.session import read_table
from envpanel.sources.profiles import publish_view

POLLUTANTS = ["pm25", "pm10", "o3", "no2", "so2", "co"]
# The station that serves the study province.
STUDY_STATION = "AQ-MSR-01"


def build_air_quality_clean(raw: DataFrame) -> DataFrame:
    """Short dates parsed; padded or blank pollutant cells as numbers or NULL."""
    return raw.select(
        "station", short_date(F.col("date")).alias("date"),
        *[strict_float(blank_to_null(F.col(p)), p).alias(p) for p in POLLUTANTS],
    )


def air_quality_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed daily pollutant readings per station, published as ``air_quality_clean``."""
    df = build_air_quality_clean(read_table(spark, base, "air_quality_daily"))
    return publish_view(df, "air_quality_clean")


def air_quality_station_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per station: span, missing days, days without PM2.5 and repeated rows."""
    raw = read_table(spark, base, "air_quality_daily")
    typed = raw.select("station", short_date(F.col("date")).alias("d"), blank_to_null(F.col("pm25")).alias("pm25"))
    per_day = typed.groupBy("station", "d").agg(F.count("pm25").alias("__has"))
    days = per_day.groupBy("station").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("__has") == 0).alias("pm25_missing_days"),
    )
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__c"))
    repeats = copies.groupBy("station").agg(F.sum(F.col("__c") - 1).alias("repeated_rows"))
    out = days.join(repeats, "station")
    return out.select(
        "station", "first_date", "last_date", "n_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long").alias("missing_days"),
        F.col("pm25_missing_days").cast("long"), F.col("repeated_rows").cast("long"),
    )


def build_hotspots_vs_air_quality(raw_fire: DataFrame, boundaries: DataFrame, raw_air: DataFrame) -> DataFrame:
    """Daily study-province hotspot counts beside the station's PM2.5, no missing days."""
    counts = fire.build_daily_province_hotspots(fire.build_province_hotspots(raw_fire, boundaries))
    air = build_air_quality_clean(raw_air).where(
        (F.col("station") == STUDY_STATION) & (F.col("date") >= F.lit(fire.STUDY_START))
        & (F.col("date") < F.lit(fire.STUDY_END))
    )
    pm = air.select("date", "pm25").distinct().groupBy("date").agg(
        F.count_distinct("pm25").alias("__n"), F.max("pm25").alias("pm25")
    )
    pm = require(pm, F.col("__n") > 1, "a day has conflicting pm25 values").drop("__n")
    both = counts.select("date", "count_hotspots").join(pm, "date", "full")
    both = both.withColumn("__series", F.lit(0))
    dense = densify(both, ["__series"], "date", 1)
    return dense.select(
        "date",
        F.coalesce("count_hotspots", F.lit(0)).cast("long").alias("count_hotspots"),
        F.coalesce("pm25", F.lit(0).cast("float")).alias("pm25"),
    )


def hotspots_vs_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Daily study-province hotspot counts beside the province station's PM2.5, no missing days."""
    return build_hotspots_vs_air_quality(
        read_table(spark, base, "fire_detections_raw"), read_table(spark, base, "province_boundaries"),
        read_table(spark, base, "air_quality_daily"),
    )


def hotspot_trend_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """Additive weekly-cycle decomposition of the daily hotspot and PM2.5 series."""
    daily = hotspots_vs_air_quality(spark, base)
    long = to_long(daily, ["date"], ["count_hotspots", "pm25"])
    out = seasonal_decompose(long, ["variable"], "date", "value", 7, check_gaps=False)
    return out.select("variable", "date", "observed", "trend", "seasonal", "resid", "status")


def hotspot_air_quality_correlation(spark: SparkSession, base: str, max_lag: int = 7) -> DataFrame:
    """r of daily hotspot counts against PM2.5 on the same and the next ``max_lag`` days."""
    daily = hotspots_vs_air_quality(spark, base).withColumn("__series", F.lit(0))
    out = lagged_correlation(daily, ["__series"], "date", "count_hotspots", "pm25", max_lag)
    return out.select(F.col("lag").cast("int").alias("lag"), "r", "n")


def station_monthly_pm25(spark: SparkSession, base: str) -> DataFrame:
    """Per station and calendar month: rows, days with PM2.5, mean and maximum PM2.5."""
    clean = build_air_quality_clean(read_table(spark, base, "air_quality_daily"))
    month = F.trunc("date", "month")
    return clean.groupBy("station", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("pm25").isNotNull(), F.col("date"))).alias("pm25_days"),
        F.avg(F.col("pm25").cast("double")).alias("mean_pm25"),
        F.max(F.col("pm25").cast("double")).alias("max_pm25"),
    )


def build_haze_episodes(clean: DataFrame, above: float = 150.0) -> DataFrame:
    """Unbroken runs of days on which a station's highest PM2.5 is above a limit.

    In a run of consecutive days, the date less the day's number is the same.
    """
    days = clean.groupBy("station", "date").agg(F.max("pm25").alias("pm25")).where(F.col("pm25") > above)
    number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", number))
    return runs.groupBy("station", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days"),
        F.max("pm25").alias("max_pm25"), F.avg("pm25").alias("mean_pm25"),
    ).drop("run")


def haze_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Per station, every unbroken run of days with unhealthy PM2.5, with its length and peak."""
    return build_haze_episodes(build_air_quality_clean(read_table(spark, base, "air_quality_daily")))
