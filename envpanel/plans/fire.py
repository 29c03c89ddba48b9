"""Fire detections: typed view, daytime points, province matching and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.calendar import day_range, first_iso_date, hhmm_timestamp, week_starting_monday
from envpanel.functions.columns import number, strict_float
from envpanel.operators.clusters import touching_cells
from envpanel.operators.spatial import points_in_polygons, rings
from envpanel.session import read_table, scratch_path, write_and_read
from envpanel.sources.feed_files import DETECTION_COLUMNS
from envpanel.sources.profiles import publish_view

FLOAT_COLUMNS = ["latitude", "longitude", "bright_ti4", "scan", "track", "bright_ti5", "frp"]

# Kelvin to Celsius offset for brightness temperatures.
KELVIN_OFFSET = 273.15

# Detections that one task groups.
SPREAD_ROWS = 400_000

# The fire study: one province, February and March 2025.
STUDY_PROVINCE = "Mae Sarang"
STUDY_START = dt.date(2025, 2, 1)
STUDY_END = dt.date(2025, 4, 1)


def build_fire_clean(raw: DataFrame, *keys: str) -> DataFrame:
    """Typed detections: floats, a timestamp from date and HHMM time, point text, file date; ``keys`` are passed on."""
    f = {c: strict_float(F.col(c), c).alias(c) for c in FLOAT_COLUMNS}
    return raw.select(
        *keys,
        "country_id", f["latitude"], f["longitude"],
        F.concat(F.lit("POINT ("), F.col("longitude"), F.lit(" "), F.col("latitude"), F.lit(")")).alias("geometry"),
        f["bright_ti4"], f["scan"], f["track"],
        hhmm_timestamp(F.col("acq_date").try_cast("date"), F.col("acq_time")).alias("acq_datetime"),
        "satellite", "instrument", "confidence", "version", f["bright_ti5"], f["frp"], "daynight",
        first_iso_date(F.col("source_file")).alias("measurement_date"),
    )


def build_fire_points(raw: DataFrame) -> DataFrame:
    """Daytime detections of nominal or high confidence, brightness in Celsius."""
    keep = raw.where(F.col("confidence").isin("n", "h") & (F.col("daynight") == "D"))
    rows = keep.select(
        "*", F.col("longitude").try_cast("double").alias("lon"), F.col("latitude").try_cast("double").alias("lat")
    )
    out = rows.select(
        hhmm_timestamp(F.col("acq_date").try_cast("date"), F.col("acq_time")).alias("acq_datetime"),
        (strict_float(F.col("bright_ti4"), "bright_ti4") - F.lit(KELVIN_OFFSET)).cast("double").alias("bright_ti4"),
        strict_float(F.col("frp"), "frp").alias("frp"),
        F.concat(F.lit("POINT ("), F.col("longitude"), F.lit(" "), F.col("latitude"), F.lit(")")).alias("geometry"),
        "lon", "lat",
    )
    return out


def build_province_hotspots(raw: DataFrame, boundaries: DataFrame, province: str = STUDY_PROVINCE,
                            start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Study-window fire points inside every feature named ``province``."""
    pts = build_fire_points(raw).where(
        (F.col("acq_datetime") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("acq_datetime") < F.lit(end).cast("timestamp_ntz"))
    )
    feats = boundaries.where(F.col("shape_name") == province).select("shape_id", "geometry")
    matched = points_in_polygons(pts.withColumnRenamed("geometry", "__point"), "lon", "lat", feats, "shape_id")
    return matched.select("acq_datetime", "bright_ti4", "frp", F.col("__point").alias("geometry"),
                          "lon", "lat", "shape_id")


def build_daily_province_hotspots(hotspots: DataFrame) -> DataFrame:
    """Per day: hotspots with a brightness, and their mean brightness in Celsius."""
    return hotspots.groupBy(F.to_date("acq_datetime").alias("date")).agg(
        F.count("bright_ti4").alias("count_hotspots"), F.avg("bright_ti4").alias("mean_bright_ti4")
    )


def _cell(degrees: Column) -> Column:
    """Number of the hundredth of a degree that a coordinate lies in, in exact decimal arithmetic."""
    cells = [(F.floor(number(degrees, f"decimal(38,{digits})"), F.lit(2)) * 100).cast("long") for digits in (34, 18)]
    return F.coalesce(*cells)


def build_fire_events(raw: DataFrame) -> DataFrame:
    """Fire events: detections whose 0.01-degree cells and days are linked by chains of touching ones.

    Copies of a detection in several files count once. Countries and
    satellites play no part. ``start_*`` name the event's first cell.
    """
    day = F.datediff(F.col("acq_date").try_cast("date"), F.lit("1970-01-01"))
    detections = raw.select(*DETECTION_COLUMNS).distinct().select(
        day.cast("long").alias("day"), _cell(F.col("longitude")).alias("x"), _cell(F.col("latitude")).alias("y"),
        number(F.col("frp"), "double").alias("frp"),
    )
    cells = detections.where("day IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL").groupBy("day", "x", "y").agg(
        F.count("*").alias("n"), F.sum("frp").alias("frp")
    )
    cells = write_and_read(cells, scratch_path(raw.sparkSession, "fire_cells"))
    places = cells.join(touching_cells(cells), ["day", "x", "y"]).groupBy("cluster", "x", "y").agg(
        F.max("day").alias("day"), F.sum("n").alias("n"), F.sum("frp").alias("frp")
    )
    events = places.groupBy("cluster").agg(
        F.max("day").alias("last"), F.count("*").alias("n_cells"), F.sum("n").alias("n_detections"), F.sum("frp").alias("frp_sum")
    )
    date = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    return events.select(
        date("cluster.day").alias("start_date"), F.col("cluster.x").alias("start_x"), F.col("cluster.y").alias("start_y"),
        date("last").alias("end_date"), "n_cells", "n_detections", "frp_sum",
    )


def with_copies_together(raw: DataFrame, rows: int = SPREAD_ROWS) -> DataFrame:
    """The detections with all copies of one in the same partition, of about ``rows`` rows at most.

    Nearly every detection is a group of its own. Grouping them takes memory for
    all rows of a task, so more rows get more tasks.
    """
    least = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(max(least, raw.count() // rows + 1), *DETECTION_COLUMNS)


# ---------------------------------------------------------------- queries

def fire_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed fire detections from the landed raw table, published as ``fire_clean``."""
    df = build_fire_clean(read_table(spark, base, "fire_detections_raw"))
    return publish_view(df, "fire_clean")


def fire_points(spark: SparkSession, base: str) -> DataFrame:
    """Daytime nominal-or-high-confidence detections as points, brightness in Celsius."""
    return build_fire_points(read_table(spark, base, "fire_detections_raw"))


def province_boundaries_parsed(spark: SparkSession, base: str) -> DataFrame:
    """One row per feature, part and ring with vertex count and bounding box."""
    b = read_table(spark, base, "province_boundaries")
    return rings(b, ["shape_id", "shape_name", "shape_group"]).drop("ring")


def province_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Study-window fire points inside the study province, one row per containing feature."""
    return build_province_hotspots(
        read_table(spark, base, "fire_detections_raw"), read_table(spark, base, "province_boundaries")
    )


def daily_province_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Per day, study-province hotspots and their mean brightness in Celsius."""
    return build_daily_province_hotspots(province_hotspots(spark, base))


def detection_province_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every landed detection paired with every province polygon containing it."""
    raw = read_table(spark, base, "fire_detections_raw").select(
        "source_file", "country_id", "acq_date", "acq_time", "latitude", "longitude",
        F.col("longitude").try_cast("double").alias("__x"), F.col("latitude").try_cast("double").alias("__y"),
    )
    feats = read_table(spark, base, "province_boundaries").select("shape_id", "shape_name", "shape_group", "geometry")
    matched = points_in_polygons(raw, "__x", "__y", feats, "shape_id",
                                 feature_columns=["shape_name", "shape_group"])
    return matched.select("source_file", "country_id", "acq_date", "acq_time", "latitude", "longitude",
                          "shape_id", "shape_name", "shape_group")


def all_province_daily_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Daily daytime hotspot counts and fire power for every province, zero days filled."""
    pts = build_fire_points(read_table(spark, base, "fire_detections_raw")).where(F.col("acq_datetime").isNotNull())
    feats = read_table(spark, base, "province_boundaries").select("shape_id", "shape_name", "geometry")
    matched = points_in_polygons(pts, "lon", "lat", feats.select("shape_id", "geometry"), "shape_id")
    daily = matched.groupBy("shape_id", F.to_date("acq_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("count_hotspots"), F.sum(F.col("frp").cast("double")).alias("frp_sum")
    )
    daily = write_and_read(daily, scratch_path(spark, "province_days"))
    span = daily.agg(F.min("date").alias("__lo"), F.max("date").alias("__hi")).withColumn("__k", F.lit(1))
    grid = feats.select("shape_id", "shape_name", F.lit(1).alias("__k")).join(F.broadcast(span), "__k")
    grid = grid.select("shape_id", "shape_name", F.explode(day_range(F.col("__lo"), F.col("__hi"))).alias("date"))
    out = grid.join(daily, ["shape_id", "date"], "left")
    return out.select(
        "shape_id", "shape_name", "date",
        F.coalesce("count_hotspots", F.lit(0)).cast("long").alias("count_hotspots"),
        F.coalesce("frp_sum", F.lit(0.0)).alias("frp_sum"),
    )


def country_daily_fire_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per country and day: distinct detections by day and night, fire power, brightness."""
    raw = read_table(spark, base, "fire_detections_raw")
    rows = with_copies_together(raw.select(*DETECTION_COLUMNS)).where(F.col("acq_date").try_cast("date").isNotNull()).distinct()
    return rows.groupBy("country_id", F.col("acq_date").try_cast("date").alias("acq_date")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_if(F.col("daynight") == "D").alias("day_detections"),
        F.count_if(F.col("daynight") == "N").alias("night_detections"),
        F.sum(F.col("frp").try_cast("double")).alias("frp_sum"),
        (F.avg(F.col("bright_ti4").try_cast("double")) - F.lit(KELVIN_OFFSET)).alias("mean_bright_ti4"),
    )


def fire_detection_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct detections across overlapping daily files, with the first file and copy counts."""
    raw = read_table(spark, base, "fire_detections_raw")
    return with_copies_together(raw).groupBy(*DETECTION_COLUMNS).agg(
        F.min("source_file").alias("first_source_file"),
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("source_file").alias("n_files"),
    )


def hotspot_grid_weekly(spark: SparkSession, base: str, cell_deg: float = 0.25) -> DataFrame:
    """Weekly detection counts and fire power on a ``cell_deg`` grid."""
    raw = read_table(spark, base, "fire_detections_raw")
    x, y = F.col("longitude").try_cast("double"), F.col("latitude").try_cast("double")
    d = F.col("acq_date").try_cast("date")
    rows = raw.where(x.isNotNull() & y.isNotNull() & d.isNotNull())
    return rows.groupBy(
        F.floor(x / F.lit(cell_deg)).cast("int").alias("cell_x"),
        F.floor(y / F.lit(cell_deg)).cast("int").alias("cell_y"),
        week_starting_monday(d).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("n_detections"), F.sum(F.col("frp").try_cast("double")).alias("frp_sum"))


def approx_frp_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fire power per country.

    ``percentile_approx`` with accuracy A keeps the rank error within n / A.
    """
    raw = read_table(spark, base, "fire_detections_raw")
    v = F.col("frp").try_cast("double")
    out = raw.groupBy("country_id").agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return out.select("country_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


def approx_distinct_fire_cells(spark: SparkSession, base: str, cell_deg: float = 0.01,
                               lg_k: int = 12) -> DataFrame:
    """Approximate distinct ``cell_deg`` cells with detections per country and day.

    A HyperLogLog sketch with 2^lg_k slots has a relative standard error near
    1.04 / 2^(lg_k/2), 1.6% at the default; small counts are kept exactly.
    """
    raw = read_table(spark, base, "fire_detections_raw")
    x, y = F.col("longitude").try_cast("double"), F.col("latitude").try_cast("double")
    d = F.col("acq_date").try_cast("date")
    rows = raw.where(x.isNotNull() & y.isNotNull() & d.isNotNull())
    cell = F.floor(x / F.lit(cell_deg)).cast("long") * F.lit(10_000_000) + F.floor(y / F.lit(cell_deg)).cast("long")
    return rows.groupBy("country_id", d.alias("acq_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(cell, lg_k)).alias("approx_cells"),
    )


def province_weekly_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Per province and week (starting Monday): daytime hotspots and fire power, whole archive.

    Only weeks with at least one hotspot in the province are listed.
    """
    pts = build_fire_points(read_table(spark, base, "fire_detections_raw")).where(F.col("acq_datetime").isNotNull())
    feats = read_table(spark, base, "province_boundaries").select("shape_id", "shape_name", "geometry")
    matched = points_in_polygons(pts, "lon", "lat", feats, "shape_id", feature_columns=["shape_name"])
    week = week_starting_monday(F.to_date("acq_datetime"))
    return matched.groupBy("shape_id", "shape_name", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("count_hotspots"),
        F.coalesce(F.sum(F.col("frp").cast("double")), F.lit(0.0)).alias("frp_sum"),
    )


def fire_events(spark: SparkSession, base: str) -> DataFrame:
    """Fire events over the whole archive: detections that touch in space and time, however long the chain."""
    return build_fire_events(read_table(spark, base, "fire_detections_raw"))
