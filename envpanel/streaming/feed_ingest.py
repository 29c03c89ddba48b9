"""Incremental landing of fire-feed files with Structured Streaming.

New feed files are read as a file stream and handled in ``foreachBatch``.
Each micro-batch writes three tables:

* ``fetch_log``: one row per file with its partition key and fetch time;
* ``days``: the detection lines of each (product, country, day), and those of
  each undated file, in a partition of its own. A newer fetch of a day replaces
  that partition alone, so no old rows stay on disk;
* ``counts``: per file, detections and fire power per country and day.

The log and the counts are partitioned by batch. A batch that is replayed after
a failure rewrites the same partitions instead of adding rows. Which fetch of a
day is the newest follows from the log (ties broken by path), so an older fetch
never wins, and the result does not depend on how files were batched or how
often the stream was restarted. Progress lives in the stream checkpoint, so a
restart skips files already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from envpanel.sources.feed_files import DETECTION_COLUMNS, file_status, parse_detections, with_partition

FEED_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
# Columns of the written tables: a table that has no rows yet has no files to take them from.
TABLES = {
    "fetch_log": "part_key string, path string, file_id string, modified_at timestamp_ntz, status string, n_rows long",
    "counts": "file_id string, country_id string, acq_date date, n_detections long, frp_sum double",
    "days": ", ".join(f"{c} string" for c in DETECTION_COLUMNS) + ", measurement_date date, source_file string, is_line boolean",
}
# What a partition of ``days`` holds: a day of a product and country, or one undated file.
DAY_KEYS = {"product": "string", "feed_country": "string", "partition_date": "date", "undated_file": "string"}


def _table(spark: SparkSession, target: str, name: str) -> DataFrame:
    keys = ", ".join(f"{k} {kind}" for k, kind in DAY_KEYS.items()) if name == "days" else "batch_id long"
    return spark.read.schema(f"{TABLES[name]}, {keys}").parquet(f"{target}/{name}")


def _file_id(path):
    return F.sha2(path, 256)


def _partition_key(files: DataFrame) -> DataFrame:
    p = with_partition(files)
    key = F.when(
        F.col("partition_date").isNotNull(),
        F.concat_ws("|", F.lit("day"), "product", "feed_country", F.col("partition_date").cast("string")),
    ).otherwise(F.concat(F.lit("file|"), F.col("path")))
    return p.withColumn("part_key", key).withColumn("file_id", _file_id(F.col("path")))


def process_batch(files: DataFrame, batch_id: int, target: str) -> None:
    """Land one micro-batch of feed files under ``target``; doing it twice changes nothing.

    Files are spread over tasks by path before decoding.
    """
    spark = files.sparkSession
    n = max(spark.sparkContext.defaultParallelism, 1)
    keyed = _partition_key(files).repartition(n, F.col("path")).persist()
    try:
        status = file_status(keyed).select("path", "status", "n_rows")
        log = keyed.select("part_key", "path", "file_id", "modified_at").join(status, "path")
        _write_batch(log, batch_id, f"{target}/fetch_log")
        day = F.col("acq_date").try_cast("date")
        counts = parse_detections(keyed).where(day.isNotNull()).groupBy(
            _file_id(F.col("source_file")).alias("file_id"), "country_id", day.alias("acq_date")
        ).agg(F.count(F.lit(1)).alias("n_detections"), F.sum(F.col("frp").try_cast("double")).alias("frp_sum"))
        _write_batch(counts, batch_id, f"{target}/counts")
        _replace_days(keyed.join(current_files(spark, target), ["part_key", "file_id"], "left_semi"), f"{target}/days")
    finally:
        keyed.unpersist()


def _replace_days(files: DataFrame, path: str) -> None:
    """Replace the partitions that the files belong to by their detection lines.

    Each file also gets a row without a detection, so that one without lines
    still replaces what an earlier fetch left.
    """
    marks = files.select(F.col("path").alias("source_file"), F.lit(False).alias("is_line"))
    rows = parse_detections(files).withColumn("is_line", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    rows = with_partition(rows.withColumn("path", F.col("source_file"))).drop("path")
    undated = F.when(F.col("partition_date").isNull(), _file_id(F.col("source_file")))
    (rows.withColumn("undated_file", undated).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_KEYS).parquet(path))


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_feed_ingest(
    spark: SparkSession, incoming: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing every feed file that arrives under ``incoming`` (Parquet files of feed rows).

    Runs with ``availableNow``: it processes what is there, in file order,
    and stops.  Run it again later to pick up files that arrived since.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(incoming)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, target))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def current_files(spark: SparkSession, target: str) -> DataFrame:
    """The winning file of every partition according to the fetch log."""
    log = _table(spark, target, "fetch_log")
    return log.groupBy("part_key").agg(
        F.max_by("file_id", F.struct("modified_at", "path")).alias("file_id")
    )


def landed_detections(spark: SparkSession, target: str) -> DataFrame:
    """The landed raw detection table: rows of the newest fetch of each day, and of every undated file."""
    return _table(spark, target, "days").where("is_line").select(*DETECTION_COLUMNS, "measurement_date", "source_file")


def headerless_files(spark: SparkSession, target: str) -> DataFrame:
    """Files reported without a CSV header."""
    return _table(spark, target, "fetch_log").where(F.col("status") == "no_header").select(
        "path", "modified_at"
    ).distinct()


def daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """Detections and fire power per country and day over the current files only."""
    counts = _table(spark, target, "counts")
    cur = current_files(spark, target).select("file_id")
    live = counts.join(cur, "file_id", "left_semi")
    return live.groupBy("country_id", "acq_date").agg(
        F.sum("n_detections").cast("long").alias("n_detections"), F.sum("frp_sum").alias("frp_sum")
    )
