"""Backfilling the history of fire detections, day by day, into a lasting store."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.columns import number
from envpanel.plans.fire import build_fire_clean
from envpanel.session import read_table, scratch_path, shared_dir, write_and_read
from envpanel.sources.feed_files import file_status, parse_detections, with_partition
from envpanel.sources.fetch import answered_urls, feed_requests
from envpanel.sources.lasting_tables import replace_table

#: Address of a day of detections; a stored answer never holds the caller's own key.
FEED_ADDRESS = "https://feed.fires.example/api/country/csv/MAP_KEY/{product}/{country}/1/{date}"
DAY = ["product", "feed_country", "partition_date"]
#: What a partition of the store holds.
MONTH = ["product", "feed_country", "month"]


def _replace_days(rows: DataFrame, fetched: DataFrame, path: str) -> None:
    """Replace the stored rows of the fetched days; all others stay as they are.

    A month of a product and country is one partition, as a folder for each day
    would hold next to nothing. The other days of a month are written again
    with it.
    """
    spark = rows.sparkSession
    month = F.trunc("partition_date", "month")
    rows, fetched = rows.withColumn("month", month), fetched.select(*DAY, month.alias("month")).distinct()
    try:
        stored = spark.read.schema(rows.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        first, last = fetched.agg(F.min("month"), F.max("month")).first()
        stored = stored.where(F.col("month").between(F.lit(first), F.lit(last)) | F.col("month").isNull())
        same = lambda keys: reduce(and_, (stored[k].eqNullSafe(fetched[k]) for k in keys))
        rows = rows.unionByName(stored.join(fetched, same(MONTH), "left_semi").join(fetched, same(DAY), "left_anti"))
    # A fixed number of tasks: months are many and small, and opening their files takes longer than filling them.
    tasks = 3 * spark.sparkContext.defaultParallelism
    (rows.repartition(tasks, *MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*MONTH).parquet(path))


def store_days(files: DataFrame, store: str) -> DataFrame:
    """Store the payloads and typed detections of fetched days; per file, its lines and their fire power.

    ``files`` has ``path``, whose third and fourth parts are product and
    country and which ends in the day, and ``content``. A day without lines
    keeps one row without a detection, so that it replaces what was stored.
    """
    spark = files.sparkSession
    fetched = with_partition(files.select("path"))
    _replace_days(with_partition(files), fetched, f"{store}/payloads")
    lines = write_and_read(parse_detections(files), scratch_path(spark, "history_lines"))
    marks = files.select(F.col("path").alias("source_file"), F.lit(False).alias("is_detection"))
    rows = lines.withColumn("is_detection", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    rows = with_partition(rows.withColumn("path", F.col("source_file")))
    _replace_days(build_fire_clean(rows, *DAY, "is_detection"), fetched, f"{store}/detections")
    power = lines.groupBy(F.col("source_file").alias("path")).agg(F.sum(number(F.col("frp"), "double")).alias("frp_sum"))
    return file_status(files).select("path", F.col("status").alias("header"), "n_rows").join(power, "path", "left")


def publish_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored typed detections, published as ``fire_history``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW fire_history AS SELECT * EXCEPT (is_detection, month) FROM parquet.`{store}/detections` WHERE is_detection"
    )
    return spark.table("fire_history")


def backfill(requests: DataFrame, answers: DataFrame, store: str, address: str = FEED_ADDRESS) -> DataFrame:
    """Fetch the requested days, store those that were answered and report each product, country and month.

    Requests are ``product``, ``country_id`` and ``day``; repeated ones count
    once. A failed request leaves what is stored of its day. Failed days and
    days without a header are listed in the table ``fire_history_problems``.
    """
    spark = requests.sparkSession
    days = requests.select("product", "country_id", F.col("day").alias("partition_date")).distinct()
    fetched = answered_urls(feed_requests(days, address), answers)
    path = F.concat_ws("/", F.lit("feed"), F.lit("history"), "product", "country_id", F.concat("partition_date", F.lit(".csv")))
    fetched = write_and_read(fetched.withColumn("path", path), scratch_path(spark, "history_answers"))
    stored = store_days(fetched.where("status = 'ok'").select("path", "content"), store)
    publish_history(spark, store)
    report = write_and_read(fetched.drop("content").join(stored, "path", "left"), scratch_path(spark, "history_days"))
    problem = F.coalesce("error", F.when(F.col("header") != "ok", F.col("header")))
    problems = report.select("product", "country_id", F.col("partition_date").alias("day"), problem.alias("problem"))
    replace_table(problems.where("problem IS NOT NULL"), "fire_history_problems")
    return report.groupBy("product", "country_id", F.trunc("partition_date", "month").alias("month")).agg(
        F.count("*").alias("n_days"),
        F.count_if(F.col("status") == "error").alias("failed_days"),
        F.count_if((F.col("status") == "ok") & (F.col("n_rows") == 0)).alias("empty_days"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_detections"),
        F.sum("frp_sum").alias("frp_sum"),
    )


def fire_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill all requested days of fire detections and report what each product, country and month gained."""
    store = f"{shared_dir(spark)}/envpanel/tables/fire_history"
    return backfill(read_table(spark, base, "fire_feed_requests"), read_table(spark, base, "fire_feed_answers"), store)
