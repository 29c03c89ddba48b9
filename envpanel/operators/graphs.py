"""Connected components of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.session import scratch_path, write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of the links ``a`` and ``b``.

    Nodes are of any type that can be ordered. Each round hangs the larger
    neighbours of every node on the smallest node around it, then the smaller
    ones, until every node hangs on its component's smallest. Rounds grow with
    the logarithm of the longest chain. A link with a NULL is ignored.
    """
    spark = links.sparkSession
    hung = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        hung = write_and_read(hung, scratch_path(spark, "components"))
        state = tuple(hung.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())
        if state == before:
            break
        before = state
        around = hung.unionByName(hung.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = around.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("lowest"))
        larger = around.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        hung = smaller.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()
    ends = hung.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return hung.withColumnRenamed("low", "component").unionByName(ends)
