"""Named tables whose contents are replaced as a whole.

New contents are written to a folder of their own before the table's name is
pointed at it, so a failed write leaves the table as it was, and queries that
still read the old contents can finish. The old folders are left to whoever
looks after the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envpanel.session import scratch_path, write_and_read


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder that the table's name points at; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    details = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()}
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} is not a table whose contents can be replaced by pointing it at another folder")
    return details["Location"]


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the table ``name`` of the session's catalog at the Parquet files of ``path``."""
    if table_location(spark, name) is None:
        spark.catalog.createTable(name, path, source="parquet")
    elif spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        # Dropping a table of this kind leaves its files alone.
        spark.sql(f"DROP TABLE `{name}`")
        spark.catalog.createTable(name, path, source="parquet")


def replace_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame | None]:
    """Replace the contents of the table ``name``; returns its new and its old contents."""
    spark = df.sparkSession
    before = table_location(spark, name)
    path = scratch_path(spark, f"tables/{name}")
    after = write_and_read(df, path)
    publish_table(spark, name, path)
    return after, spark.read.parquet(before) if before else None
