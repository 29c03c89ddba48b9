"""Session helpers: reading named tables and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go here, never to a machine-local folder,
    so that they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for a written table."""
    return f"{shared_dir(spark)}/envpanel/{name}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Cuts the lineage so later jobs start from the written table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable on executors' Python workers.

    Zips the installed ``envpanel`` package once per session and adds it
    with ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    conf_key = "envpanel.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="envpanel-pkg-")
    archive = os.path.join(folder, "envpanel.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.join("envpanel", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
