"""Table profiles: row counts, column order and types, NULLs per column, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table name, column, ordinal, type, row count and NULL count.

    All counts come from one aggregate pass over the table.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    cells = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"__n{i}").cast("long").alias("null_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(
        F.lit(name).alias("table_name"), F.col("__rows").cast("long").alias("row_count"), F.inline(F.array(*cells))
    ).select("table_name", "column_name", "ordinal", "data_type", "row_count", "null_count")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows with dates and timestamps rendered as text."""
    cols = []
    for f in df.schema:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols).limit(n)


def forced_count(df: DataFrame) -> int:
    """Row count that evaluates every column, so failing casts fail the count."""
    if not df.columns:
        return df.count()
    row = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).alias("h")).first()
    return int(row["n"])


_RECORDED: dict = {}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the temp view ``name`` with a row count and a preview.

    The row count is an ``observe`` metric, filled in as a side effect when
    the returned DataFrame is next fully evaluated, so recording it costs no
    extra pass; ``recorded_row_count(name)`` reads it afterwards.  The view
    itself is not observed, so filters on it reach the file scan.  A lazy
    ten-row preview with dates as text is published as ``<name>_preview``.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("row_count"))
    df.createOrReplaceTempView(name)
    preview(df).createOrReplaceTempView(f"{name}_preview")
    _RECORDED[name] = obs
    return observed


def recorded_row_count(name: str) -> int | None:
    """Row count observed when the DataFrame published as ``name`` was first evaluated."""
    obs = _RECORDED.get(name)
    if obs is None:
        return None
    return obs.get.get("row_count")
