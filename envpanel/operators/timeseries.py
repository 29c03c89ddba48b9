"""Regular series: gap filling and first labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def densify(df: DataFrame, keys: Sequence[str], time_col: str, step_days: int = 1) -> DataFrame:
    """Insert the missing periods between each series' first and last date.

    Inserted rows carry the keys and the date; every other column is NULL.
    Each row looks at the next date of its series (``lead`` over a window
    partitioned by the keys) and emits the periods in between, so filling
    gaps costs one exchange on the keys and no join.  Dates of a series must
    lie on its ``step_days`` grid.  NULL keys form their own series.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(time_col)
    t = F.col(time_col)
    df = df.withColumn("__next", F.lead(t).over(w))
    nxt = F.col("__next")
    step = F.expr(f"interval {step_days} day")
    gaps = F.when(
        nxt.isNotNull() & (F.date_add(t, step_days) < nxt),
        F.sequence(F.date_add(t, step_days), F.date_sub(nxt, step_days), step),
    ).otherwise(F.array().cast("array<date>"))
    slots = F.concat(
        F.array(F.struct(t.alias("__t"), F.lit(True).alias("__own"))),
        F.transform(gaps, lambda g: F.struct(g.alias("__t"), F.lit(False).alias("__own"))),
    )
    values = [c for c in df.columns if c not in keys and c != time_col and c != "__next"]
    expanded = df.select(*keys, *values, F.inline(slots))
    return expanded.select(
        *keys, F.col("__t").alias(time_col),
        *[F.when(F.col("__own"), F.col(c)).alias(c) for c in values],
    )


def first_non_null(value: str, order: str) -> Column:
    """The value of the earliest row (by ``order``) whose value is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))
