"""Table operators: dimension joins, null-safe panel joins, pivots, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Fail the job when any row satisfies ``bad``.

    The check is a filter, so it runs even when later steps prune columns.
    """
    guard = F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)).cast("boolean")
    return df.where(guard)


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    dim_columns: Sequence[str],
    fact_columns_before: Sequence[str],
    fact_columns_after: Sequence[str],
) -> DataFrame:
    """Left-join a fact table to a dimension on one exact text key.

    Location columns, the key included, come from the dimension, so an
    unmatched fact row gets NULL in all of them.  A key repeated in the
    dimension fans the fact row out, once per dimension row.  Catalyst
    broadcasts the dimension when its estimated size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    d = dim.select(F.col(key).alias("__dim_key"), *[F.col(c).alias(f"__d_{c}") for c in dim_columns])
    joined = fact.join(d, fact[key] == d["__dim_key"], "left")
    return joined.select(
        *[fact[c] for c in fact_columns_before],
        *[F.col(f"__d_{c}").alias(c) for c in dim_columns],
        *[fact[c] for c in fact_columns_after],
    )


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on several keys where NULL matches NULL; left keys are kept."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def multiset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that compares two tables as multisets of rows: their sizes, and rows ``added`` and ``removed``.

    Every distinct row is counted with a sign, so only distinct rows are
    shuffled. NULL equals NULL; a column that one side lacks is NULL there.
    """
    signed = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)), allowMissingColumns=True)
    columns = [F.col(f"`{c}`") for c in signed.columns if c != "__n"]
    n = F.col("__n")
    rows = signed.groupBy(*columns).agg(F.sum(n).alias("__n"), F.count_if(n < 0).alias("__old"), F.count_if(n > 0).alias("__new"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.agg(
        total("__old").alias("rows_before"), total("__new").alias("rows_after"),
        total(F.greatest(n, F.lit(0))).alias("added"), total(F.greatest(-n, F.lit(0))).alias("removed"),
    )


def pivot_checked(
    df: DataFrame,
    index: Sequence[str],
    label: str,
    value: str,
    mapping: Sequence[tuple[str, str]],
    value_type: str,
) -> DataFrame:
    """One column per mapped label; fail when a cell holds two distinct rows.

    Rows are expected to be distinct already (copies would count as a
    conflict); NULL counts as a value.

    ``mapping`` pairs each label text with its output column.  Rows with
    other labels are ignored.  The pivot is one grouped aggregate with a
    conditional count and value per column, so the schema is fixed and the
    aggregation combines partially before the shuffle.
    """
    labels = [m[0] for m in mapping]
    rows = df.where(F.col(label).isin(labels))
    aggs = []
    for text, out in mapping:
        hit = F.col(label) == F.lit(text)
        aggs.append(F.count_if(hit).alias(f"__n_{out}"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(out))
    wide = rows.groupBy(*index).agg(*aggs)
    conflict = None
    for _, out in mapping:
        c = F.col(f"__n_{out}") > 1
        conflict = c if conflict is None else conflict | c
    wide = require(wide, conflict, "pivot: a cell has conflicting values")
    return wide.select(*index, *[F.col(out).cast(value_type).alias(out) for _, out in mapping])
