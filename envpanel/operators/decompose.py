"""Classical seasonal decomposition of many series at once.

One plan covers every series: the trend is a centred moving average over a
row frame, the seasonal component the mean detrended value of each position
in the cycle, and the residual what is left.  All windows partition by the
series keys, so a single hash exchange on the keys serves every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_decompose(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    period: int,
    model: str = "additive",
    check_gaps: bool = True,
) -> DataFrame:
    """Trend, seasonal and residual per series, with a status per series.

    Rows must be one per period (densify first); position ``i`` counts rows
    from the start of each series.  For an even period the trend spans
    ``period + 1`` rows with half weight at both ends.  Status is ``gaps``
    when a value is NULL, ``nonpositive`` (multiplicative only) when a value
    is not above 0, ``short`` when there are fewer than two cycles, else
    ``ok``; components are NULL unless ``ok``.
    """
    if model not in ("additive", "multiplicative"):
        raise ValueError("model must be 'additive' or 'multiplicative'")
    keys = list(keys)
    h = period // 2
    x = F.col(value).cast("double")
    ordered = Window.partitionBy(*keys).orderBy(time_col)
    whole = Window.partitionBy(*keys)
    frame = ordered.rowsBetween(-h, h)
    base = df.select(*keys, time_col, x.alias("observed"))
    base = base.withColumn("__i", F.row_number().over(ordered))
    base = base.withColumn("__n", F.count(F.lit(1)).over(whole))
    base = base.withColumn("__nulls", F.count_if(F.col("observed").isNull()).over(whole))
    base = base.withColumn("__nonpos", F.count_if(F.col("observed") <= 0).over(whole))
    total = F.sum("observed").over(frame)
    if period % 2 == 0:
        ends = F.lag("observed", h).over(ordered) + F.lead("observed", h).over(ordered)
        trend = (total - 0.5 * ends) / period
    else:
        trend = total / period
    inside = (F.col("__i") > h) & (F.col("__i") <= F.col("__n") - h)
    base = base.withColumn("trend", F.when(inside, trend))
    status = F.when(F.col("__nulls") > 0, F.lit("gaps") if check_gaps else F.lit("ok"))
    if model == "multiplicative":
        status = status.when(F.col("__nonpos") > 0, F.lit("nonpositive"))
    status = status.when(F.col("__n") < 2 * period, F.lit("short")).otherwise(F.lit("ok"))
    base = base.withColumn("status", status)
    base = base.withColumn("__phase", (F.col("__i") - 1) % period)
    if model == "additive":
        detrended = F.col("observed") - F.col("trend")
    else:
        detrended = F.try_divide("observed", "trend")
    base = base.withColumn("__d", detrended)
    by_phase = Window.partitionBy(*keys, "__phase")
    base = base.withColumn("__s", F.avg("__d").over(by_phase))
    base = base.withColumn("__cnt", F.count(F.lit(1)).over(by_phase))
    base = base.withColumn("__smean", F.sum(F.col("__s") / F.col("__cnt")).over(whole) / period)
    if model == "additive":
        seasonal = F.col("__s") - F.col("__smean")
        resid = F.col("observed") - F.col("trend") - F.col("seasonal")
    else:
        seasonal = F.try_divide("__s", "__smean")
        resid = F.try_divide(F.col("observed"), F.col("trend") * F.col("seasonal"))
    ok = F.col("status") == "ok"
    base = base.withColumn("seasonal", F.when(ok, seasonal))
    base = base.withColumn("trend", F.when(ok, F.col("trend")))
    base = base.withColumn("resid", F.when(ok, resid))
    return base.select(*keys, time_col, "observed", "trend", "seasonal", "resid", "status")
