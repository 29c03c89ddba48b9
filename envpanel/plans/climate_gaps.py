"""Complete daily climate series, with estimates in place of missing measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.functions.columns import number, strict_date
from envpanel.operators.tables import require
from envpanel.operators.timeseries import densify
from envpanel.plans.climate import CLIMATE_MEASURES
from envpanel.session import read_table


def _mean(values: Column) -> Column:
    total = F.aggregate(F.array_sort(values), F.lit(0.0), lambda sum_, value: sum_ + value)
    return F.when(F.size(values) > 0, total / F.size(values))


def _on_line(day: Column, before: Column, after: Column) -> Column:
    """Value on the straight line between two observations, or that of the only one there is."""
    share = F.datediff(day, before["date"]) / F.datediff(after["date"], before["date"])
    between = before["value"] + (after["value"] - before["value"]) * share
    return F.coalesce(between, before["value"], after["value"])


def build_climate_gap_filled(climate: DataFrame, areas: DataFrame) -> DataFrame:
    """One row for each known area and day, with every measurement that can be observed or estimated.

    A day's value is the mean of the distinct numbers delivered for it. Where
    there is none, the mean of the city's other areas on that day stands in,
    then the line between the area's nearest observations. Estimates are made
    from observations only; ``n_filled`` counts them.
    """
    known = climate.join(areas.select("adm4_pcode", "adm3_pcode"), "adm4_pcode")
    for name in CLIMATE_MEASURES:
        text = F.col(name)
        known = require(known, text.isNotNull() & number(text, "double").isNull(), f"{name}: not a number")
    distinct = [F.collect_set(number(F.col(name), "double")).alias(name) for name in CLIMATE_MEASURES]
    daily = known.groupBy("adm3_pcode", "adm4_pcode", strict_date(F.col("date")).alias("date")).agg(*distinct)
    daily = daily.select("adm3_pcode", "adm4_pcode", "date", *(_mean(F.col(name)).alias(name) for name in CLIMATE_MEASURES))
    days = densify(daily, ["adm3_pcode", "adm4_pcode"], "date")

    city = Window.partitionBy("adm3_pcode", "date")
    by_city = days.select("*", *(F.avg(name).over(city).alias(f"city_{name}") for name in CLIMATE_MEASURES))
    # Both windows grow row by row; one that shrinks would be read anew for each row.
    area = Window.partitionBy("adm3_pcode", "adm4_pcode")
    earlier, later = (area.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("date"), F.desc("date")))
    filled = []
    for name in CLIMATE_MEASURES:
        seen = F.when(F.col(name).isNotNull(), F.struct("date", F.col(name).alias("value")))
        line = _on_line(F.col("date"), F.last(seen, True).over(earlier), F.last(seen, True).over(later))
        filled.append(F.coalesce(name, f"city_{name}", line).alias(f"filled_{name}"))
    rows = by_city.select("adm4_pcode", "date", *CLIMATE_MEASURES, *filled)
    estimated = sum((F.col(name).isNull() & F.col(f"filled_{name}").isNotNull()).cast("int") for name in CLIMATE_MEASURES)
    return rows.select(
        "adm4_pcode", "date", *(F.col(f"filled_{name}").alias(name) for name in CLIMATE_MEASURES), estimated.alias("n_filled")
    )


def climate_gap_filled(spark: SparkSession, base: str) -> DataFrame:
    """Complete daily climate series per area, missing measurements estimated from the city and from nearby days."""
    return build_climate_gap_filled(read_table(spark, base, "climate_daily"), read_table(spark, base, "admin_areas"))


CLIMATE_GAP_FILLED_SQL = f"""
WITH l AS (SELECT * FROM climate_daily UNPIVOT INCLUDE NULLS (v FOR m IN ({', '.join(CLIMATE_MEASURES)}))),
o AS (SELECT adm4_pcode, adm3_pcode, CAST(date AS DATE) AS date, m, avg(DISTINCT CAST(v AS DOUBLE)) AS v
      FROM l JOIN admin_areas USING (adm4_pcode) GROUP BY ALL),
s AS (SELECT adm4_pcode, adm3_pcode, m, min(date) AS first, max(date) AS last FROM o GROUP BY ALL),
g AS (SELECT adm4_pcode, adm3_pcode, m, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
f AS (SELECT g.*, o.v, avg(o.v) OVER (PARTITION BY g.adm3_pcode, g.date, g.m) AS c,
             last_value(o.v IGNORE NULLS) OVER b AS v0, max(o.date) FILTER (o.v IS NOT NULL) OVER b AS d0,
             first_value(o.v IGNORE NULLS) OVER a AS v1, min(o.date) FILTER (o.v IS NOT NULL) OVER a AS d1
      FROM g LEFT JOIN o USING (adm4_pcode, date, m)
      WINDOW b AS (PARTITION BY g.adm4_pcode, g.m ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             a AS (PARTITION BY g.adm4_pcode, g.m ORDER BY g.date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
r AS (SELECT adm4_pcode, date, m, v, coalesce(v, c, v0 + (v1 - v0) * (date - d0) / (d1 - d0), v0, v1) AS filled FROM f)
SELECT adm4_pcode, date, {', '.join(f"max(filled) FILTER (m = '{m}') AS {m}" for m in CLIMATE_MEASURES)},
       CAST(count(*) FILTER (v IS NULL AND filled IS NOT NULL) AS INT) AS n_filled
FROM r GROUP BY adm4_pcode, date
"""
