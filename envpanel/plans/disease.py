"""Disease surveillance over whole weeks: yearly reports by area, and early warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.functions.calendar import week_ending_monday
from envpanel.functions.columns import strict_date, whole_number
from envpanel.session import read_table

SERIES = ["adm3_pcode", "disease_common_name"]
# Weeks before the judged one that its baseline begins and ends, the weeks it must hold, and the deviations above it.
BASELINE_WEEKS = (9, 3)
LEAST_WEEKS = 4
DEVIATIONS = 3


def weekly_totals(disease: DataFrame, areas: DataFrame) -> DataFrame:
    """One total for each known city, disease and week (by its closing Monday), however often it was delivered."""
    known = disease.join(areas.select("adm3_pcode").distinct(), "adm3_pcode", "left_semi")
    week = week_ending_monday(strict_date(F.col("date")))
    total = whole_number(F.col("case_total"), "case_total").cast("long")
    return known.groupBy(*SERIES, week.alias("week")).agg(F.max(total).alias("total"))


def build_area_report(totals: DataFrame, areas: DataFrame) -> DataFrame:
    """Cases and reports of each disease and year by city, province, region and country.

    Totals are summed by city first, so only few rows meet the areas.
    """
    yearly = totals.groupBy(*SERIES, F.year("week").alias("year")).agg(
        F.sum("total").alias("cases"), F.count("total").alias("n_reports")
    )
    levels = {"city": F.col("adm3_pcode"), "province": F.col("adm2_pcode"), "region": F.col("adm1_pcode"), "country": F.lit("all")}
    of_city = F.array(*(F.struct(F.lit(level).alias("level"), code.alias("area_pcode")) for level, code in levels.items()))
    members = areas.select("adm3_pcode", F.inline(of_city)).distinct()
    return yearly.join(members, "adm3_pcode").groupBy("level", "area_pcode", "disease_common_name", "year").agg(
        F.sum("cases").alias("cases"), F.sum("n_reports").alias("n_reports"), F.count_if(F.col("n_reports") > 0).alias("n_cities")
    )


def build_outbreak_alerts(totals: DataFrame) -> DataFrame:
    """Weeks with more cases than the mean of their baseline weeks plus three sample standard deviations.

    The test is squared and multiplied out, so that it is exact in whole numbers.
    """
    first, last = BASELINE_WEEKS
    number = F.datediff("week", F.lit("1970-01-05")) / 7
    baseline = Window.partitionBy(*SERIES).orderBy(number.cast("long")).rangeBetween(-first, -last)
    cases = F.col("total").cast("decimal(18,0)")
    judged = totals.where("total IS NOT NULL").select(
        *SERIES, F.col("week").alias("date"), F.col("total").alias("cases"), F.avg("total").over(baseline).alias("expected"),
        F.stddev_samp("total").over(baseline).alias("deviation"), F.count("*").over(baseline).alias("n"),
        F.sum(cases).over(baseline).alias("sum"), F.sum(cases * cases).over(baseline).alias("squares"),
    )
    above = F.col("n") * F.col("cases") - F.col("sum")
    spread = F.col("n") * F.col("squares") - F.col("sum") * F.col("sum")
    alert = (above > 0) & (above * above * (F.col("n") - 1) > DEVIATIONS**2 * F.col("n") * spread)
    return judged.where((F.col("n") >= LEAST_WEEKS) & alert).select(
        *SERIES, "date", "cases", "expected", (F.col("expected") + DEVIATIONS * F.col("deviation")).alias("threshold"),
        F.col("n").cast("int").alias("n_baseline"),
    )


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    areas = read_table(spark, base, "admin_areas")
    return weekly_totals(read_table(spark, base, "disease_weekly"), areas), areas


def disease_area_report(spark: SparkSession, base: str) -> DataFrame:
    """Yearly case totals and reporting gaps per disease for every city, province, region and the country."""
    return build_area_report(*_inputs(spark, base))


def disease_outbreak_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every week in which a city reports far more cases of a disease than its preceding weeks lead one to expect."""
    return build_outbreak_alerts(_inputs(spark, base)[0])


_WEEKLY_TOTALS = """
SELECT adm3_pcode, disease_common_name,
       CAST(date AS DATE) + CAST((8 - isodow(CAST(date AS DATE))) % 7 AS INT) AS week, max(CAST(CAST(case_total AS DOUBLE) AS BIGINT)) AS total
FROM disease_weekly WHERE adm3_pcode IN (SELECT adm3_pcode FROM admin_areas) GROUP BY ALL
"""

DISEASE_AREA_REPORT_SQL = f"""
WITH t AS ({_WEEKLY_TOTALS}),
m AS (SELECT DISTINCT 'city' AS level, adm3_pcode AS area_pcode, adm3_pcode FROM admin_areas
      UNION ALL SELECT DISTINCT 'province', adm2_pcode, adm3_pcode FROM admin_areas
      UNION ALL SELECT DISTINCT 'region', adm1_pcode, adm3_pcode FROM admin_areas
      UNION ALL SELECT DISTINCT 'country', 'all', adm3_pcode FROM admin_areas)
SELECT level, area_pcode, disease_common_name, CAST(year(week) AS INT) AS year, CAST(sum(total) AS BIGINT) AS cases,
       count(total) AS n_reports, count(DISTINCT CASE WHEN total IS NOT NULL THEN t.adm3_pcode END) AS n_cities
FROM t JOIN m ON t.adm3_pcode = m.adm3_pcode GROUP BY ALL
"""

DISEASE_OUTBREAK_ALERTS_SQL = f"""
WITH t AS ({_WEEKLY_TOTALS}),
b AS (SELECT adm3_pcode, disease_common_name, week AS date, total AS cases, avg(total) OVER w AS expected,
             avg(total) OVER w + 3 * stddev_samp(total) OVER w AS threshold, CAST(count(total) OVER w AS INT) AS n_baseline
      FROM t WINDOW w AS (PARTITION BY adm3_pcode, disease_common_name ORDER BY week
                          RANGE BETWEEN INTERVAL 63 DAYS PRECEDING AND INTERVAL 21 DAYS PRECEDING))
SELECT * FROM b WHERE n_baseline >= 4 AND cases > threshold + 1e-9
"""
