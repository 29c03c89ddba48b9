"""Checks of the delivered raw tables against the rules that their clean views rely on.

Each table is read once: rows that fail are written to a quarantine table, and
the failures of every check are counted on the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.calendar import hhmm_timestamp
from envpanel.functions.columns import blank_to_null, number, readable_short_date
from envpanel.plans.air_quality import POLLUTANTS
from envpanel.plans.climate import CLIMATE_MEASURES
from envpanel.plans.fire import FLOAT_COLUMNS
from envpanel.session import read_table
from envpanel.sources.lasting_tables import replace_table

QUARANTINE = "raw_quarantine"


def _is_iso_date(column: str) -> Column:
    text = F.col(column)
    return text.isNull() | (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & text.try_cast("date").isNotNull())


def _is_number(value: Column) -> Column:
    return value.isNull() | number(value, "double").isNotNull()


def _all(checks: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, checks)


def _is_whole(value: Column) -> Column:
    exact = number(value, "decimal(38,18)")
    return exact == F.floor(exact)


def raw_rules() -> dict[str, dict[str, Column]]:
    """For each raw table, what must hold for every row; NULL cells pass. ``location`` needs the column ``known``."""
    midnight, time = F.lit("2000-01-01").cast("date"), F.trim("acq_time")
    return {
        "climate_daily": {
            "date": _is_iso_date("date"),
            "number": _all([_is_number(F.col(c)) for c in CLIMATE_MEASURES]),
            "location": F.col("adm4_pcode").isNull() | F.col("known"),
        },
        "disease_weekly": {
            "date": _is_iso_date("date"),
            "number": F.col("case_total").isNull() | F.coalesce(_is_whole(F.col("case_total")), F.lit(False)),
            "location": F.col("adm3_pcode").isNull() | F.col("known"),
        },
        "air_quality_daily": {
            "date": F.col("date").isNull() | readable_short_date(F.col("date")).isNotNull(),
            "number": _all([_is_number(blank_to_null(F.col(c))) for c in POLLUTANTS]),
        },
        "fire_detections_raw": {
            "date": _is_iso_date("acq_date"),
            "number": _all([_is_number(F.col(c)) for c in FLOAT_COLUMNS]),
            "time": time.isNull() | (time.rlike(r"^[0-9]+\z") & hhmm_timestamp(midnight, time).isNotNull()),
        },
    }


def with_known_codes(rows: DataFrame, areas: DataFrame, code: str) -> DataFrame:
    """Add ``known``: whether the row's location code is one of the areas' codes, compared exactly."""
    codes = areas.select(F.col(code).alias("__code")).distinct()
    return rows.join(codes, F.col(code) == F.col("__code"), "left").withColumn("known", F.col("__code").isNotNull()).drop("__code")


def failed_rows(rows: DataFrame, columns: list[str], table: str, rules: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Rows that break a rule, once for each rule, as JSON; writing them fills the observed counts."""
    fails = {name: ~F.coalesce(rule, F.lit(True)) for name, rule in rules.items()}
    counts = Observation(table)
    counted = rows.observe(counts, F.count("*").alias("rows"), *(F.count_if(f).alias(f"failed_{n}") for n, f in fails.items()))
    broken = F.array_compact(F.array(*(F.when(f, F.lit(name)) for name, f in fails.items())))
    failed = counted.select(F.to_json(F.struct(*columns)).alias("row"), F.explode(broken).alias("check_name"))
    return failed.select(F.lit(table).alias("table_name"), "check_name", "row"), counts


def raw_data_checks(spark: SparkSession, base: str) -> DataFrame:
    """Rows and failures of every check on the raw tables; failing rows go to the table ``raw_quarantine``."""
    areas = read_table(spark, base, "admin_areas")
    codes = {"climate_daily": "adm4_pcode", "disease_weekly": "adm3_pcode"}
    failed, counts = [], {}
    for table, rules in raw_rules().items():
        raw = read_table(spark, base, table)
        rows = with_known_codes(raw, areas, codes[table]) if table in codes else raw
        found, counts[table] = failed_rows(rows, raw.columns, table, rules)
        failed.append(found)
    replace_table(reduce(DataFrame.unionByName, failed), QUARANTINE)
    report = [
        (table, name, counts[table].get["rows"], counts[table].get[f"failed_{name}"])
        for table, rules in raw_rules().items() for name in rules
    ]
    return spark.createDataFrame(report, "table_name string, check_name string, n_rows long, n_failed long")
