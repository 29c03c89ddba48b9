"""Expected-result SQL (DuckDB dialect) for the data-quality jobs."""

_VALUES = "date, adm4_pcode, tave, tmin, tmax, heat_index, pr, wind_speed, rh, solar_rad, uv_rad"

CLIMATE_REDELIVERY_DEDUP_SQL = f"""
SELECT min(uuid) AS uuid, {_VALUES}, count(*) AS n_copies FROM climate_daily GROUP BY ALL
"""

CLIMATE_AREA_COVERAGE_SQL = f"""
WITH d AS (SELECT {_VALUES}, count(*) AS c FROM climate_daily GROUP BY ALL),
p AS (SELECT adm4_pcode, sum(c) AS n_rows, count(*) AS nd, min(CAST(date AS DATE)) AS first_date,
             max(CAST(date AS DATE)) AS last_date, count(DISTINCT date) AS n_days FROM d GROUP BY adm4_pcode)
SELECT adm4_pcode, CAST(n_rows AS BIGINT) AS n_rows, first_date, last_date, n_days,
       CAST(datediff('day', first_date, last_date) + 1 - n_days AS BIGINT) AS missing_days,
       CAST(n_rows - nd AS BIGINT) AS redelivered_rows,
       adm4_pcode IN (SELECT adm4_pcode FROM admin_areas) AS known
FROM p
"""

UNMATCHED_LOCATION_CODES_SQL = """
SELECT 'climate' AS source, c.adm4_pcode AS code, count(*) AS n_rows,
       (SELECT min(a.adm4_pcode) FROM admin_areas a WHERE a.adm4_pcode = upper(trim(c.adm4_pcode))) AS suggested_code
FROM climate_daily c WHERE c.adm4_pcode NOT IN (SELECT adm4_pcode FROM admin_areas) GROUP BY c.adm4_pcode
UNION ALL
SELECT 'disease', d.adm3_pcode, count(*),
       (SELECT min(a.adm3_pcode) FROM admin_areas a WHERE a.adm3_pcode = upper(trim(d.adm3_pcode)))
FROM disease_weekly d WHERE d.adm3_pcode NOT IN (SELECT adm3_pcode FROM admin_areas) GROUP BY d.adm3_pcode
"""

DISEASE_PIVOT_CONFLICTS_SQL = """
WITH t AS (
  SELECT CAST(date AS DATE) AS date, adm3_pcode, disease_common_name,
         CAST(CAST(case_total AS DECIMAL(38, 9)) AS INTEGER) AS case_total FROM disease_weekly),
c AS (SELECT date, adm3_pcode, disease_common_name, count(*) AS n_rows,
             count(DISTINCT case_total) + max(CASE WHEN case_total IS NULL THEN 1 ELSE 0 END) AS n_values
      FROM t GROUP BY ALL)
SELECT date, adm3_pcode, disease_common_name, CAST(n_values AS BIGINT) AS n_values, n_rows FROM c WHERE n_values > 1
"""


def _failures(table: str, checks: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS n_rows, "
        f"count(*) FILTER (NOT ({rule})) AS n_failed FROM {table}"
        for name, rule in checks.items()
    )


def _numbers(columns: list[str]) -> str:
    number = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return " AND ".join(f"({c} IS NULL OR regexp_full_match({c}, '{number}'))" for c in columns)


def _day(column: str) -> str:
    return f"{column} IS NULL OR (regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({column} AS DATE) IS NOT NULL)"


RAW_DATA_CHECKS_SQL = " UNION ALL ".join([
    _failures("climate_daily", {
        "date": _day("date"),
        "number": _numbers(["tave", "tmin", "tmax", "heat_index", "pr", "wind_speed", "rh", "solar_rad", "uv_rad"]),
        "location": "adm4_pcode IS NULL OR adm4_pcode IN (SELECT adm4_pcode FROM admin_areas)",
    }),
    _failures("disease_weekly", {
        "date": _day("date"),
        "number": "case_total IS NULL OR coalesce(TRY_CAST(case_total AS DOUBLE) = floor(TRY_CAST(case_total AS DOUBLE)), false)",
        "location": "adm3_pcode IS NULL OR adm3_pcode IN (SELECT adm3_pcode FROM admin_areas)",
    }),
    _failures("air_quality_daily", {
        "date": "date IS NULL OR try_strptime(date, '%-d-%b-%y') IS NOT NULL",
        "number": _numbers(["nullif(trim(pm25), '')", "nullif(trim(pm10), '')", "nullif(trim(o3), '')",
                            "nullif(trim(no2), '')", "nullif(trim(so2), '')", "nullif(trim(co), '')"]),
    }),
    _failures("fire_detections_raw", {
        "date": _day("acq_date"),
        "number": _numbers(["latitude", "longitude", "bright_ti4", "scan", "track", "bright_ti5", "frp"]),
        "time": "acq_time IS NULL OR (regexp_full_match(trim(acq_time), '[0-9]+') AND "
                "TRY_CAST(acq_time AS BIGINT) // 100 <= 23 AND TRY_CAST(acq_time AS BIGINT) % 100 <= 59)",
    }),
])
