"""Expected-result SQL (DuckDB dialect) for the CSV landings: the delivered cells, empty text as NULL."""


def _text_columns(table: str, columns: list[str]) -> str:
    return f"SELECT {', '.join(f'NULLIF({c}, {chr(39)}{chr(39)}) AS {c}' for c in columns)} FROM {table}"


LOCATION_RAW_LANDING_SQL = _text_columns(
    "admin_areas",
    ["adm4_pcode", "adm4_en", "adm3_pcode", "adm3_en", "adm2_pcode", "adm2_en", "adm1_pcode", "adm1_en"],
)
CLIMATE_RAW_LANDING_SQL = _text_columns(
    "climate_daily",
    ["uuid", "date", "adm4_pcode", "tave", "tmin", "tmax", "heat_index", "pr", "wind_speed", "rh",
     "solar_rad", "uv_rad"],
)
DISEASE_RAW_LANDING_SQL = _text_columns(
    "disease_weekly", ["uuid", "date", "adm3_pcode", "disease_icd10_code", "disease_common_name", "case_total"]
)
AIR_QUALITY_RAW_LANDING_SQL = _text_columns(
    "air_quality_daily", ["station", "date", "pm25", "pm10", "o3", "no2", "so2", "co"]
)
