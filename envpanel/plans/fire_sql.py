"""Expected-result SQL (DuckDB dialect) for the fire and air-quality jobs."""

_T = "TRY_CAST(acq_time AS INTEGER)"
_TS = (f"CASE WHEN {_T} IS NULL OR {_T} < 0 OR {_T} // 100 > 23 OR {_T} % 100 > 59 THEN NULL "
       f"ELSE CAST(TRY_CAST(acq_date AS DATE) AS TIMESTAMP) + to_hours({_T} // 100) + to_minutes({_T} % 100) END")
_MDATE = r"TRY_CAST(NULLIF(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)"
_DET = ("country_id, latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite, "
        "instrument, confidence, version, bright_ti5, frp, daynight")

FIRE_CLEAN_SQL = f"""
SELECT country_id, CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude,
       'POINT (' || longitude || ' ' || latitude || ')' AS geometry,
       CAST(bright_ti4 AS FLOAT) AS bright_ti4, CAST(scan AS FLOAT) AS scan, CAST(track AS FLOAT) AS track,
       {_TS} AS acq_datetime, satellite, instrument, confidence, version,
       CAST(bright_ti5 AS FLOAT) AS bright_ti5, CAST(frp AS FLOAT) AS frp, daynight,
       {_MDATE} AS measurement_date
FROM fire_detections_raw
"""

FIRE_POINTS_SQL = f"""
SELECT {_TS} AS acq_datetime, CAST(CAST(bright_ti4 AS FLOAT) AS DOUBLE) - 273.15 AS bright_ti4,
       CAST(frp AS FLOAT) AS frp, 'POINT (' || longitude || ' ' || latitude || ')' AS geometry,
       TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat
FROM fire_detections_raw
WHERE confidence IN ('n', 'h') AND daynight = 'D'
"""

COUNTRY_DAILY_FIRE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_DET} FROM fire_detections_raw WHERE TRY_CAST(acq_date AS DATE) IS NOT NULL)
SELECT country_id, CAST(acq_date AS DATE) AS acq_date, count(*) AS detections,
       count(*) FILTER (WHERE daynight = 'D') AS day_detections,
       count(*) FILTER (WHERE daynight = 'N') AS night_detections,
       sum(TRY_CAST(frp AS DOUBLE)) AS frp_sum,
       avg(TRY_CAST(bright_ti4 AS DOUBLE)) - 273.15 AS mean_bright_ti4
FROM d GROUP BY country_id, CAST(acq_date AS DATE)
"""

FIRE_DETECTION_DEDUP_SQL = f"""
SELECT {_DET}, min(source_file) AS first_source_file, count(*) AS n_copies,
       count(DISTINCT source_file) AS n_files
FROM fire_detections_raw GROUP BY ALL
"""

HOTSPOT_GRID_WEEKLY_SQL = """
SELECT CAST(floor(TRY_CAST(longitude AS DOUBLE) / 0.25) AS INTEGER) AS cell_x,
       CAST(floor(TRY_CAST(latitude AS DOUBLE) / 0.25) AS INTEGER) AS cell_y,
       CAST(TRY_CAST(acq_date AS DATE) - CAST(isodow(TRY_CAST(acq_date AS DATE)) - 1 AS INTEGER) AS DATE) AS week_start,
       count(*) AS n_detections, sum(TRY_CAST(frp AS DOUBLE)) AS frp_sum
FROM fire_detections_raw
WHERE TRY_CAST(longitude AS DOUBLE) IS NOT NULL AND TRY_CAST(latitude AS DOUBLE) IS NOT NULL
  AND TRY_CAST(acq_date AS DATE) IS NOT NULL
GROUP BY 1, 2, 3
"""

PROVINCE_BOUNDARIES_PARSED_SQL = """
WITH g AS (
  SELECT shape_id, shape_name, shape_group,
         CAST(CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
                   THEN '[' || json_extract(geometry, '$.coordinates') || ']'
                   ELSE json_extract(geometry, '$.coordinates') END AS DOUBLE[][][][]) AS parts
  FROM province_boundaries),
p AS (SELECT shape_id, shape_name, shape_group, unnest(parts) AS rings,
             unnest(generate_series(0, len(parts) - 1)) AS part_no FROM g),
r AS (SELECT shape_id, shape_name, shape_group, part_no, unnest(rings) AS ring,
             unnest(generate_series(0, len(rings) - 1)) AS ring_no FROM p)
SELECT shape_id, shape_name, shape_group, CAST(part_no AS INTEGER) AS part_no, CAST(ring_no AS INTEGER) AS ring_no,
       CAST(len(ring) AS INTEGER) AS n_vertices,
       list_min(list_transform(ring, lambda v: v[1])) AS min_lon, list_min(list_transform(ring, lambda v: v[2])) AS min_lat,
       list_max(list_transform(ring, lambda v: v[1])) AS max_lon, list_max(list_transform(ring, lambda v: v[2])) AS max_lat
FROM r
"""

_SHORT_DATE = ("CAST(make_date(CASE WHEN CAST(split_part(date, '-', 3) AS INTEGER) >= 69 "
               "THEN 1900 ELSE 2000 END + CAST(split_part(date, '-', 3) AS INTEGER), "
               "CAST(strftime(strptime('2000-' || split_part(date, '-', 2) || '-01', '%Y-%b-%d'), '%m') AS INTEGER), "
               "CAST(split_part(date, '-', 1) AS INTEGER)) AS DATE)")

AIR_QUALITY_CLEAN_SQL = f"""
SELECT station, {_SHORT_DATE} AS date,
       {", ".join(f"CAST(NULLIF(trim({p}), '') AS FLOAT) AS {p}" for p in ["pm25", "pm10", "o3", "no2", "so2", "co"])}
FROM air_quality_daily
"""

AIR_QUALITY_STATION_COVERAGE_SQL = f"""
WITH t AS (SELECT station, {_SHORT_DATE} AS d, NULLIF(trim(pm25), '') AS pm25 FROM air_quality_daily),
days AS (SELECT station, d, count(pm25) AS has FROM t GROUP BY station, d),
s AS (SELECT station, min(d) AS first_date, max(d) AS last_date, count(*) AS n_days,
             count(*) FILTER (WHERE has = 0) AS pm25_missing_days FROM days GROUP BY station),
rep AS (SELECT station, sum(c - 1) AS repeated_rows
        FROM (SELECT station, date, pm25, pm10, o3, no2, so2, co, count(*) AS c
              FROM air_quality_daily GROUP BY ALL) GROUP BY station)
SELECT s.station, first_date, last_date, n_days,
       CAST(datediff('day', first_date, last_date) + 1 - n_days AS BIGINT) AS missing_days,
       pm25_missing_days, CAST(repeated_rows AS BIGINT) AS repeated_rows
FROM s JOIN rep ON s.station = rep.station
"""

STATION_MONTHLY_PM25_SQL = f"""
WITH c AS ({AIR_QUALITY_CLEAN_SQL})
SELECT station, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT CASE WHEN pm25 IS NOT NULL THEN date END) AS pm25_days,
       avg(CAST(pm25 AS DOUBLE)) AS mean_pm25, max(CAST(pm25 AS DOUBLE)) AS max_pm25
FROM c GROUP BY station, CAST(date_trunc('month', date) AS DATE)
"""

HAZE_EPISODES_SQL = f"""
WITH d AS (SELECT station, date, max(pm25) AS pm25 FROM ({AIR_QUALITY_CLEAN_SQL}) c GROUP BY station, date HAVING max(pm25) > 150),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INT) AS run FROM d)
SELECT station, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(pm25) AS max_pm25,
       avg(CAST(pm25 AS DOUBLE)) AS mean_pm25
FROM r GROUP BY station, run
"""

_FEED = r"""SELECT split_part(path, '/', 3) AS product, split_part(path, '/', 4) AS country_id,
       TRY_CAST(NULLIF(regexp_extract(path, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS d,
       path, modified_at, octet_length(content) AS n_bytes
FROM fire_feed_files"""

FIRE_PARTITION_CALENDAR_SQL = f"""
WITH f AS ({_FEED}),
a AS (SELECT CAST(max(modified_at) - INTERVAL 4 HOUR AS DATE) - 1 AS last_due FROM fire_feed_files),
pairs AS (SELECT DISTINCT product, country_id FROM f WHERE d IS NOT NULL),
cal AS (SELECT product, country_id,
               CAST(unnest(generate_series(DATE '2025-02-01', (SELECT last_due FROM a), INTERVAL 1 DAY)) AS DATE) AS partition_date
        FROM pairs),
c AS (SELECT product, country_id, d, count(*) AS n FROM f WHERE d IS NOT NULL GROUP BY product, country_id, d)
SELECT cal.product, cal.country_id, cal.partition_date, COALESCE(c.n, 0) > 0 AS landed, COALESCE(c.n, 0) AS n_files
FROM cal LEFT JOIN c ON cal.product = c.product AND cal.country_id = c.country_id AND cal.partition_date = c.d
"""

FIRE_DAILY_ARCHIVE_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY product, country_id, d ORDER BY modified_at DESC, path DESC) AS rk,
                  count(*) OVER (PARTITION BY product, country_id, d) AS n_fetches
           FROM ({_FEED}) x WHERE d IS NOT NULL)
SELECT product, country_id, d AS partition_date, path, modified_at, n_bytes, n_fetches FROM f WHERE rk = 1
"""
