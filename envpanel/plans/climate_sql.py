"""Expected-result SQL (DuckDB dialect) stating what the climate and disease jobs return.

Each constant reads the raw tables under their own names and is used by the
tests to check the Spark jobs row for row.
"""

_MEASURES = ["tave", "tmin", "tmax", "heat_index", "pr", "wind_speed", "rh", "solar_rad", "uv_rad"]
_LOC = "a.adm1_en, a.adm1_pcode, a.adm2_en, a.adm2_pcode, a.adm3_en, a.adm3_pcode"
_DISEASES = [
    ("ACUTE BLOODY DIARRHEA", "diarrhea_cases"),
    ("CHIKUNGUYA VIRAL DISEASE", "chikungunya_cases"),
    ("CHOLERA", "cholera_cases"),
    ("DENGUE FEVER", "dengue_cases"),
    ("HEPATITIS A", "hepa_a_cases"),
    ("LEPTOSPIROSIS", "lepto_cases"),
    ("RABIES", "rabies_cases"),
    ("ROTAVIRAL ENTERITIS", "rotavirus_cases"),
    ("TYPHOID FEVER", "typhoid_cases"),
]
_DNAMES = ", ".join(c for _, c in _DISEASES)

CLIMATE_LOCATED_SQL = f"""
SELECT c.uuid, c.date, {_LOC}, a.adm4_en, a.adm4_pcode, {", ".join("c." + m for m in _MEASURES)}
FROM climate_daily c LEFT JOIN admin_areas a ON c.adm4_pcode = a.adm4_pcode
"""

CLIMATE_CLEAN_SQL = f"""
SELECT uuid, CAST(date AS DATE) AS date, adm1_en, adm1_pcode, adm2_en, adm2_pcode, adm3_en, adm3_pcode,
       adm4_en, adm4_pcode, {", ".join(f"COALESCE(CAST({m} AS FLOAT), 0::FLOAT) AS {m}" for m in _MEASURES)}
FROM ({CLIMATE_LOCATED_SQL}) l
"""

DISEASE_LOCATED_SQL = f"""
SELECT d.uuid, d.date, {_LOC}, d.disease_icd10_code, d.disease_common_name, d.case_total
FROM disease_weekly d LEFT JOIN admin_areas a ON d.adm3_pcode = a.adm3_pcode
"""

DISEASE_CLEAN_SQL = f"""
SELECT uuid, CAST(date AS DATE) AS date, adm1_en, adm1_pcode, adm2_en, adm2_pcode, adm3_en, adm3_pcode,
       disease_icd10_code, disease_common_name,
       CASE WHEN case_total IS NULL THEN NULL
            WHEN CAST(case_total AS DECIMAL(38, 9)) = floor(CAST(case_total AS DECIMAL(38, 9)))
            THEN CAST(CAST(case_total AS DECIMAL(38, 9)) AS INTEGER)
            ELSE error('not a whole number') END AS case_total
FROM ({DISEASE_LOCATED_SQL}) l
"""


def _daily(measures: list[str]) -> str:
    cols = ", ".join(measures)
    avgs = ", ".join(f"avg(CAST({m} AS DOUBLE)) AS {m}" for m in measures)
    picks = ", ".join(f"g.{m}" for m in measures)
    return f"""
WITH d AS (
  SELECT DISTINCT date, adm3_en, adm3_pcode, adm4_en, adm4_pcode, {cols}
  FROM ({CLIMATE_CLEAN_SQL}) cc
  WHERE date >= DATE '2020-01-01' AND date < DATE '2022-12-31' AND adm3_pcode IS NOT NULL),
g AS (SELECT adm3_pcode, date, min(adm3_en) AS adm3_en, {avgs} FROM d GROUP BY adm3_pcode, date),
b AS (SELECT adm3_pcode, min(date) AS lo, max(date) AS hi FROM g GROUP BY adm3_pcode),
cal AS (SELECT adm3_pcode, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT cal.adm3_pcode, cal.date, g.adm3_en, {picks}
FROM cal LEFT JOIN g ON cal.adm3_pcode = g.adm3_pcode AND cal.date = g.date
"""


def _weekly(measures: list[str], with_name: bool) -> str:
    aggs = ", ".join(
        f"sum({m}) AS {m}" if m == "pr" else f"avg({m}) AS {m}" for m in measures
    )
    picks = ", ".join(f"COALESCE(g.{m}, 0) AS {m}" if m == "pr" else f"g.{m}" for m in measures)
    name = ", g.adm3_en" if with_name else ""
    return f"""
WITH daily AS ({_daily(measures)}),
w AS (SELECT *, date + CAST((8 - isodow(date)) % 7 AS INTEGER) AS wk FROM daily),
g AS (SELECT adm3_pcode, wk AS date, arg_min(adm3_en, date) FILTER (WHERE adm3_en IS NOT NULL) AS adm3_en, {aggs}
      FROM w GROUP BY adm3_pcode, wk),
b AS (SELECT adm3_pcode, min(date) AS lo, max(date) AS hi FROM g GROUP BY adm3_pcode),
cal AS (SELECT adm3_pcode, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM b)
SELECT cal.adm3_pcode, cal.date{name}, {picks}
FROM cal LEFT JOIN g ON cal.adm3_pcode = g.adm3_pcode AND cal.date = g.date
WHERE cal.date <> DATE '2023-01-02'
"""


DAILY_CITY_CLIMATE_SQL = _daily(["tave", "pr"])
WEEKLY_CITY_CLIMATE_SQL = _weekly(["tave", "pr"], True)
WEEKLY_CITY_CLIMATE_ALL_MEASURES_SQL = _weekly(_MEASURES, False)

WEEKLY_DISEASE_WIDE_SQL = f"""
WITH r AS (
  SELECT DISTINCT date, adm3_en, adm3_pcode, disease_common_name, case_total
  FROM ({DISEASE_CLEAN_SQL}) dc
  WHERE date >= DATE '2020-01-01' AND date < DATE '2022-12-31' AND adm3_pcode IS NOT NULL
    AND disease_common_name IN ({", ".join(f"'{t}'" for t, _ in _DISEASES)})),
g AS (
  SELECT date, adm3_en, adm3_pcode,
         {", ".join(f"count(*) FILTER (WHERE disease_common_name = '{t}') AS n_{c}, max(case_total) FILTER (WHERE disease_common_name = '{t}') AS {c}" for t, c in _DISEASES)}
  FROM r GROUP BY date, adm3_en, adm3_pcode)
SELECT date, adm3_en, adm3_pcode,
       {", ".join(f"CASE WHEN n_{c} > 1 THEN error('conflicting totals') ELSE {c} END AS {c}" for _, c in _DISEASES)}
FROM g
"""

WEEKLY_CLIMATE_DISEASE_PANEL_SQL = f"""
WITH w AS ({WEEKLY_CITY_CLIMATE_SQL}), d AS ({WEEKLY_DISEASE_WIDE_SQL})
SELECT w.adm3_pcode, w.date, w.adm3_en, w.tave, w.pr, {", ".join("d." + c for _, c in _DISEASES)}
FROM w LEFT JOIN d ON w.date = d.date AND w.adm3_pcode IS NOT DISTINCT FROM d.adm3_pcode
  AND w.adm3_en IS NOT DISTINCT FROM d.adm3_en
"""

EARLIEST_NONZERO_CASES_SQL = f"""
SELECT * FROM ({DISEASE_CLEAN_SQL}) dc
WHERE case_total IS NOT NULL AND case_total <> 0
ORDER BY date, adm3_pcode NULLS LAST, disease_common_name, uuid
LIMIT 50
"""

_PANEL_VARIABLES = ["tave", "pr", *[c for _, c in _DISEASES]]
_NAMED = f"SELECT * FROM ({WEEKLY_CLIMATE_DISEASE_PANEL_SQL}) p WHERE adm3_pcode IS NOT NULL AND adm3_en IS NOT NULL"


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


CITY_PANEL_DESCRIBE_SQL = f"""
WITH n AS ({_NAMED}),
l AS ({" UNION ALL ".join(f"SELECT adm3_pcode, adm3_en, '{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM n" for v in _PANEL_VARIABLES)})
SELECT adm3_pcode, adm3_en, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY adm3_pcode, adm3_en, variable
"""

CITY_PANEL_MEANS_SQL = f"""
SELECT adm3_pcode, adm3_en, {", ".join(f"avg(CAST({v} AS DOUBLE)) AS {v}" for v in _PANEL_VARIABLES)}
FROM ({_NAMED}) n GROUP BY adm3_pcode, adm3_en
"""

_STUDY = ["dengue_cases", "tave", "pr"]

CITY_CORRELATION_MATRIX_SQL = f"""
WITH n AS ({_NAMED}),
pairs AS ({" UNION ALL ".join(f"SELECT adm3_pcode, adm3_en, '{a}' AS var_a, '{b}' AS var_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM n" for a in _STUDY for b in _STUDY)})
SELECT adm3_pcode, adm3_en, var_a, var_b,
       CASE WHEN var_a = var_b AND ({_pearson("x", "y")}) IS NOT NULL THEN 1.0 ELSE {_pearson("x", "y")} END AS r,
       regr_count(y, x) AS n
FROM pairs GROUP BY adm3_pcode, adm3_en, var_a, var_b
"""

CORRELATION_OF_CORRELATION_SQL = f"""
WITH m AS ({CITY_CORRELATION_MATRIX_SQL}),
pairs AS (SELECT l.adm3_pcode, l.adm3_en, l.var_b AS col_a, r.var_b AS col_b, l.r AS x, r.r AS y
          FROM m l JOIN m r ON l.adm3_pcode = r.adm3_pcode AND l.adm3_en = r.adm3_en AND l.var_a = r.var_a)
SELECT adm3_pcode, adm3_en, col_a, col_b,
       CASE WHEN col_a = col_b AND ({_pearson("x", "y")}) IS NOT NULL THEN 1.0 ELSE {_pearson("x", "y")} END AS r,
       regr_count(y, x) AS n
FROM pairs GROUP BY adm3_pcode, adm3_en, col_a, col_b
"""

CITY_RAINFALL_DENGUE_TRENDLINE_SQL = f"""
WITH n AS (SELECT * FROM ({_NAMED}) q WHERE pr IS NOT NULL AND dengue_cases IS NOT NULL),
g AS (SELECT adm3_pcode, adm3_en, count(*) AS n,
             CASE WHEN count(*) >= 2 AND regr_sxx(CAST(dengue_cases AS DOUBLE), pr) > 0
                  THEN regr_slope(CAST(dengue_cases AS DOUBLE), pr) END AS slope,
             CASE WHEN count(*) >= 2 AND regr_sxx(CAST(dengue_cases AS DOUBLE), pr) > 0
                  THEN regr_intercept(CAST(dengue_cases AS DOUBLE), pr) END AS intercept
      FROM n GROUP BY adm3_pcode, adm3_en)
SELECT adm3_pcode, adm3_en, n, slope, intercept,
       CASE WHEN slope IS NOT NULL THEN 'y = ' || printf('%.2f', slope) || 'x + ' || printf('%.2f', intercept) END AS equation
FROM g
"""

CITY_RAINFALL_DISEASE_FITTED_SQL = f"""
WITH p AS MATERIALIZED ({WEEKLY_CLIMATE_DISEASE_PANEL_SQL}),
l AS (UNPIVOT p ON COLUMNS('_cases$') INTO NAME series VALUE cases),
g AS (SELECT adm3_pcode, series, count(*) AS n, regr_sxx(CAST(cases AS DOUBLE), pr) AS sxx,
             regr_slope(CAST(cases AS DOUBLE), pr) AS m, regr_intercept(CAST(cases AS DOUBLE), pr) AS b
      FROM l WHERE pr IS NOT NULL GROUP BY adm3_pcode, series)
SELECT l.adm3_pcode, replace(l.series, '_cases', '') AS series, date, pr, cases,
       CASE WHEN n >= 2 AND sxx > 0 THEN m * pr + b END AS fitted
FROM l JOIN g ON l.adm3_pcode IS NOT DISTINCT FROM g.adm3_pcode AND l.series = g.series
WHERE pr IS NOT NULL
"""

LAGGED_RAINFALL_DENGUE_CORRELATION_SQL = f"""
WITH w AS (SELECT adm3_pcode, CAST(dengue_cases AS DOUBLE) AS y, CAST(pr AS DOUBLE) AS x,
                  row_number() OVER (PARTITION BY adm3_pcode ORDER BY date) AS i
           FROM ({WEEKLY_CLIMATE_DISEASE_PANEL_SQL}) p),
lags AS (SELECT unnest(range(0, 13)) AS lag),
pairs AS (SELECT a.adm3_pcode, l.lag, b.x, a.y FROM w a CROSS JOIN lags l
          LEFT JOIN w b ON b.adm3_pcode = a.adm3_pcode AND b.i = a.i - l.lag)
SELECT adm3_pcode, CAST(lag AS INTEGER) AS lag, {_pearson("x", "y")} AS r, regr_count(y, x) AS n
FROM pairs GROUP BY adm3_pcode, lag
"""


def _decomposition(variables: list[str], multiplicative: bool) -> str:
    series = " UNION ALL ".join(
        f"SELECT adm3_pcode, '{v}' AS variable, date, CAST({v} AS DOUBLE) AS x FROM p" for v in variables
    )
    detrend = "x / trend" if multiplicative else "x - trend"
    centre = "sk / ms" if multiplicative else "sk - ms"
    resid = "x / (trend * seasonal)" if multiplicative else "x - trend - seasonal"
    nonpos = "WHEN nonpos > 0 THEN 'nonpositive' " if multiplicative else ""
    return f"""
WITH p AS ({WEEKLY_CLIMATE_DISEASE_PANEL_SQL}),
l AS ({series}),
w AS (SELECT *, row_number() OVER s AS i, count(*) OVER g AS nn,
             sum(CASE WHEN x IS NULL THEN 1 ELSE 0 END) OVER g AS nulls,
             sum(CASE WHEN x <= 0 THEN 1 ELSE 0 END) OVER g AS nonpos,
             sum(x) OVER (s ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) AS tot,
             lag(x, 26) OVER s AS lg, lead(x, 26) OVER s AS ld
      FROM l WINDOW g AS (PARTITION BY adm3_pcode, variable), s AS (PARTITION BY adm3_pcode, variable ORDER BY date)),
t AS (SELECT *, CASE WHEN i > 26 AND i <= nn - 26 THEN (tot - 0.5 * (lg + ld)) / 52 END AS trend,
             (i - 1) % 52 AS phase,
             CASE WHEN nulls > 0 THEN 'gaps' {nonpos}WHEN nn < 104 THEN 'short' ELSE 'ok' END AS status
      FROM w),
s AS (SELECT adm3_pcode, variable, phase, avg({detrend}) AS sk FROM t GROUP BY adm3_pcode, variable, phase),
m AS (SELECT adm3_pcode, variable, avg(sk) AS ms FROM s GROUP BY adm3_pcode, variable),
o AS (SELECT t.*, {centre} AS seasonal FROM t JOIN s USING (adm3_pcode, variable, phase) JOIN m USING (adm3_pcode, variable))
SELECT adm3_pcode, variable, date, x AS observed,
       CASE WHEN status = 'ok' THEN trend END AS trend,
       CASE WHEN status = 'ok' THEN seasonal END AS seasonal,
       CASE WHEN status = 'ok' THEN {resid} END AS resid, status
FROM o
"""


CITY_DENGUE_DECOMPOSITION_SQL = _decomposition(["tave", "pr", "dengue_cases"], False)
CITY_MULTIPLICATIVE_DECOMPOSITION_SQL = _decomposition(["tave", "pr", "dengue_cases"], True)
CITY_DISEASE_DECOMPOSITION_ALL_SQL = _decomposition([c for _, c in _DISEASES], False)

POOLED_DENGUE_OLS_FIT_SQL = f"""
WITH r AS (SELECT CAST(dengue_cases AS DOUBLE) AS y, tave AS a, pr AS b
           FROM ({WEEKLY_CLIMATE_DISEASE_PANEL_SQL}) p
           WHERE dengue_cases IS NOT NULL AND tave IS NOT NULL AND pr IS NOT NULL),
m AS (SELECT count(*) AS n, covar_pop(a, a) * count(*) AS s11, covar_pop(a, b) * count(*) AS s12,
             covar_pop(b, b) * count(*) AS s22, covar_pop(a, y) * count(*) AS s1y,
             covar_pop(b, y) * count(*) AS s2y, covar_pop(y, y) * count(*) AS syy FROM r),
c AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM m),
f AS (SELECT *, greatest(syy - b1 * s1y - b2 * s2y, 0) AS ssr FROM c),
g AS (SELECT *, 1 - ssr / syy AS r2, n - 3 AS dfr,
             -n / 2.0 * (ln(2 * pi()) + ln(ssr / n) + 1) AS llf FROM f),
h AS (SELECT *, (r2 / 2) / ((1 - r2) / dfr) AS fs FROM g)
SELECT n, CAST(2 AS BIGINT) AS df_model, CAST(dfr AS BIGINT) AS df_resid, r2 AS r_squared,
       1 - (1 - r2) * (n - 1) / dfr AS adj_r_squared, fs AS f_statistic,
       pow(dfr / (dfr + 2 * fs), dfr / 2.0) AS f_p_value, llf AS log_likelihood,
       -2 * llf + 6 AS aic, -2 * llf + 3 * ln(n) AS bic
FROM h
"""
