"""Reference SQL (DuckDB dialect) for the profiling and history-analysis jobs."""

from cropsentinel.plans.features_sql import COMPACT_TABLE_CTE, FULL_FEATURES_CTE
from cropsentinel.plans.panel_sql import CURRENT_PANEL_CTE

DATASET_OVERVIEW_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(12 AS INT) AS columns,
  CAST(count(DISTINCT region) AS BIGINT) AS regions, CAST(count(DISTINCT crop) AS BIGINT) AS crops,
  CAST(count(DISTINCT year) AS BIGINT) AS years, min(year) AS first_year, max(year) AS last_year
FROM panel"""
)

DESCRIBE_COLUMNS_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """,
v AS (
  SELECT 'year' AS field, CAST(year AS DOUBLE) AS v FROM panel
  UNION ALL SELECT 'area_ha', area_ha FROM panel
  UNION ALL SELECT 'production_kg', production_kg FROM panel
  UNION ALL SELECT 'yield_kg_ha', yield_kg_ha FROM panel
)
SELECT field, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
  max(v) AS max
FROM v GROUP BY field"""
)

_RAW_TYPES = (
    ("region", "string"),
    ("crop", "string"),
    ("year", "int"),
    ("area_ha", "string"),
    ("production_kg", "string"),
    ("yield_kg_ha", "string"),
    ("region_growth_rate", "double"),
    ("crop_trend", "double"),
    ("source_file", "string"),
    ("sheet_row", "int"),
    ("reported_at", "timestamp_ntz"),
    ("notes", "string"),
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, CAST({i} AS INT) AS position, '{t}' AS type, "
    f"CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) - count({c}) AS BIGINT) AS missing "
    f"FROM crop_panel"
    for i, (c, t) in enumerate(_RAW_TYPES)
)

DISTINCT_DOMAINS_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """
SELECT 'year' AS field, CAST(year AS VARCHAR) AS value,
  CAST(row_number() OVER (ORDER BY year DESC) AS INT) AS position
FROM (SELECT DISTINCT year FROM panel WHERE year IS NOT NULL)
UNION ALL
SELECT 'region', region, CAST(row_number() OVER (ORDER BY region) AS INT)
FROM (SELECT DISTINCT region FROM panel WHERE region IS NOT NULL)
UNION ALL
SELECT 'crop', crop, CAST(row_number() OVER (ORDER BY crop) AS INT)
FROM (SELECT DISTINCT crop FROM panel WHERE crop IS NOT NULL)"""
)

CLASS_DISTRIBUTION_SQL = (
    "WITH "
    + COMPACT_TABLE_CTE
    + """
SELECT CAST(c.k AS INT) AS risk_label, c.name, CAST(count(ct.risk_label) AS BIGINT) AS rows,
  count(ct.risk_label) / (SELECT count(*) FROM ct) AS share
FROM (VALUES (0, 'Low Risk'), (1, 'Medium Risk'), (2, 'High Risk')) c(k, name)
LEFT JOIN ct ON ct.risk_label = c.k
GROUP BY c.k, c.name"""
)

PREVIEW_PANEL_SQL = (
    "WITH " + CURRENT_PANEL_CTE + "\nSELECT * FROM panel ORDER BY region, crop, year LIMIT 20"
)

ROW_AT_POSITION_SQL = (
    "WITH " + COMPACT_TABLE_CTE + "\nSELECT * FROM ct ORDER BY region, crop, year LIMIT 1 OFFSET 0"
)

NATIONAL_PRODUCTION_TOTALS_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """
SELECT year, crop, sum(production_kg) AS total_production_kg, sum(area_ha) AS total_area_ha,
  CAST(count(DISTINCT region) FILTER (WHERE production_kg IS NOT NULL) AS BIGINT) AS regions,
  sum(production_kg) FILTER (WHERE production_kg IS NOT NULL AND area_ha > 0)
    / nullif(sum(area_ha) FILTER (WHERE production_kg IS NOT NULL AND area_ha > 0), 0) AS weighted_yield
FROM panel GROUP BY year, crop"""
)

ZERO_PRODUCTION_RUNS_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """,
z AS (
  SELECT region, crop, year, coalesce(production_kg = 0, false) AS zero,
    row_number() OVER (PARTITION BY region, crop ORDER BY year) AS rn
  FROM panel
),
g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY region, crop, zero ORDER BY year) AS grp FROM z
)
SELECT region, crop, min(year) AS start_year, max(year) AS end_year, CAST(count(*) AS BIGINT) AS rows
FROM g WHERE zero GROUP BY region, crop, grp"""
)

MINIMAL_REGIONAL_RISK_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """,
y AS (
  SELECT region, coalesce(yield_kg_ha, 0.0) AS y FROM panel
),
a AS (
  SELECT region, coalesce((y - avg(y) OVER (PARTITION BY region))
                          / nullif(stddev_samp(y) OVER (PARTITION BY region), 0), 0.0) AS anomaly
  FROM y
),
per AS (
  SELECT region, CAST(count(*) AS BIGINT) AS rows,
    avg(CASE WHEN anomaly >= -0.5 THEN 0 WHEN anomaly >= -1.5 THEN 1 ELSE 2 END) AS mean_label
  FROM a GROUP BY region
)
SELECT region, rows, mean_label,
  CASE WHEN mean_label >= 1.5 THEN 'High Risk' WHEN mean_label >= 0.5 THEN 'Medium Risk'
       ELSE 'Low Risk' END AS risk_category,
  CAST(row_number() OVER (ORDER BY mean_label DESC, region ASC) AS INT) AS position
FROM per"""
)

RISK_TRANSITIONS_SQL = (
    "WITH "
    + COMPACT_TABLE_CTE
    + """,
p AS (
  SELECT region, lag(risk_label) OVER (PARTITION BY region, crop ORDER BY year) AS from_label,
    risk_label AS to_label
  FROM ct
)
SELECT region, from_label, to_label, CAST(count(*) AS BIGINT) AS transitions
FROM p WHERE from_label IS NOT NULL GROUP BY ALL"""
)

TOP_WARNING_SERIES_SQL = (
    "WITH "
    + FULL_FEATURES_CTE
    + """
SELECT region, crop, year, early_warning_score,
  CAST(row_number() OVER (PARTITION BY region ORDER BY early_warning_score DESC, crop ASC) AS INT)
    AS position
FROM feat WHERE year = 2022
QUALIFY position <= 5"""
)

SERIES_YIELD_TREND_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """
SELECT region, crop, CAST(count(*) AS BIGINT) AS years, min(year) AS first_year, max(year) AS last_year,
  regr_slope(yield_kg_ha, CAST(year AS DOUBLE)) AS slope,
  regr_intercept(yield_kg_ha, CAST(year AS DOUBLE)) AS intercept,
  regr_r2(yield_kg_ha, CAST(year AS DOUBLE)) AS r2
FROM panel WHERE yield_kg_ha IS NOT NULL GROUP BY region, crop"""
)

# The seeded sample: rows in order of md5(seed, region, crop, year), first 1000.
SAMPLE_ROWS_FOR_EXPLANATION_SQL = (
    "WITH "
    + COMPACT_TABLE_CTE
    + """
SELECT * FROM ct
ORDER BY md5(concat_ws(chr(1), '42', region, crop, CAST(year AS VARCHAR))), region, crop, year
LIMIT 1000"""
)

TRAINING_DATA_DRIFT_SQL = (
    "WITH "
    + COMPACT_TABLE_CTE
    + """,
v AS (
  SELECT year, feature, value
  FROM ct UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (year, region, crop, region_code, crop_code, risk_label))))
),
sides AS (
  SELECT y.year, feature, value, CAST(value IS NOT NULL AND v.year = y.year AS INT) AS own,
    CAST(value IS NOT NULL AND v.year < y.year AS INT) AS old
  FROM v JOIN (SELECT DISTINCT year FROM ct) y ON v.year <= y.year
),
shares AS (
  SELECT *, sum(own) OVER upto AS own_upto, sum(old) OVER upto AS old_upto, sum(own) OVER side AS n, sum(old) OVER side AS m,
    min(CASE WHEN old = 1 THEN value END) OVER side AS least, max(CASE WHEN old = 1 THEN value END) OVER side AS greatest
  FROM sides WINDOW side AS (PARTITION BY year, feature), upto AS (PARTITION BY year, feature ORDER BY value)
)
SELECT year, feature, CAST(any_value(n) AS BIGINT) AS rows, CAST(any_value(m) AS BIGINT) AS earlier_rows,
  CASE WHEN any_value(n) > 0 AND any_value(m) > 0 THEN max(abs(own_upto / n - old_upto / m)) END AS distance,
  CASE WHEN any_value(n) > 0 AND any_value(m) > 0
       THEN sum(CASE WHEN own = 1 AND (value < least OR value > greatest) THEN 1 ELSE 0 END) / any_value(n) END AS outside_share
FROM shares WHERE year > (SELECT min(year) FROM ct) GROUP BY year, feature"""
)
