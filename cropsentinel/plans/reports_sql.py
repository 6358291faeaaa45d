"""Reference SQL (DuckDB dialect) for grid reports, boundaries and request demand."""

from cropsentinel.plans.panel_sql import CURRENT_PANEL_CTE, _WS
from cropsentinel.plans.serving_sql import risk_grid_cte

_CATEGORY = "CASE WHEN {m} >= 1.5 THEN 'High Risk' WHEN {m} >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END"

REGIONAL_YEAR_CTE = (
    risk_grid_cte()
    + f""",
ryear AS (
  SELECT region, avg(risk_level) AS predicted_risk, {_CATEGORY.format(m="avg(risk_level)")} AS risk_category
  FROM grid GROUP BY region
),
ryear_ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY predicted_risk DESC, region ASC) AS INT) AS position
  FROM ryear
)"""
)

REGIONAL_RISK_YEAR_SQL = "WITH RECURSIVE " + REGIONAL_YEAR_CTE + "\nSELECT * FROM ryear_ranked"

RISK_BY_REGION_CROP_SQL = (
    "WITH RECURSIVE "
    + risk_grid_cte()
    + "\nSELECT region, crop, avg(risk_level) AS mean_risk FROM grid GROUP BY region, crop"
)

HIGH_RISK_COMBINATIONS_SQL = (
    "WITH RECURSIVE "
    + risk_grid_cte()
    + "\nSELECT region, crop, year, risk_category FROM grid WHERE risk_level = 2"
)

REGION_CROP_RISK_SQL = (
    "WITH RECURSIVE "
    + risk_grid_cte()
    + "\nSELECT crop, boosted_risk, forest_risk, risk_category FROM grid WHERE region = 'Hadaro Dega'"
)

BOUNDARIES_CTE = """
shapes AS (
  SELECT collection_id, name, CAST(u.pos - 1 AS INT) AS position, u.f.properties.adm1_en AS region,
    u.f.properties.adm1_pcode AS pcode, u.f.geometry AS geometry
  FROM boundary_collections,
    LATERAL (SELECT unnest(features) AS f, generate_subscripts(features, 1) AS pos) u
  WHERE u.f IS NOT NULL
)"""

LOAD_BOUNDARIES_SQL = "WITH " + BOUNDARIES_CTE + "\nSELECT * FROM shapes"

REGIONAL_RISK_MAP_SQL = (
    "WITH RECURSIVE "
    + REGIONAL_YEAR_CTE
    + ","
    + BOUNDARIES_CTE
    + """
SELECT y.region, y.predicted_risk, y.risk_category, s.region IS NOT NULL AS matched,
  s.collection_id, s.pcode, s.geometry
FROM ryear y LEFT JOIN shapes s ON s.region = y.region"""
)

BOUNDARY_MATCH_REPORT_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + ","
    + BOUNDARIES_CTE
    + """,
p AS (SELECT DISTINCT region AS name FROM panel),
b AS (SELECT DISTINCT region AS name FROM shapes WHERE region IS NOT NULL)
SELECT name, 'panel_only' AS side FROM p WHERE name NOT IN (SELECT name FROM b)
UNION ALL
SELECT name, 'boundary_only' FROM b WHERE name NOT IN (SELECT name FROM p)"""
)

_REQS = f"""
reqs AS (
  SELECT DISTINCT ON (request_id) request_id, session_id, requested_at, received_at, channel, year,
    trim(region, {_WS}) AS region, trim(crop, {_WS}) AS crop
  FROM risk_requests
)"""

REQUEST_DEMAND_BY_REGION_DAY_SQL = (
    "WITH "
    + _REQS
    + """
SELECT CAST(requested_at AS DATE) AS day, region, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM reqs GROUP BY ALL"""
)

TOP_REQUESTED_SERIES_SQL = (
    "WITH "
    + _REQS
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region, crop) AS INT) AS position,
  region, crop, CAST(count(*) AS BIGINT) AS requests
FROM reqs WHERE region IS NOT NULL AND crop IS NOT NULL
GROUP BY region, crop
ORDER BY position LIMIT 20"""
)

STREAM_REQUEST_COUNTS_HOURLY_SQL = (
    "WITH "
    + _REQS
    + """
SELECT date_trunc('hour', requested_at) AS window_start, region, CAST(count(*) AS BIGINT) AS requests
FROM reqs
WHERE region IS NOT NULL AND received_at <= date_trunc('hour', requested_at) + INTERVAL 2 HOUR
GROUP BY ALL"""
)

