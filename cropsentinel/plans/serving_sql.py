"""Reference SQL (DuckDB dialect) for the serving jobs."""

from cropsentinel.operators.features import COMPACT_MEASURES
from cropsentinel.plans.features_sql import COMPACT_TABLE_CTE
from cropsentinel.plans.models_sql import score_ctes
from cropsentinel.plans.panel_sql import _WS

_MEASURES = ", ".join(COMPACT_MEASURES)

REQUESTS_CTE = (
    COMPACT_TABLE_CTE
    + f""",
reqs AS MATERIALIZED (
  SELECT DISTINCT ON (request_id) request_id, session_id, requested_at, received_at, channel, year,
    trim(region, {_WS}) AS region, trim(crop, {_WS}) AS crop
  FROM risk_requests
),
complete AS (SELECT * FROM reqs WHERE year IS NOT NULL AND region IS NOT NULL AND crop IS NOT NULL)"""
)


def donor_ctes(keys: str) -> str:
    """CTEs choosing the donor of each distinct (region, crop, year) in CTE ``keys``.

    Defines ``donor(region, crop, year, match_tier, donor_region, donor_crop, donor_year)``.
    """
    return f"""kt AS (
  SELECT k.region, k.crop, k.year,
    CASE WHEN EXISTS (SELECT 1 FROM ct WHERE ct.region = k.region AND ct.crop = k.crop) THEN 'series'
         WHEN EXISTS (SELECT 1 FROM ct WHERE ct.region = k.region) THEN 'region' ELSE 'table' END AS match_tier
  FROM (SELECT DISTINCT region, crop, year FROM {keys}) k
),
cand AS (
  SELECT kt.*, h.region AS dr, h.crop AS dc, h.year AS dy FROM kt JOIN ct h
    ON h.region = kt.region AND h.crop = kt.crop WHERE kt.match_tier = 'series'
  UNION ALL
  SELECT kt.*, h.region, h.crop, h.year FROM kt JOIN ct h ON h.region = kt.region
    WHERE kt.match_tier = 'region'
  UNION ALL
  SELECT kt.*, h.region, h.crop, h.year FROM kt, ct h WHERE kt.match_tier = 'table'
),
donor AS (
  SELECT region, crop, year, match_tier,
    arg_min(struct_pack(r := dr, c := dc, y := dy),
            struct_pack(a := abs(dy - year), b := dy, c := dr, d := dc)) AS d
  FROM cand GROUP BY ALL
),
donor_flat AS (
  SELECT region, crop, year, match_tier, d.r AS donor_region, d.c AS donor_crop, d.y AS donor_year FROM donor
)"""


_MEDIANS = ", ".join(
    f"median(CASE WHEN isfinite({c}) THEN {c} END) AS m_{c}" for c in COMPACT_MEASURES
)
_FILLED = ", ".join(
    f"coalesce(CASE WHEN isfinite(h.{c}) THEN h.{c} END, m.m_{c}) AS {c}" for c in COMPACT_MEASURES
)


def inputs_ctes(keys: str) -> str:
    """Donors of ``keys`` plus their model inputs: defines ``inputs``."""
    return (
        donor_ctes(keys)
        + f""",
med AS (SELECT {_MEDIANS} FROM ct),
inputs AS (
  SELECT d.region, d.crop, d.year, d.match_tier, {_FILLED}
  FROM donor_flat d JOIN ct h ON h.region = d.donor_region AND h.crop = d.donor_crop
    AND h.year = d.donor_year, med m
)"""
    )


_CODES = """
rc AS (SELECT DISTINCT region, region_code FROM ct),
cc AS (SELECT DISTINCT crop, crop_code FROM ct)"""

ACCEPTED_CTE = (
    REQUESTS_CTE
    + ","
    + _CODES
    + """,
accepted AS (
  SELECT r.*, rc.region_code, cc.crop_code FROM complete r
  JOIN rc ON rc.region = r.region JOIN cc ON cc.crop = r.crop
),
"""
    + inputs_ctes("accepted")
    + f""",
filled AS MATERIALIZED (
  SELECT a.request_id, a.session_id, a.requested_at, a.region, a.crop, a.region_code, a.crop_code,
         a.year, i.match_tier, {", ".join("i." + c for c in COMPACT_MEASURES)}
  FROM accepted a JOIN inputs i USING (region, crop, year)
)"""
)

NEAREST_YEAR_LOOKUP_SQL = (
    "WITH "
    + REQUESTS_CTE
    + """
SELECT r.request_id, r.region, r.crop, r.year,
  CAST(arg_min(h.year, (abs(h.year - r.year), h.year)) AS INT) AS donor_year,
  CAST(min(abs(h.year - r.year)) AS INT) AS distance
FROM complete r JOIN ct h ON h.region = r.region AND h.crop = r.crop
GROUP BY ALL"""
)

FALLBACK_LOOKUP_SQL = (
    "WITH "
    + REQUESTS_CTE
    + ",\n"
    + donor_ctes("complete")
    + """
SELECT r.request_id, d.match_tier, d.donor_region, d.donor_crop, CAST(d.donor_year AS INT) AS donor_year
FROM complete r JOIN donor_flat d USING (region, crop, year)"""
)

AUTOFILL_MODEL_INPUTS_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + f"""
SELECT request_id, region, crop, region_code, crop_code, year, {_MEASURES} FROM filled"""
)

FEATURE_SHEET_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """
SELECT request_id, CAST(position AS INT) AS position, feature, value FROM (
  SELECT request_id, 1 AS position, 'region_code' AS feature, CAST(region_code AS DOUBLE) AS value FROM filled
  UNION ALL SELECT request_id, 2, 'crop_code', CAST(crop_code AS DOUBLE) FROM filled
  UNION ALL SELECT request_id, 3, 'year', CAST(year AS DOUBLE) FROM filled
"""
    + "\n".join(
        f"  UNION ALL SELECT request_id, {i + 4}, '{c}', {c} FROM filled"
        for i, c in enumerate(COMPACT_MEASURES)
    )
    + "\n)"
)

_SERVE_INPUT = f"""
serve_in AS MATERIALIZED (
  SELECT DISTINCT region, crop, year, region_code, crop_code, {_MEASURES} FROM filled
)"""

SERVE_RISK_REQUESTS_SQL = (
    "WITH RECURSIVE "
    + ACCEPTED_CTE
    + ","
    + _SERVE_INPUT
    + ",\n"
    + score_ctes("serve_in", ("region", "crop", "year"), "sv")
    + """
SELECT f.request_id, f.session_id, f.requested_at, f.region, f.crop, f.year, f.match_tier,
  b.prediction AS boosted_risk, fo.prediction AS forest_risk,
  CASE b.prediction WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Medium Risk' WHEN 2 THEN 'High Risk' END
    AS risk_category
FROM filled f
JOIN sv_scored b ON b.model = 'boosted' AND b.region = f.region AND b.crop = f.crop AND b.year = f.year
JOIN sv_scored fo ON fo.model = 'forest' AND fo.region = f.region AND fo.crop = f.crop AND fo.year = f.year"""
)

REQUEST_OUTCOMES_BY_CHANNEL_SQL = (
    "WITH "
    + REQUESTS_CTE
    + ","
    + _CODES
    + """,
accepted AS (
  SELECT r.* FROM complete r JOIN rc ON rc.region = r.region JOIN cc ON cc.crop = r.crop
),
"""
    + donor_ctes("accepted")
    + """,
outcome AS (
  SELECT r.channel, r.request_id,
    CASE WHEN r.year IS NULL OR r.region IS NULL OR r.crop IS NULL THEN 'missing_field'
         WHEN r.region NOT IN (SELECT region FROM rc) THEN 'unknown_region'
         WHEN r.crop NOT IN (SELECT crop FROM cc) THEN 'unknown_crop'
         ELSE d.match_tier END AS outcome
  FROM reqs r LEFT JOIN donor_flat d ON d.region = r.region AND d.crop = r.crop AND d.year = r.year
)
SELECT channel, outcome, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
  count(DISTINCT request_id) / sum(count(DISTINCT request_id)) OVER (PARTITION BY channel) AS share
FROM outcome GROUP BY channel, outcome"""
)


def grid_cte(years: str = "(2023)") -> str:
    return f"""
cells AS (
  SELECT r.region, c.crop, CAST(y.year AS INT) AS year
  FROM (SELECT DISTINCT region FROM ct) r, (SELECT DISTINCT crop FROM ct) c, (VALUES {years}) y(year)
)"""


REQUEST_GRID_SQL = "WITH " + COMPACT_TABLE_CTE + "," + grid_cte() + "\nSELECT * FROM cells"


def risk_grid_cte(years: str = "(2023)") -> str:
    """CTEs defining ``grid`` (region, crop, year, boosted_risk, forest_risk, risk_level, risk_category)."""
    return (
        COMPACT_TABLE_CTE
        + ","
        + grid_cte(years)
        + ","
        + _CODES
        + ",\n"
        + inputs_ctes("cells")
        + f""",
grid_in AS MATERIALIZED (
  SELECT i.region, i.crop, i.year, rc.region_code, cc.crop_code, {", ".join("i." + c for c in COMPACT_MEASURES)}
  FROM inputs i JOIN rc ON rc.region = i.region JOIN cc ON cc.crop = i.crop
),
"""
        + score_ctes("grid_in", ("region", "crop", "year"), "gr")
        + """,
grid AS (
  SELECT b.region, b.crop, b.year, b.prediction AS boosted_risk, f.prediction AS forest_risk,
    b.prediction AS risk_level,
    CASE b.prediction WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Medium Risk' WHEN 2 THEN 'High Risk' END
      AS risk_category
  FROM gr_scored b JOIN gr_scored f USING (region, crop, year)
  WHERE b.model = 'boosted' AND f.model = 'forest'
)"""
    )


PREDICT_RISK_GRID_SQL = "WITH RECURSIVE " + risk_grid_cte() + "\nSELECT * FROM grid"

_DEFAULT_MEDIANS = ", ".join(
    f"median(CASE WHEN isfinite({c}) THEN {c} END) AS {c}" for c in COMPACT_MEASURES
)

SCENARIO_DEFAULTS_CTE = (
    COMPACT_TABLE_CTE
    + f""",
defaults AS (
  SELECT CAST(min(year) AS INT) AS year_min, CAST(max(year) AS INT) AS year_max,
    CAST(max(year) AS INT) AS default_year, {_DEFAULT_MEDIANS}
  FROM ct
)"""
)

SCENARIO_DEFAULTS_SQL = "WITH " + SCENARIO_DEFAULTS_CTE + "\nSELECT * FROM defaults"

SCORE_SCENARIOS_SQL = (
    "WITH RECURSIVE "
    + SCENARIO_DEFAULTS_CTE
    + ","
    + _CODES
    + f""",
sc AS (
  SELECT s.scenario_id, trim(s.region, {_WS}) AS region, trim(s.crop, {_WS}) AS crop,
    coalesce(s.year, d.default_year) AS year, d.year_min, d.year_max,
    {", ".join(f"coalesce(s.{c}, d.{c}) AS {c}" for c in COMPACT_MEASURES)}
  FROM scenarios s, defaults d
),
sc_in AS MATERIALIZED (
  SELECT sc.*, rc.region_code, cc.crop_code FROM sc
  JOIN rc ON rc.region = sc.region JOIN cc ON cc.crop = sc.crop
  WHERE sc.year BETWEEN sc.year_min AND sc.year_max AND sc.area_ha >= 0 AND sc.production_kg >= 0
),
"""
    + score_ctes("sc_in", ("scenario_id",), "ss", ("boosted",))
    + """
SELECT scenario_id, prediction AS risk_level,
  CASE prediction WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_name,
  CASE prediction WHEN 0 THEN 'Green' WHEN 1 THEN 'Yellow' ELSE 'Red' END AS alert_color
FROM ss_scored"""
)
