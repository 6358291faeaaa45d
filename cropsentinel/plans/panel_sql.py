"""Reference SQL (DuckDB dialect) for the panel jobs, over the raw tables.

Each constant is one query over the table views ``crop_panel`` and friends;
tests compare the Spark jobs with these statements.
"""

# Edge white space: space, tab and no-break space.
_WS = "' ' || chr(9) || chr(160)"
_NUM_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _num(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (
        f"CASE WHEN regexp_full_match({t}, {_NUM_RE}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN CAST({t} AS DOUBLE) END"
    )


def _fin(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


TYPED_ROWS_CTE = f"""
typed AS (
  SELECT DISTINCT ON (source_file, sheet_row)
    trim(region, {_WS}) AS region, trim(crop, {_WS}) AS crop, year,
    {_num('area_ha')} AS area_ha, {_num('production_kg')} AS production_kg,
    {_num('yield_kg_ha')} AS yield_kg_ha,
    {_fin('region_growth_rate')} AS region_growth_rate, {_fin('crop_trend')} AS crop_trend,
    source_file, sheet_row, reported_at, notes
  FROM crop_panel
  WHERE year IS NOT NULL AND coalesce(trim(region, {_WS}), '') <> ''
    AND coalesce(trim(crop, {_WS}), '') <> ''
)"""

CURRENT_PANEL_CTE = (
    TYPED_ROWS_CTE
    + """,
panel AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY region, crop, year
                             ORDER BY reported_at DESC, source_file DESC, sheet_row DESC) = 1
)"""
)

INGESTED_PANEL_SQL = "WITH " + TYPED_ROWS_CTE + "\nSELECT * FROM typed"

CURRENT_PANEL_SQL = "WITH " + CURRENT_PANEL_CTE + "\nSELECT * FROM panel"

PANEL_AS_OF_2010_SQL = (
    "WITH "
    + TYPED_ROWS_CTE
    + """
SELECT * FROM typed WHERE reported_at <= TIMESTAMP '2010-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY region, crop, year
                           ORDER BY reported_at DESC, source_file DESC, sheet_row DESC) = 1"""
)

CONFLICTING_REVISIONS_SQL = (
    "WITH "
    + TYPED_ROWS_CTE
    + """
SELECT region, crop, year, CAST(count(DISTINCT reported_at) AS BIGINT) AS releases,
  arg_min(reported_at, (reported_at, source_file, sheet_row)) AS first_reported_at,
  arg_max(reported_at, (reported_at, source_file, sheet_row)) AS last_reported_at,
  arg_min_null(area_ha, (reported_at, source_file, sheet_row)) AS first_area_ha,
  arg_max_null(area_ha, (reported_at, source_file, sheet_row)) AS last_area_ha,
  arg_min_null(production_kg, (reported_at, source_file, sheet_row)) AS first_production_kg,
  arg_max_null(production_kg, (reported_at, source_file, sheet_row)) AS last_production_kg
FROM typed GROUP BY region, crop, year
HAVING count(DISTINCT (area_ha, production_kg, yield_kg_ha)) >= 2"""
)

_RAW_KEY_MISSING = (
    f"(year IS NULL OR coalesce(trim(region, {_WS}), '') = '' "
    f"OR coalesce(trim(crop, {_WS}), '') = '')"
)

PANEL_QUALITY_REPORT_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {_RAW_KEY_MISSING}) AS BIGINT) AS rows_missing_key,
  CAST(count(*) FILTER (WHERE ({_num('area_ha')}) IS NULL) AS BIGINT) AS area_missing,
  CAST(count(*) FILTER (WHERE ({_num('production_kg')}) IS NULL) AS BIGINT) AS production_missing,
  CAST(count(*) FILTER (WHERE ({_num('yield_kg_ha')}) IS NULL) AS BIGINT) AS yield_missing,
  CAST(count(*) FILTER (WHERE ({_num('area_ha')}) = 0) AS BIGINT) AS zero_area,
  CAST(count(*) FILTER (WHERE ({_num('production_kg')}) = 0) AS BIGINT) AS zero_production,
  CAST(count(*) FILTER (WHERE regexp_full_match(lower(trim(yield_kg_ha, {_WS})), '[+-]?(inf|infinity)')
       OR (regexp_full_match(trim(yield_kg_ha, {_WS}), {_NUM_RE})
           AND isinf(TRY_CAST(trim(yield_kg_ha, {_WS}) AS DOUBLE)))) AS BIGINT) AS infinite_yield,
  CAST(count(*) - count(DISTINCT (region, crop, year, area_ha, production_kg, yield_kg_ha,
       region_growth_rate, crop_trend, sheet_row, reported_at, notes)) AS BIGINT) AS repeated_rows
FROM crop_panel GROUP BY source_file"""

SERIES_GAP_REPORT_SQL = (
    "WITH "
    + CURRENT_PANEL_CTE
    + """,
per AS (
  SELECT region, crop, CAST(min(year) AS INT) AS first_year, CAST(max(year) AS INT) AS last_year,
         CAST(count(DISTINCT year) AS BIGINT) AS years_present, list(year) AS ys
  FROM panel GROUP BY region, crop
)
SELECT region, crop, first_year, last_year, years_present,
  CAST(coalesce(list_sort(list_filter(range(first_year + 1, last_year), lambda y: NOT list_contains(ys, y))),
       []) AS INT[]) AS missing_years
FROM per"""
)
