"""Reference SQL (DuckDB dialect) for the feature-table jobs."""

from cropsentinel.plans.panel_sql import CURRENT_PANEL_CTE

FULL_CLEAN_CTE = (
    CURRENT_PANEL_CTE
    + """,
f1 AS (
  SELECT region, crop, year, production_kg, yield_kg_ha,
         coalesce(area_ha, median(area_ha) OVER (PARTITION BY region, crop)) AS area_ha
  FROM panel
),
clean AS (
  SELECT region, crop, year,
    coalesce(area_ha, (SELECT median(area_ha) FROM f1)) AS area_ha,
    coalesce(production_kg, 0.0) AS production_kg,
    coalesce(yield_kg_ha, 0.0) AS yield_kg_ha,
    CAST(CASE WHEN area_ha IS NULL THEN 1 ELSE 0 END AS INT) AS area_missing_flag,
    CAST(year - (SELECT min(year) FROM f1) AS INT) AS year_since_start,
    CAST(floor(year / 10) * 10 AS INT) AS decade,
    CAST(CASE WHEN year >= 2010 THEN 1 ELSE 0 END AS INT) AS is_recent,
    CAST(CASE WHEN year >= 2005 THEN 1 ELSE 0 END AS INT) AS post_policy
  FROM f1
)"""
)

FULL_FEATURES_CTE = (
    FULL_CLEAN_CTE
    + """,
b1 AS (
  SELECT *, avg(yield_kg_ha) OVER (PARTITION BY region) AS regional_avg_yield,
    stddev_samp(yield_kg_ha) OVER (PARTITION BY region) AS region_sd,
    avg(yield_kg_ha) OVER (PARTITION BY crop) AS crop_avg_yield,
    avg(yield_kg_ha) OVER (PARTITION BY region, crop) AS region_crop_avg_yield
  FROM clean
),
base AS (
  SELECT *, coalesce((yield_kg_ha - regional_avg_yield) / nullif(region_sd, 0), 0.0) AS yield_anomaly,
    yield_kg_ha - crop_avg_yield AS yield_deviation_from_crop,
    coalesce(yield_kg_ha / nullif(regional_avg_yield, 0), 1.0) AS yield_ratio
  FROM b1
),
w1 AS (
  SELECT *, lag(yield_kg_ha) OVER w AS py, lag(production_kg) OVER w AS pp, lag(area_ha) OVER w AS pa,
    avg(yield_kg_ha) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_yield_3yr,
    avg(yield_kg_ha) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_yield_5yr,
    avg(production_kg) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_production_3yr,
    coalesce(stddev_samp(yield_kg_ha) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0)
      AS yield_stability,
    CAST(sum(CASE WHEN yield_kg_ha > 0 THEN 1 ELSE 0 END)
         OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS productive_years
  FROM base WINDOW w AS (PARTITION BY region, crop ORDER BY year)
),
win AS (
  SELECT *,
    CASE WHEN py IS NULL OR py = 0 THEN 0.0 ELSE yield_kg_ha / py - 1 END AS yield_growth_rate,
    CASE WHEN pp IS NULL OR pp = 0 THEN 0.0 ELSE production_kg / pp - 1 END AS production_growth_rate,
    CASE WHEN pa IS NULL OR pa = 0 THEN 0.0 ELSE area_ha / pa - 1 END AS area_growth_rate
  FROM w1
),
e1 AS (
  SELECT *, CAST(sign(yield_growth_rate) AS INT) AS yield_trend_direction,
    coalesce(production_kg / nullif(area_ha, 0), 0.0) AS area_efficiency,
    coalesce(production_kg / nullif(area_ha * regional_avg_yield, 0), 0.0) AS production_area_ratio
  FROM win
),
eff AS (
  SELECT *,
    coalesce(area_efficiency / nullif(avg(area_efficiency) OVER (PARTITION BY region), 0), 1.0)
      AS relative_efficiency,
    coalesce(production_kg / nullif(sum(production_kg) OVER (PARTITION BY year), 0), 0.0)
      AS region_production_share,
    coalesce(production_kg / nullif(sum(production_kg) OVER (PARTITION BY region, year), 0), 0.0)
      AS crop_share_in_region
  FROM e1
),
t1 AS (
  SELECT *,
    -(CASE WHEN yield_anomaly < -3 THEN -3.0 WHEN yield_anomaly > 3 THEN 3.0 ELSE yield_anomaly END) AS ta,
    -(CASE WHEN yield_growth_rate < -2 THEN -2.0 WHEN yield_growth_rate > 2 THEN 2.0
           ELSE yield_growth_rate END) AS tg,
    -rolling_yield_3yr AS tr, yield_stability AS ts
  FROM eff
),
ext AS (
  SELECT min(ta) AS ta_lo, max(ta) AS ta_hi, min(tg) AS tg_lo, max(tg) AS tg_hi,
         min(tr) AS tr_lo, max(tr) AS tr_hi, min(ts) AS ts_lo, max(ts) AS ts_hi FROM t1
),
feat AS (
  SELECT t1.*,
    CAST(0.35 AS DOUBLE) * (CASE WHEN ta_hi = ta_lo THEN 0.5 ELSE (ta - ta_lo) / (ta_hi - ta_lo) END)
    + CAST(0.25 AS DOUBLE) * (CASE WHEN tg_hi = tg_lo THEN 0.5 ELSE (tg - tg_lo) / (tg_hi - tg_lo) END)
    + CAST(0.25 AS DOUBLE) * (CASE WHEN tr_hi = tr_lo THEN 0.5 ELSE (tr - tr_lo) / (tr_hi - tr_lo) END)
    + CAST(0.15 AS DOUBLE) * (CASE WHEN ts_hi = ts_lo THEN 0.5 ELSE (ts - ts_lo) / (ts_hi - ts_lo) END)
      AS early_warning_score,
    CAST(CASE WHEN yield_anomaly >= -0.5 THEN 0 WHEN yield_anomaly >= -1.5 THEN 1 ELSE 2 END AS INT)
      AS risk_label
  FROM t1, ext
)"""
)

FULL_CLEANED_PANEL_SQL = "WITH " + FULL_CLEAN_CTE + "\nSELECT * FROM clean"

YIELD_BASELINES_AND_ANOMALY_SQL = (
    "WITH "
    + FULL_FEATURES_CTE
    + """
SELECT region, crop, year, regional_avg_yield, crop_avg_yield, region_crop_avg_yield,
       yield_anomaly, yield_deviation_from_crop, yield_ratio, risk_label FROM feat"""
)

SERIES_WINDOW_FEATURES_SQL = (
    "WITH "
    + FULL_FEATURES_CTE
    + """
SELECT region, crop, year, yield_growth_rate, production_growth_rate, area_growth_rate,
       yield_trend_direction, rolling_yield_3yr, rolling_yield_5yr, rolling_production_3yr,
       yield_stability, productive_years FROM feat"""
)

EFFICIENCY_AND_SHARES_SQL = (
    "WITH "
    + FULL_FEATURES_CTE
    + """
SELECT region, crop, year, area_efficiency, production_area_ratio, relative_efficiency,
       region_production_share, crop_share_in_region FROM feat"""
)

FULL_WARNING_SCORE_SQL = (
    "WITH " + FULL_FEATURES_CTE + "\nSELECT region, crop, year, early_warning_score FROM feat"
)

FULL_FEATURE_TABLE_SQL = (
    "WITH "
    + FULL_FEATURES_CTE
    + """
SELECT CAST(dense_rank() OVER (ORDER BY region) - 1 AS INT) AS region_code,
  CAST(dense_rank() OVER (ORDER BY crop) - 1 AS INT) AS crop_code, * EXCLUDE (region, crop)
  , region, crop
FROM feat
QUALIFY production_kg > 0"""
)

COMPACT_TABLE_CTE = (
    CURRENT_PANEL_CTE
    + """,
c0 AS (
  SELECT region, crop, year,
    coalesce(area_ha, (SELECT median(area_ha) FROM panel)) AS area_ha,
    coalesce(production_kg, (SELECT median(production_kg) FROM panel)) AS production_kg,
    coalesce(yield_kg_ha, (SELECT median(yield_kg_ha) FROM panel)) AS yield_kg_ha
  FROM panel
),
c1 AS (
  SELECT * FROM c0
  WHERE NOT (yield_kg_ha IS NOT DISTINCT FROM 0.0 AND production_kg IS NOT DISTINCT FROM 0.0)
),
c2 AS (
  SELECT *, lag(yield_kg_ha) OVER w AS py, lag(production_kg) OVER w AS pp,
    avg(yield_kg_ha) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_yield_trend,
    stddev_samp(yield_kg_ha) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS yield_stability,
    avg(yield_kg_ha) OVER (PARTITION BY region) AS regional_avg_yield,
    stddev_samp(yield_kg_ha) OVER (PARTITION BY region) AS region_sd,
    avg(yield_kg_ha) OVER (PARTITION BY crop) AS crop_avg_yield
  FROM c1 WINDOW w AS (PARTITION BY region, crop ORDER BY year)
),
c3 AS (
  SELECT *,
    CASE WHEN py IS NULL THEN NULL WHEN py = 0 AND yield_kg_ha = 0 THEN NULL
         WHEN py = 0 AND yield_kg_ha > 0 THEN CAST('inf' AS DOUBLE)
         WHEN py = 0 THEN CAST('-inf' AS DOUBLE) ELSE yield_kg_ha / py - 1 END AS yield_growth_rate,
    CASE WHEN pp IS NULL THEN NULL WHEN pp = 0 AND production_kg = 0 THEN NULL
         WHEN pp = 0 AND production_kg > 0 THEN CAST('inf' AS DOUBLE)
         WHEN pp = 0 THEN CAST('-inf' AS DOUBLE) ELSE production_kg / pp - 1 END AS production_growth_rate,
    production_kg / nullif(area_ha, 0) AS area_efficiency,
    production_kg / nullif(area_ha, 0) AS production_area_ratio,
    (yield_kg_ha - regional_avg_yield) / nullif(region_sd, 0) AS yield_anomaly
  FROM c2
),
c4 AS (
  SELECT *, CAST(-0.4 AS DOUBLE) * coalesce(yield_anomaly, 0.0)
          + CAST(-0.3 AS DOUBLE) * coalesce(yield_growth_rate, 0.0)
          + CAST(-0.3 AS DOUBLE) * coalesce(rolling_yield_trend, 0.0) AS early_warning_score
  FROM c3
),
c5 AS (
  SELECT region, crop, year,
    CASE WHEN isfinite(area_ha) THEN area_ha END AS area_ha,
    CASE WHEN isfinite(production_kg) THEN production_kg END AS production_kg,
    CASE WHEN isfinite(yield_growth_rate) THEN yield_growth_rate END AS yield_growth_rate,
    CASE WHEN isfinite(production_growth_rate) THEN production_growth_rate END AS production_growth_rate,
    CASE WHEN isfinite(area_efficiency) THEN area_efficiency END AS area_efficiency,
    CASE WHEN isfinite(regional_avg_yield) THEN regional_avg_yield END AS regional_avg_yield,
    CASE WHEN isfinite(crop_avg_yield) THEN crop_avg_yield END AS crop_avg_yield,
    CASE WHEN isfinite(yield_anomaly) THEN yield_anomaly END AS yield_anomaly,
    CASE WHEN isfinite(rolling_yield_trend) THEN rolling_yield_trend END AS rolling_yield_trend,
    CASE WHEN isfinite(yield_stability) THEN yield_stability END AS yield_stability,
    CASE WHEN isfinite(production_area_ratio) THEN production_area_ratio END AS production_area_ratio,
    CASE WHEN isfinite(early_warning_score) THEN early_warning_score END AS early_warning_score
  FROM c4
),
m AS (
  SELECT median(area_ha) AS m1, median(production_kg) AS m2, median(yield_growth_rate) AS m3,
    median(production_growth_rate) AS m4, median(area_efficiency) AS m5,
    median(regional_avg_yield) AS m6, median(crop_avg_yield) AS m7, median(yield_anomaly) AS m8,
    median(rolling_yield_trend) AS m9, median(yield_stability) AS m10,
    median(production_area_ratio) AS m11, median(early_warning_score) AS m12
  FROM c5
),
ct AS MATERIALIZED (
  SELECT CAST(dense_rank() OVER (ORDER BY region) - 1 AS INT) AS region_code,
    CAST(dense_rank() OVER (ORDER BY crop) - 1 AS INT) AS crop_code, year,
    coalesce(area_ha, m1) AS area_ha, coalesce(production_kg, m2) AS production_kg,
    coalesce(yield_growth_rate, m3) AS yield_growth_rate,
    coalesce(production_growth_rate, m4) AS production_growth_rate,
    coalesce(area_efficiency, m5) AS area_efficiency,
    coalesce(regional_avg_yield, m6) AS regional_avg_yield,
    coalesce(crop_avg_yield, m7) AS crop_avg_yield, coalesce(yield_anomaly, m8) AS yield_anomaly,
    coalesce(rolling_yield_trend, m9) AS rolling_yield_trend,
    coalesce(yield_stability, m10) AS yield_stability,
    coalesce(production_area_ratio, m11) AS production_area_ratio,
    coalesce(early_warning_score, m12) AS early_warning_score,
    CAST(CASE WHEN coalesce(yield_anomaly, m8) >= -0.5 THEN 0
              WHEN coalesce(yield_anomaly, m8) >= -1.5 THEN 1 ELSE 2 END AS INT) AS risk_label,
    region, crop
  FROM c5, m
)"""
)

COMPACT_FEATURE_TABLE_SQL = "WITH " + COMPACT_TABLE_CTE + "\nSELECT * FROM ct"

CATEGORY_DICTIONARY_SQL = (
    "WITH "
    + COMPACT_TABLE_CTE
    + """
SELECT DISTINCT 'region' AS field, region AS value, region_code AS code FROM ct
UNION ALL
SELECT DISTINCT 'crop' AS field, crop AS value, crop_code AS code FROM ct"""
)
