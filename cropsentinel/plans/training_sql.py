"""Reference SQL (DuckDB dialect) for the stratified split and class weights."""

from cropsentinel.plans.features_sql import COMPACT_TABLE_CTE

SPLIT_CTE = (
    COMPACT_TABLE_CTE
    + """,
counts AS (SELECT risk_label, count(*) AS nc FROM ct GROUP BY risk_label),
tot AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) * 0.2) AS BIGINT) AS t FROM counts),
base AS (
  SELECT c.risk_label, (tot.t * c.nc) // tot.n AS q, tot.t * c.nc - ((tot.t * c.nc) // tot.n) * tot.n AS rem,
         tot.t AS t
  FROM counts c, tot
),
quota AS (
  SELECT risk_label,
    q + CASE WHEN row_number() OVER (ORDER BY rem DESC, risk_label) <= t - sum(q) OVER () THEN 1 ELSE 0 END
      AS quota
  FROM base
),
marked AS (
  SELECT ct.*, row_number() OVER (PARTITION BY ct.risk_label ORDER BY
      md5(concat_ws(chr(1), '42', region, crop, CAST(year AS VARCHAR))), region, crop, year)
      <= quota.quota AS is_test
  FROM ct JOIN quota USING (risk_label)
)"""
)

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT region, crop, year, risk_label, is_test FROM marked"

BALANCED_CLASS_WEIGHTS_SQL = (
    "WITH "
    + SPLIT_CTE
    + """,
train AS (SELECT * FROM marked WHERE NOT is_test),
per AS (SELECT risk_label, count(*) AS nc FROM train GROUP BY risk_label)
SELECT region, crop, year, risk_label,
  (SELECT count(*) FROM train) / ((SELECT count(*) FROM per) * per.nc) AS weight
FROM train JOIN per USING (risk_label)"""
)
