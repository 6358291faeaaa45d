"""Reference SQL (DuckDB dialect) for scoring the history with the stored models.

A recursive walk moves every (row, tree) pair one level down per step until
it reaches a leaf; leaf values are summed per class into margins.
"""

from cropsentinel.operators.features import COMPACT_FEATURES
from cropsentinel.plans.features_sql import COMPACT_TABLE_CTE

_FEATURE_VALUE = (
    "CASE n.feature "
    + " ".join(f"WHEN '{f}' THEN CAST(c.{f} AS DOUBLE)" for f in COMPACT_FEATURES)
    + " END"
)

SCORED_CTE = (
    COMPACT_TABLE_CTE
    + f""",
trees AS (SELECT DISTINCT model, tree_id, class_id FROM model_nodes),
walk AS (
  SELECT ct.region, ct.crop, ct.year, t.model, t.tree_id, t.class_id, 0 AS node_id
  FROM ct CROSS JOIN trees t
  UNION ALL
  SELECT w.region, w.crop, w.year, w.model, w.tree_id, w.class_id,
    CASE WHEN {_FEATURE_VALUE} <= n.threshold THEN n.left_id ELSE n.right_id END
  FROM walk w
  JOIN model_nodes n ON n.model = w.model AND n.tree_id = w.tree_id
    AND n.class_id = w.class_id AND n.node_id = w.node_id
  JOIN ct c ON c.region = w.region AND c.crop = w.crop AND c.year = w.year
  WHERE n.feature IS NOT NULL
),
leaf_sums AS (
  SELECT w.region, w.crop, w.year, w.model, w.class_id, sum(n.value) AS margin
  FROM walk w JOIN model_nodes n ON n.model = w.model AND n.tree_id = w.tree_id
    AND n.class_id = w.class_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
  GROUP BY ALL
),
margins AS (
  SELECT region, crop, year, model,
    coalesce(sum(margin) FILTER (WHERE class_id = 0), 0.0) AS margin_0,
    coalesce(sum(margin) FILTER (WHERE class_id = 1), 0.0) AS margin_1,
    coalesce(sum(margin) FILTER (WHERE class_id = 2), 0.0) AS margin_2
  FROM leaf_sums GROUP BY ALL
),
scored AS MATERIALIZED (
  SELECT m.*, CAST(CASE WHEN margin_0 >= margin_1 AND margin_0 >= margin_2 THEN 0
                        WHEN margin_1 >= margin_2 THEN 1 ELSE 2 END AS INT) AS prediction,
         ct.risk_label
  FROM margins m JOIN ct USING (region, crop, year)
)"""
)

_W = "WITH RECURSIVE "


def score_ctes(source: str, keys: tuple[str, ...], prefix: str, models: tuple[str, ...] = ("boosted", "forest")) -> str:
    """CTEs that score the rows of CTE ``source`` (keyed by ``keys``) with the stored models.

    Defines ``{prefix}_scored(keys..., model, margin_0, margin_1, margin_2, prediction)``.
    Needs ``WITH RECURSIVE``.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"c.{c} = w.{c}" for c in keys)
    wk = ", ".join(f"w.{c}" for c in keys)
    model_list = ", ".join(f"'{m}'" for m in models)
    return f"""{prefix}_trees AS (SELECT DISTINCT model, tree_id, class_id FROM model_nodes WHERE model IN ({model_list})),
{prefix}_walk AS (
  SELECT {", ".join(f"s.{c}" for c in keys)}, t.model, t.tree_id, t.class_id, 0 AS node_id
  FROM {source} s CROSS JOIN {prefix}_trees t
  UNION ALL
  SELECT {wk}, w.model, w.tree_id, w.class_id,
    CASE WHEN {_FEATURE_VALUE} <= n.threshold THEN n.left_id ELSE n.right_id END
  FROM {prefix}_walk w
  JOIN model_nodes n ON n.model = w.model AND n.tree_id = w.tree_id
    AND n.class_id = w.class_id AND n.node_id = w.node_id
  JOIN {source} c ON {on}
  WHERE n.feature IS NOT NULL
),
{prefix}_margins AS (
  SELECT {wk}, w.model,
    coalesce(sum(n.value) FILTER (WHERE w.class_id = 0), 0.0) AS margin_0,
    coalesce(sum(n.value) FILTER (WHERE w.class_id = 1), 0.0) AS margin_1,
    coalesce(sum(n.value) FILTER (WHERE w.class_id = 2), 0.0) AS margin_2
  FROM {prefix}_walk w JOIN model_nodes n ON n.model = w.model AND n.tree_id = w.tree_id
    AND n.class_id = w.class_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
  GROUP BY ALL
),
{prefix}_scored AS MATERIALIZED (
  SELECT *, CAST(CASE WHEN margin_0 >= margin_1 AND margin_0 >= margin_2 THEN 0
                      WHEN margin_1 >= margin_2 THEN 1 ELSE 2 END AS INT) AS prediction
  FROM {prefix}_margins
)"""

PREDICT_FROZEN_MODEL_SQL = (
    _W + SCORED_CTE + "\nSELECT region, crop, year, model, margin_0, margin_1, margin_2, prediction FROM scored"
)

MODEL_ACCURACY_SQL = (
    _W
    + SCORED_CTE
    + """
SELECT model, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE prediction = risk_label) AS BIGINT) AS correct,
  count(*) FILTER (WHERE prediction = risk_label) / count(*) AS accuracy
FROM scored GROUP BY model"""
)

ACCURACY_BY_YEAR_SQL = (
    _W
    + SCORED_CTE
    + """
SELECT model, year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE prediction = risk_label) AS BIGINT) AS correct,
  count(*) FILTER (WHERE prediction = risk_label) / count(*) AS accuracy
FROM scored GROUP BY model, year"""
)

CONFUSION_CTE = (
    SCORED_CTE
    + """,
grid AS (
  SELECT DISTINCT s.model, a.c AS actual, p.c AS predicted
  FROM scored s, (VALUES (0), (1), (2)) a(c), (VALUES (0), (1), (2)) p(c)
),
cm AS (
  SELECT g.model, CAST(g.actual AS INT) AS actual, CAST(g.predicted AS INT) AS predicted,
    CAST(count(s.model) AS BIGINT) AS rows
  FROM grid g LEFT JOIN scored s
    ON s.model = g.model AND s.risk_label = g.actual AND s.prediction = g.predicted
  GROUP BY ALL
)"""
)

CONFUSION_MATRIX_SQL = _W + CONFUSION_CTE + "\nSELECT * FROM cm"

CLASSIFICATION_REPORT_SQL = (
    _W
    + CONFUSION_CTE
    + """,
per AS (
  SELECT a.model, a.c,
    coalesce(a.tp / nullif(p.pred, 0), 0.0) AS precision,
    coalesce(a.tp / nullif(a.support, 0), 0.0) AS recall, a.support
  FROM (SELECT model, actual AS c, sum(rows) AS support,
               sum(CASE WHEN actual = predicted THEN rows ELSE 0 END) AS tp
        FROM cm GROUP BY ALL) a
  JOIN (SELECT model, predicted AS c, sum(rows) AS pred FROM cm GROUP BY ALL) p USING (model, c)
),
per2 AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per
)
SELECT model, CAST(c AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM per2
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM per2 GROUP BY model
UNION ALL
SELECT model, 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
  coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), CAST(sum(support) AS BIGINT)
FROM per2 GROUP BY model"""
)

MODEL_AGREEMENT_BY_REGION_SQL = (
    _W
    + SCORED_CTE
    + """,
wide AS (
  SELECT b.region, b.prediction AS bp, f.prediction AS fp
  FROM scored b JOIN scored f USING (region, crop, year)
  WHERE b.model = 'boosted' AND f.model = 'forest'
)
SELECT region, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bp = fp) AS BIGINT) AS agree,
  count(*) FILTER (WHERE bp = fp) / count(*) AS agreement,
  CAST(count(*) FILTER (WHERE bp > fp) AS BIGINT) AS boosted_higher
FROM wide GROUP BY region"""
)

_CATEGORY = (
    "CASE WHEN {m} >= 1.5 THEN 'High Risk' WHEN {m} >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END"
)

REGIONAL_RISK_SUMMARY_SQL = (
    _W
    + SCORED_CTE
    + f"""
SELECT region, avg(prediction) AS predicted_risk, {_CATEGORY.format(m='avg(prediction)')} AS risk_category
FROM scored WHERE model = 'boosted' GROUP BY region"""
)

RISK_BY_REGION_YEAR_SQL = (
    _W
    + SCORED_CTE
    + """
SELECT region, year, avg(prediction) AS mean_risk, CAST(count(*) AS BIGINT) AS rows
FROM scored WHERE model = 'boosted' GROUP BY region, year"""
)

REGIONAL_RISK_RANKING_SQL = (
    _W
    + SCORED_CTE
    + """,
cells AS (SELECT region, year, avg(prediction) AS mean_risk FROM scored WHERE model = 'boosted'
          GROUP BY region, year)
SELECT region, year, mean_risk,
  CAST(row_number() OVER (PARTITION BY year ORDER BY mean_risk DESC, region ASC) AS INT) AS rank
FROM cells"""
)

HIGH_RISK_REGIONS_SQL = (
    _W
    + SCORED_CTE
    + f""",
summary AS (
  SELECT region, avg(prediction) AS predicted_risk, {_CATEGORY.format(m='avg(prediction)')} AS risk_category
  FROM scored WHERE model = 'boosted' GROUP BY region
)
SELECT * FROM summary WHERE risk_category = 'High Risk'"""
)
