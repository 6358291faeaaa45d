"""Laws of the as-of view and the approximate reports, on the smallest table folder."""

import numpy as np
from pyspark.sql import functions as F

from cropsentinel.plans import panel, profiles


def test_as_of_never_loses_keys_as_the_cutoff_rises(spark, sf_dir):
    key = ["region", "crop", "year"]
    early = panel.panel_as_of(spark, sf_dir, "2005-01-01 00:00:00").select(*key)
    late = panel.panel_as_of(spark, sf_dir, "2015-01-01 00:00:00").select(*key)
    assert early.exceptAll(late).count() == 0
    everything = panel.panel_as_of(spark, sf_dir, "2100-01-01 00:00:00")
    current = panel.current_panel(spark, sf_dir)
    assert everything.exceptAll(current).count() == 0 and current.exceptAll(everything).count() == 0


def test_approximate_crop_quantiles_stay_within_one_percent_of_rank(spark, sf_dir):
    got = {r.crop: r for r in profiles.approx_yield_quantiles_by_crop(spark, sf_dir).collect()}
    values = (
        panel.current_panel(spark, sf_dir).filter(F.col("yield_kg_ha").isNotNull())
        .groupBy("crop").agg(F.collect_list("yield_kg_ha").alias("v")).collect()
    )
    for row in values:
        v = np.sort(np.array(row.v))
        n = len(v)
        r = got[row.crop]
        assert r.n == n and r.q10 <= r.q50 <= r.q90
        for p, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            tol = max(1, 0.01 * n)
            assert q in v and lo - tol <= p * n <= hi + tol


def test_approximate_median_fill_is_a_near_middle_value(spark, sf_dir):
    from cropsentinel.plans import features

    current = panel.current_panel(spark, sf_dir)
    filled = features.approx_median_impute(spark, sf_dir)
    key = ["region", "crop", "year"]
    joined = current.select(*key, *[F.col(c).alias(f"raw_{c}") for c in ("area_ha", "production_kg", "yield_kg_ha")]).join(filled, key)
    for c in ("area_ha", "production_kg", "yield_kg_ha"):
        kept = joined.filter(F.col(f"raw_{c}").isNotNull())
        assert kept.filter(F.col(c) != F.col(f"raw_{c}")).count() == 0
        fills = joined.filter(F.col(f"raw_{c}").isNull()).select(c).distinct().collect()
        if not fills:
            continue
        assert len(fills) == 1
        value = fills[0][0]
        v = np.sort(np.array([r[0] for r in current.select(c).dropna().collect()]))
        n = len(v)
        assert value in v
        assert np.sum(v < value) <= 0.51 * n and np.sum(v > value) <= 0.51 * n
