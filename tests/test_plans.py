"""Physical-plan checks: no row-at-a-time Python UDFs, no single-partition funnel."""

import pytest

from cropsentinel.plans import features, models, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["full", "compact", "serve", "score"])
def test_heavy_jobs_stay_distributed(spark, sf_dir, job):
    if job == "full":
        df = features.full_labeled_table(spark, sf_dir)
    elif job == "compact":
        df = features.compact_table(spark, sf_dir)[0]
    elif job == "serve":
        history, dictionary = features.compact_table(spark, sf_dir)
        df, _ = serving.answer_requests(serving.requests(spark, sf_dir), history, dictionary,
                                        models.stored_models(spark, sf_dir))
    else:
        df = models.predict_frozen_model(spark, sf_dir)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
