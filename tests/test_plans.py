"""Plan checks: no row-at-a-time Python and no single-partition exchange."""

import pytest

from tabwise.plans import baseline, profiles, readings, runs

JOBS = [
    readings.split_ordered, readings.split_random, readings.folds_stratified, readings.column_histogram,
    readings.merge_reading_corrections, readings.coerce_timestamp, readings.load_readings,
    runs.roc_curve, runs.roc_auc, runs.class_prediction_sample, runs.metrics_report, runs.residual_histogram,
    runs.confusion_matrix, profiles.null_missing_tokens, baseline.baseline_time_slice,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_distributed_and_in_jvm(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
