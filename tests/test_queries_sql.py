"""Jobs compared with their SQL restatements over the test tables."""

import os

import pytest

from compare import assert_same, duck
from tabwise.plans import baseline, curation, profiles, readings, runs

RUN_QUERIES = [
    "residuals", "mae", "rmse", "r2", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
    "confusion_matrix", "fit_trendline", "residual_histogram", "prediction_series", "prediction_sample",
    "class_prediction_sample", "roc_auc", "roc_curve", "metrics_report", "predictions_report",
    "rank_dataset_runs", "calibrate_runs",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", RUN_QUERIES)
def test_run_queries(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    assert_same(getattr(runs, name)(spark, folder), duck(folder), getattr(runs, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_baseline(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    assert_same(baseline.baseline_time_slice(spark, folder), duck(folder), baseline.BASELINE_TIME_SLICE_SQL)


READINGS_QUERIES = [
    (readings, "load_readings"), (readings, "coerce_timestamp"), (readings, "calendar_features"),
    (readings, "drop_duplicates"), (readings, "drop_null_targets"), (readings, "split_ordered"),
    (readings, "split_random"), (readings, "preview"), (profiles, "dataset_summary"),
    (profiles, "null_missing_tokens"), (readings, "merge_reading_corrections"), (readings, "column_histogram"),
    (readings, "box_summary"), (readings, "correlation_matrix"), (readings, "split_stratified"),
    (readings, "folds_stratified"), (readings, "folds_kfold"), (readings, "folds_time_series"),
    (profiles, "detect_identifiers"), (profiles, "duplicate_count"), (readings, "impute_median"),
    (readings, "standard_scale"), (readings, "scale_test_rows"), (readings, "drop_identifiers"),
    (readings, "impute_mode"), (readings, "preprocess_summary"),
    (readings, "one_hot"), (readings, "select_features"),
    (profiles, "column_profile"), (profiles, "detect_timestamp"), (profiles, "detect_problem"),
    (profiles, "detect_roles"), (profiles, "inspect_readings"), (curation, "curate_readings"),
    (curation, "feature_drift"),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", READINGS_QUERIES)
def test_readings_queries(spark, data_root, folder_name, module, name):
    folder = os.path.join(data_root, folder_name)
    fn = {"load_readings": readings.load_readings}.get(name) or getattr(module, name)
    assert_same(fn(spark, folder), duck(folder), getattr(module, name.upper() + "_SQL"))
