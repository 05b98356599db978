"""Metric and diagnostic aggregates on worked examples and brute force."""

import numpy as np
import pytest
from tabwise.operators import metrics as M
from tabwise.operators.quantiles import exact_quantiles


def test_classification_worked_case(spark):
    actual = ["0", "0", "0", "1", "1", "2"]
    pred = ["0", "0", "1", "1", "0", "0"]
    df = spark.createDataFrame([(1, a, p) for a, p in zip(actual, pred)], "g int, actual string, predicted string")
    r = M.classification_metrics(df, ["g"]).first()
    assert r.accuracy == pytest.approx(0.5)
    assert r.weighted_precision == pytest.approx(0.416667, abs=1e-6)
    assert r.weighted_recall == pytest.approx(0.5)
    assert r.weighted_f1 == pytest.approx(0.452381, abs=1e-6)


def test_classification_all_null_actual(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "a", "a")], "g int, actual string, predicted string")
    rows = {r.g: r for r in M.classification_metrics(df, ["g"]).collect()}
    assert rows[1].n == 0 and rows[1].accuracy is None
    assert rows[2].accuracy == 1.0


def test_regression_worked_case(spark):
    df = spark.createDataFrame([(1, a, p) for a, p in zip([1.0, 2.0, 3.0, 10.0], [2.0, 2.0, 4.0, 8.0])], "g int, actual double, predicted double")
    r = M.regression_metrics(df, ["g"]).first()
    assert (r.mae, round(r.rmse, 6), round(r.r2, 6)) == (1.0, 1.224745, 0.88)


def test_r2_constant_actual(spark):
    df = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 4.0), (2, 5.0, 5.0), (3, 1.0, 1.0)], "g int, actual double, predicted double")
    rows = {r.g: r.r2 for r in M.regression_metrics(df, ["g"]).collect()}
    assert rows == {1: 1.0, 2: 0.0, 3: None}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.normal(size=999), [1e9, -999.0, 3.0, 3.0]])
    b = rng.integers(0, 5, size=1003).astype(float)
    pdf = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, None), (float("nan"), 1.0)]
    df = spark.createDataFrame(pdf, "a double, b double")
    counts, qs = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75])
    assert counts == {"a": 1003, "b": 1004}
    b_all = np.append(b, 1.0)
    for col, arr in (("a", a), ("b", b_all)):
        want = np.percentile(arr, [25, 50, 75])
        assert qs[col] == pytest.approx(list(want), rel=1e-12, abs=1e-12)
