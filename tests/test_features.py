"""Fitted feature preparation: medians, modes, one-hot, scaling, persistence."""

import pytest
from pyspark.sql import functions as F

from tabwise.operators import features as FE


def _frame(spark):
    # Small made-up table with nulls, ties and a clashing calendar name.
    xs = [1.0, 2.0, 3.0, 10.0, None, 1.0, 2.0, 3.0, 10.0]
    cats = ["b", "a", "c", None, None, "b", "a", "c", None]
    flags = [True, False, None, True, False, True, False, None, False]
    times = ["2024-01-01 10:00:00", "2024-01-02 11:00:00", "bad", None] + ["2024-03-0%d 12:00:00" % d for d in range(1, 6)]
    rows = [(i, times[i], xs[i], cats[i], flags[i], 10.0 + i, "y%d" % i) for i in range(9)]
    return spark.createDataFrame(rows, "id long, recorded_at string, x double, cat string, flag boolean, price double, year string")


def test_fit_values(spark):
    df = _frame(spark)
    prep = FE.fit_preparation(df, "price", "recorded_at", keys=["id"])
    assert prep.calendar["Year"] == "Year_2"
    assert prep.medians["x"] == 2.5
    assert prep.numeric_missing["x"] == 1
    assert prep.modes["cat"] == "a" and prep.mode_counts["cat"] == 2 and prep.categorical_missing["cat"] == 3
    assert prep.modes["flag"] == "false"
    assert "year" in prep.dropped
    assert "id" not in prep.roles and "price" not in prep.roles and "recorded_at" not in prep.roles


def test_scaler_population_std(spark):
    df = spark.createDataFrame([(float(v), float(i)) for i, v in enumerate([1, 2, 3, 10] * 2)], "x double, y double")
    prep = FE.fit_preparation(df, "y", None)
    assert prep.stds["x"] == pytest.approx(3.535534, abs=1e-6)
    out = prep.transform(df).agg(F.avg("x"), F.stddev_pop("x")).first()
    assert out[0] == pytest.approx(0.0, abs=1e-12) and out[1] == pytest.approx(1.0)


def test_one_hot_unseen_is_zero(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 3.0)], "c string, y double")
    prep = FE.fit_preparation(train, "y", None, scale=False)
    assert [v for v, _, _ in prep.categories["c"]] == ["b", "a"]
    test = spark.createDataFrame([("b", 0.0), ("a", 0.0), ("zz", 0.0)], "c string, y double")
    rows = prep.transform(test).select("c_b", "c_a").collect()
    assert [tuple(r) for r in rows] == [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_save_and_load(spark, tmp_path):
    prep = FE.fit_preparation(_frame(spark), "price", "recorded_at", keys=["id"])
    path = str(tmp_path / "prep")
    prep.save(spark, path)
    again = FE.Preparation.load(spark, path)
    assert again == prep
    a = prep.transform(_frame(spark)).collect()
    b = again.transform(_frame(spark)).collect()
    assert a == b


def test_identifiers_are_found_without_counting_every_column(spark, monkeypatch):
    counted, count = [], FE.distinct_counts
    monkeypatch.setattr(FE, "distinct_counts", lambda df, columns=None: counted.append(columns) or count(df, columns))
    df = spark.range(400).selectExpr("id AS code", "CAST(id % 379 AS STRING) AS nearly", "id % 3 AS few", "id / 2.0 AS y")
    full, estimated = (FE.fit_preparation(df, "y", None, scale=False, count_all=each) for each in (True, False))
    assert full.dropped == estimated.dropped == ["code"] and full.roles == estimated.roles
    assert counted[0] is None and "few" not in counted[1] and {"code", "nearly"} <= set(counted[1])
    assert full.categories == estimated.categories
